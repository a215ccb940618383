"""Library reports: book stock and fines."""
