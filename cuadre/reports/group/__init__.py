"""Reports that span multiple businesses."""
