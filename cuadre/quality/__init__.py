"""Data quality audits and statistics for the input tables. Audits are read-only and return violations."""
