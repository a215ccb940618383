"""Models trained on the tables and persisted for reuse."""
