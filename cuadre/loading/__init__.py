"""Load incoming rows into typed tables."""
