"""Shoe retail reports: invoices, customer credit, products and seller pay."""
