"""Consulting: fees, sectors, client companies and professionals' pay."""
