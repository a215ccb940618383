"""Ticket-sales staff reports: directory, bonuses, sales and the supervisor hierarchy."""
