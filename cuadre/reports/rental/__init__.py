"""Property rental reports: tenants, properties, rental agents and branches."""
