"""History derived from bronze row versions: load audits, change feeds, validity periods and point-in-time queries."""
