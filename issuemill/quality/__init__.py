"""Data quality checks on the star schema, and audits that trace invalid rows to their source loads."""
