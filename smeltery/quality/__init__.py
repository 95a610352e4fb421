"""Data quality checks for the lake, which enforces none of the source database's constraints."""
