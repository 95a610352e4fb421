"""Data sources: a relational database, a folder of exported tables, sample data, or the bronze layer."""
