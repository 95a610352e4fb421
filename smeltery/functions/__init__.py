"""Shared column expressions: text normalization, exact monetary arithmetic, timezone-naive timestamps and sketches."""
