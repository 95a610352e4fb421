"""The ``smeltery`` command-line interface."""
