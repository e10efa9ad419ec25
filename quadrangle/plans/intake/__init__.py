"""Data quality checks that run on incoming data before it is loaded."""
