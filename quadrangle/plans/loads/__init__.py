"""Jobs that create the warehouse, load files and staged rows, and delete data."""
