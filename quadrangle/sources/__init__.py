"""Data sources and sinks: input files, staged feeds, warehouse tables and databases."""
