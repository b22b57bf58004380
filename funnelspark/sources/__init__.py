"""Data sources and sinks: raw sources, delimited files, warehouse tables and databases."""
