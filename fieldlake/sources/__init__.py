"""Data sources and sinks: landing folders, warehouse tables, databases and snapshots."""
