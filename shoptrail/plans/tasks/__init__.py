"""Reports on sessions that match analyst-defined filters."""
