"""Reports on how visitors navigate between pages."""
