"""Reports on clicks, orders and payments by category."""
