"""Session analytics: length, searches and purchases."""
