"""Reports on the retained ad logs: performance, abuse and feed health."""
