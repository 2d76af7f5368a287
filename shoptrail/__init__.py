"""Clickstream and ad-traffic analytics for online shops, as Spark batch and streaming jobs."""
