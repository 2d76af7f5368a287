"""Ingestion, validation and maintenance of the clickstream warehouse."""
