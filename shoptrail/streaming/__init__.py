"""Structured Streaming jobs for the ad topics and the incoming clickstream."""
