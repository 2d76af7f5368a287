"""Readers for the shop's tables and message topics."""
