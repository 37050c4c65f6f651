"""Readers for archive files, bucket listings, API responses, live messages and vendor ticks."""
