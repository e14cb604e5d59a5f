"""Idempotent end-to-end jobs that validate their parameters, then read, transform and write."""
