"""Reusable DataFrame operators used to build jobs."""
