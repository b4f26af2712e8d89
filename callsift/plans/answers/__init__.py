"""Compute responses for recorded calls, and load their source recordings."""
