"""Data I/O: table schemas, captures, output directories and shared scratch space."""
