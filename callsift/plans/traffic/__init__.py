"""Reports on traffic volume, timing and routing."""
