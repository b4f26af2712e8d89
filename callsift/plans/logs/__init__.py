"""Reports on function instance logs."""
