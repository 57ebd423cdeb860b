"""Dashboard reports. Each takes processed items, either read from the warehouse or cleaned on the fly."""
