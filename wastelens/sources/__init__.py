"""Data sources and sinks: CSV sheets, zip archives, the data lake and catalog tables."""
