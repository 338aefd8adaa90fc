"""Jobs that load feed data into tables."""
