"""I/O for stored tables, CSV exports and the three remote feeds."""
