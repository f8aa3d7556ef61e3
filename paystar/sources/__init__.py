"""Storage I/O for input tables, CSV files, JSON exports and published tables."""
