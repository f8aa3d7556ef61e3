"""Reports implemented as lazy, read-only queries over a star schema or dimension tables."""
