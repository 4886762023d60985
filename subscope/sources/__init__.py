"""Reading raw exports and writing derived tables."""
