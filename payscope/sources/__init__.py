"""Table readers, CSV parsing and model storage."""
