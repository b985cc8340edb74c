"""Load feeds into stored tables and keep the derived tables in sync."""
