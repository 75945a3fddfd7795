"""Data sources and sinks: landed feeds, stored tables and shared scratch space."""
