"""Ingestion of landed feeds into flat raw tables, leaving source values otherwise unchanged."""
