"""Publish a copy of the warehouse for external sharing."""
