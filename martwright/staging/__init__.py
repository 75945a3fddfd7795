"""Staging: one cleaned, typed and deduplicated view per raw table. These views are never materialised."""
