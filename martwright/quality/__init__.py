"""Data quality tests and audits of source completeness and freshness."""
