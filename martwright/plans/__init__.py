"""Pipeline orchestration: model lineage, mart builds and the daily refresh."""
