"""Storage layer: Parquet tables with idempotent writes, so retries never lose or duplicate rows."""
