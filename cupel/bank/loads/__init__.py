"""Load jobs: bronze ingestion, silver tables, incremental merges and streaming."""
