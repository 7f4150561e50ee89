"""Data quality checks for any table: profiling, format frequencies, integrity, drift and quarantine."""
