"""Data quality jobs that audit the raw feeds and the impact of the cleansing rules."""
