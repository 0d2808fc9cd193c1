"""Data quality checks for the feeds (pre-load) and the warehouse (post-load)."""
