"""Matching and analysis of place names and coordinates, which the warehouse does not cleanse."""
