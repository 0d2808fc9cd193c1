"""Datasets for the consumption dashboard, precomputed for all filters and selections."""
