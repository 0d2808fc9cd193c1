"""Analytical DataFrame transformations shared by staged feeds, stored tables and streams."""
