"""Streaming pipelines that incrementally update the warehouse and its reports."""
