"""Readers for the rating tables and files, and the prediction file sink."""

from tastemap.sources.tables import read_table, test_ratings, train_ratings, upload_lines

__all__ = ["read_table", "train_ratings", "test_ratings", "upload_lines"]
