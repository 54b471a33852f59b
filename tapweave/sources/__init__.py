"""Readers for capture folders, capture files, CSV exports and stored tables."""
