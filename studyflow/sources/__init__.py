"""Readers for the landed raw inputs: CSV exports, API page files, partner rows."""
