"""Data quality, duplicate and reconciliation checks for the feeds and reports."""
