"""Read, validate and load delivered CSV files with varying schemas."""
