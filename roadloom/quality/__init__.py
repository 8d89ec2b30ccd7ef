"""Data quality checks for the feeds, dimensions and intermediate layers."""
