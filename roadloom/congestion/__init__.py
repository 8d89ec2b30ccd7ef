"""Reports on speed and congestion."""
