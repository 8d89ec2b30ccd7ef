"""Spatial analyses of incidents, monitored points and congestion."""
