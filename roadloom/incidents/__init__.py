"""Reports on incidents, which the feed delivers as repeated snapshots without an ID."""
