"""The Bronze (raw) and Silver (enriched and windowed) layers."""
