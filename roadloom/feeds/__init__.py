"""API response parsing, topic message encoding and decoding, dead-letter handling and feed audits."""
