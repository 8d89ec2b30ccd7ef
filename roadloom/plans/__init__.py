"""End-to-end jobs that span feeds, lake and warehouse."""
