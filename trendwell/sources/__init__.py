"""Readers: statuses, landed JSON lines, the emoji catalog and an existing board."""
