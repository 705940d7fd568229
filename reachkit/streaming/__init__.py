"""Micro-batch jobs over the site-view message stream, with durable, replay-safe state."""
