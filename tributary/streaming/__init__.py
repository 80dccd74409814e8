"""Structured Streaming stages, each with its own folder, checkpoint and progress log."""
