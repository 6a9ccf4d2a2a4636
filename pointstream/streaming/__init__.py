"""Streaming runners and stateful operators for point streams."""
