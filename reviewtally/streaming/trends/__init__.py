"""Streaming views of trends that span more than the current second."""
