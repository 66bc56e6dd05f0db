"""Batch jobs over the recorded feed."""
