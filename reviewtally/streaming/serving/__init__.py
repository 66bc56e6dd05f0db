"""Streaming jobs that maintain serving tables for downstream systems."""
