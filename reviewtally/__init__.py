"""Batch and streaming leaderboards and analytics for product reviews, built on Apache Spark."""

__version__ = "0.1.0"
