"""Streaming alert jobs for first-seen ids, new products, duplicates, review bursts and rank changes."""
