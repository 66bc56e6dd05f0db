"""Counts and rankings over historical reviews."""
