"""Exact and approximate sales reports."""
