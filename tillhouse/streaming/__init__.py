"""Streaming jobs that keep tables up to date as data arrives.

Data may arrive months late and out of order, so no stream uses a watermark. Each module's `start`
returns the running query. See `runner` for triggers and restart behavior.
"""
