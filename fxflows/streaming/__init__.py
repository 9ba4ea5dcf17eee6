"""Restartable Structured Streaming loads of landed transfer files and rate
responses."""
