"""Readers, landed-feed parsers and table writers."""
