"""Whole jobs over a folder of tables: each report, the mart build and the
daily refresh."""
