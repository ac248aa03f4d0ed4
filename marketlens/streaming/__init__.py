"""Incremental versions of the jobs for feeds that keep arriving."""
