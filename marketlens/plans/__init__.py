"""Runnable jobs: each takes a session and the input folder and returns a DataFrame."""
