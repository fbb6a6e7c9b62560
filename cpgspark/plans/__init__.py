"""Runnable jobs: each takes a session and a folder of tables and returns a
DataFrame, loading only the tables (and columns) it needs."""
