"""Runnable jobs over stored tables, SQL statements of their results, and refreshes."""
