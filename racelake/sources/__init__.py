"""Sources: stored tables, landed CSV text, and size checks for broadcasts."""
