"""Individual steps of the load jobs, for debugging a load."""
