"""Jobs: read a folder of stored tables, compose operators with documented defaults, write results."""
