"""Ready-made jobs over a folder of stored tables, one function per report."""
