"""Jobs that read and write the rate store."""
