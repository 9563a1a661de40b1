"""Transfer specifications, read partitioning and pre-run validation of stored configurations."""
