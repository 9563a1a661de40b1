"""Transfer audit log: writing, compaction, reporting and analysis."""
