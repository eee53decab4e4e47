"""Writers: topic fan-out, upsert compaction, dimension storage, serving
tables."""
