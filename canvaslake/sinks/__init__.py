"""Publishing tables: dated snapshots, compaction, partitioned layouts, merges."""
