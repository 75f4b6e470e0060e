"""Jobs that modify data: syncs, backfills, partitioned upserts, archiving and retention."""
