"""Read-only audits of the bucket, its batches, the ledger and the warehouse."""
