"""Use successive snapshots to reconstruct the change history that a full-overwrite sync discards."""
