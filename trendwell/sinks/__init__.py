"""Writers: idempotent partitioned tables and per-window text snapshots."""
