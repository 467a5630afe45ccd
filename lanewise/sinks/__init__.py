"""Writers that never overwrite existing output and apply batches idempotently."""
