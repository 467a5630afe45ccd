"""Column expressions shared by the jobs: time buckets, predicates and aggregates."""
