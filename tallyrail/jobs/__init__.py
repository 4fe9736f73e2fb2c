"""Idempotent batch jobs that write tables. Rerunning an interrupted job creates no duplicates."""
