"""Batch jobs. Each is safe to rerun after an interruption and returns a report of the run."""
