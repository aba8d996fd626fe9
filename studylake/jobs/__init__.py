"""Batch jobs that read a source, run a plan and write tables. All are safe to rerun after an interruption."""
