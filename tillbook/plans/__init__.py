"""Batch jobs that write to the lake. All of them are safe to rerun after a failure."""
