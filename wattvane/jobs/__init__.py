"""Batch jobs that write tables to an output folder and are safe to interrupt and rerun."""
