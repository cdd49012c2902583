"""Batch jobs that write to a warehouse: loads, builds, reports and incremental updates."""
