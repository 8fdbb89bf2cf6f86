"""Batch jobs. Each reads from and writes to the given locations, and returns a report."""
