"""Batch jobs that write the raw, bronze, silver and serving layers."""
