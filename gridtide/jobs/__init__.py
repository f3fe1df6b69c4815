"""Batch jobs that write data. Each is safe to rerun after an interruption at any point."""
