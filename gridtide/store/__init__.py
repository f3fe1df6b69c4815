"""Parquet tables on a shared file system: the store, its tables and scratch space for jobs."""
