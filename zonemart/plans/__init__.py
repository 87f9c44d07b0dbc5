"""Marts and features composed from the operators, the incremental refresh, and the named jobs of (spark, data_dir) in *_jobs.py."""
