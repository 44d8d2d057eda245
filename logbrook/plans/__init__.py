"""Batch reports and ETL jobs."""
