"""Batch jobs that read and write tables and can be rerun after an interruption."""
