"""Readers and writers for CSV files, date-partitioned tables, catalogs and databases."""
