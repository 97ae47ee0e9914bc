"""Readers and writers for CSV files, staging tables and published layers."""
