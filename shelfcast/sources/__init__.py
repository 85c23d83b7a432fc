"""Readers for source tables, delivered CSV files and audit logs."""
