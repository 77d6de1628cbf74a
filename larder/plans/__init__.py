"""Warehouse builders, marts, reports and load jobs, each a DataFrame plan."""
