"""Readers and writers for input tables, incoming CSV files, reports, stored tables and scratch space."""
