"""Readers and writers for input tables, incoming CSV files, stored tables and exported documents."""
