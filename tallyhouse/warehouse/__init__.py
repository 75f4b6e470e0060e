"""Warehouse backends: keyed tables with staging tables and a ledger, in Parquet or a relational database."""
