"""Inputs and stored tables: Parquet tables, landed text files and keyed word tables."""
