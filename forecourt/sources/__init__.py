"""Readers for Parquet tables, folders of price files and archives."""
