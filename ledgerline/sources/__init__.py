"""Readers: Parquet tables, CSV and JSON files, API payloads, REST endpoints, lake folders."""
