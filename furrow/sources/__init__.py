"""Readers and writers: Parquet snapshots, landing text files, CSV/TSV and partitioned folders."""
