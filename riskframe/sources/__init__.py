"""Readers and writers: Parquet tables, cohort CSV files, older record layouts, the model store."""
