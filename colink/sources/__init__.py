"""I/O utilities for paths, text files, Parquet tables and shared scratch space."""
