"""Structured Streaming jobs: tables kept current as input files arrive.

Every stream reads a folder (or file pattern) of Parquet files with a declared
schema, keeps its progress and state under a checkpoint folder, and writes
through a sink that a replayed micro-batch cannot double count.
"""
