"""Column expressions shared by the jobs: text, tax IDs, dates and numbers.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation on the executors.
"""
