"""procurisk: procurement-risk analytics as PySpark DataFrame jobs.

The library cleans public registers, links the people and companies in them
to public-procurement records, detects suspicious bidding patterns and builds
risk matrices for suppliers, lots, buyers, agencies and politicians.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst plans the
whole chain; jobs in :mod:`procurisk.plans` read a folder of Parquet tables
and wire the operators together.
"""

__all__ = ["schemas", "session"]
