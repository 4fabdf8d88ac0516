"""Jobs: read a folder of loaded tables, run operators, return the result.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame, so a
caller can ``explain()`` it, write it, or compose it further.
"""
