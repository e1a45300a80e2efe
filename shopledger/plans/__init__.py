"""Report jobs: each function takes conformed or current DataFrames and returns a DataFrame.

Modules ending in a job function of ``(spark, root)`` read the raw export tables
under ``root``, build the current tables and run one report over them.
"""
