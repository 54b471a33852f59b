"""Writers for single CSV files, capture files and incrementally written tables.

These writers never overwrite or delete data that existed before the run.
"""
