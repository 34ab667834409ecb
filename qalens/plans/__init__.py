"""End-to-end jobs. Each ``run``-style function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one ``<table>.parquet`` per input table.
"""
