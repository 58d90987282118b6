"""Jobs: each reads the project's tables from a folder and returns one result table.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``.
"""
