"""Named jobs over a folder of landing tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
