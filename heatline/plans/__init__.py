"""Named queries over a directory of stored feeds.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Those ending in ``_stream`` replay
the stored feed through a streaming job. Where a result can be expressed in SQL, a DuckDB reference
query is defined next to the function and the tests compare their outputs.
"""
