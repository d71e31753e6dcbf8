"""Named reports and jobs, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the order tables as Parquet
(``order_messages.parquet``, ``archive_lines.parquet``,
``item_catalogue.parquet``, ``served_totals.parquet``,
``served_changes.parquet``).  Every plan returns a DataFrame and leaves the
action to the caller.
"""
