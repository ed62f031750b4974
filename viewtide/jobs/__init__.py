"""Jobs over a workspace folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (layout in :mod:`viewtide.sources.tables`) and returns a
DataFrame.  Jobs that write (reports, progress, streaming sinks) write under a
fresh folder inside the session's shared checkpoint folder and return what
they wrote, read back.  Many modules also hold DuckDB SQL over
the same tables, used by the tests as an independent statement of the result.
"""
