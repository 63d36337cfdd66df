"""Ready-to-run plans over a folder of tables stored as ``<name>.parquet``.

Each function takes ``(spark, tables_dir)`` plus optional parameters with the
production defaults, reads the tables it needs, and returns the result as a
DataFrame.  Plans that write (clones, staging, exports, new index states) put
their outputs in fresh folders under the session's shared checkpoint folder
and return what they read back.
"""
