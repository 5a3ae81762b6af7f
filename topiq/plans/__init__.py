"""Jobs: named compositions of sources, operators and sinks.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame`` that
reads its input tables from ``tables_dir`` and returns its result.  Jobs
that must leave a table behind (a quarantine, an offset log, files per
batch) write it under the session's shared folder and return what they
wrote, read back.
"""
