"""topiq: SQL over message streams and files, on Spark.

A job reads a topic (or an archive of topic messages, or landed files),
decodes JSON or delimited payloads into columns, runs Spark SQL per
micro-batch or over the whole stream, encodes the result as messages and
writes it to a topic, files or the console, keeping a queryable record of
the offsets it consumed.  Every step is a ``DataFrame -> DataFrame``
operator, so the same code serves a live stream (inside ``foreachBatch``)
and a bounded replay of archived messages.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value, so UDFs and
    per-partition functions defined here run on executors that do not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
