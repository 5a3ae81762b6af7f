"""Jobs over the compacted topic ``pair_state``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.functions.json import json_rows
from topiq.functions.text import is_blank
from topiq.operators.decode import field_schema
from topiq.operators.state import newest_per_key, with_state_at
from topiq.sources.archive import distinct_messages, payload, read_messages, topic_messages

STATE_TOPIC = "pair_state"
STATE_FIELDS = "c1 c2"


def pair_state_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table that the topic ``pair_state`` describes: the newest
    value of every key, without deleted keys.  A payload that doesn't decode
    to exactly one row gives null fields."""
    msgs = topic_messages(read_messages(spark, tables_dir), STATE_TOPIC)
    newest = newest_per_key(msgs).where(F.col("value").isNotNull())
    text = newest.select("partition", payload("key").alias("key"), "offset", payload().alias("payload"))
    rows = F.when(~is_blank(F.col("payload")), json_rows(F.col("payload"), field_schema(STATE_FIELDS)))
    one = F.when(F.size(rows) == 1, F.get(rows, F.lit(0)))
    return text.select("partition", "key", "offset", one.alias("row")).select("partition", "key", "offset", "row.c1", "row.c2")


def row_events_with_pair_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``row_events`` message with the ``pair_state`` payload that its
    key had at that moment, and that payload's offset."""
    msgs = read_messages(spark, tables_dir)
    events = distinct_messages(topic_messages(msgs, "row_events"), ["key", "timestamp"]).drop("topic")
    states = distinct_messages(topic_messages(msgs, STATE_TOPIC), ["key", "timestamp", payload().alias("value")]).drop("topic")
    return with_state_at(events, states).select("partition", "offset", payload("key").alias("key"), "state_offset", "state")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statement over the tables registered as views under their own
# names; the tests compare the job with it. The state is left as bytes.

ROW_EVENTS_WITH_PAIR_STATE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
matched AS (
  SELECT e."partition", e."offset", s."offset" AS state_offset, s."partition" AS state_partition,
         row_number() OVER (PARTITION BY e."partition", e."offset"
                            ORDER BY s."timestamp" DESC, s."offset" DESC, s."partition" DESC) AS rn
  FROM m e JOIN m s ON s.topic = 'pair_state' AND s.key = e.key AND s."timestamp" <= e."timestamp"
  WHERE e.topic = 'row_events')
SELECT e."partition", e."offset", decode(e.key) AS key, x.state_offset, s.value AS state
FROM m e LEFT JOIN matched x ON x."partition" = e."partition" AND x."offset" = e."offset" AND x.rn = 1
         LEFT JOIN m s ON s.topic = 'pair_state' AND s."partition" = x.state_partition AND s."offset" = x.state_offset
WHERE e.topic = 'row_events'
"""
