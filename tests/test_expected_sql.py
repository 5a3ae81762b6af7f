"""Jobs against DuckDB statements of their expected results, on the plain and the
odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from helpers import diff, duck_rows, rows_of, tables
from topiq.plans import archive, people, pipelines, positions, words

TABLES = ["messages", "consumer_positions", "landed_lines", "topic_catalog", "pipeline_specs"]

CASES = {
    "batch_offset_ranges": (positions.batch_offset_ranges, positions.BATCH_OFFSET_RANGES_SQL),
    "latest_saved_positions": (positions.latest_saved_positions, positions.LATEST_SAVED_POSITIONS_SQL),
    "resume_from_saved_positions": (positions.resume_from_saved_positions,
                                    positions.RESUME_FROM_SAVED_POSITIONS_SQL),
    "consumer_lag": (positions.consumer_lag, positions.CONSUMER_LAG_SQL),
    "consumer_time_lag": (positions.consumer_time_lag, positions.CONSUMER_TIME_LAG_SQL),
    "consumer_read_audit": (positions.consumer_read_audit, positions.CONSUMER_READ_AUDIT_SQL),
    "consumer_rewind": (positions.consumer_rewind, positions.CONSUMER_REWIND_SQL),
    "position_resets": (positions.position_resets, positions.POSITION_RESETS_SQL),
    "invalid_saved_positions": (positions.invalid_saved_positions, positions.INVALID_SAVED_POSITIONS_SQL),
    "offset_gaps": (positions.offset_gaps, positions.OFFSET_GAPS_SQL),
    "idle_partitions": (positions.idle_partitions, positions.IDLE_PARTITIONS_SQL),
    "offset_position_snapshot": (positions.offset_position_snapshot, positions.OFFSET_POSITION_SNAPSHOT_SQL),
    "offset_commit_log": (pipelines.offset_commit_log, pipelines.OFFSET_COMMIT_LOG_SQL),
    "dedupe_message_archive": (archive.dedupe_message_archive, archive.DEDUPED_ARCHIVE_SQL),
    "redelivered_copies": (archive.redelivered_copies, archive.REDELIVERED_COPIES_SQL),
    "key_volume": (archive.key_volume, archive.KEY_VOLUME_SQL),
    "partition_skew": (archive.partition_skew, archive.PARTITION_SKEW_SQL),
    "topic_volume_per_batch": (archive.topic_volume_per_batch, archive.TOPIC_VOLUME_PER_BATCH_SQL),
    "unregistered_topic_partitions": (archive.unregistered_topic_partitions,
                                      archive.UNREGISTERED_TOPIC_PARTITIONS_SQL),
    "read_topic_from_latest": (archive.read_topic_from_latest, archive.READ_TOPIC_FROM_LATEST_SQL),
    "people_json_scan": (people.people_json_scan, people.PEOPLE_JSON_SQL),
    "people_names": (people.people_names, people.PEOPLE_NAMES_SQL),
    "people_age_plus_one": (people.people_age_plus_one, people.PEOPLE_AGE_PLUS_ONE_SQL),
    "people_older_than_21": (people.people_older_than_21, people.PEOPLE_OLDER_THAN_21_SQL),
    "people_count_by_age": (people.people_count_by_age, people.PEOPLE_COUNT_BY_AGE_SQL),
    "people_temp_view_query": (people.people_temp_view_query, people.PEOPLE_JSON_SQL),
    "people_global_view_query": (people.people_global_view_query, people.PEOPLE_JSON_SQL),
    "table_preview": (people.table_preview, people.PEOPLE_PREVIEW_SQL),
    "file_word_count": (words.file_word_count, words.FILE_WORD_COUNT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables(scale)
    got = rows_of(job(spark, folder))
    want = duck_rows(sql, folder, TABLES)
    assert got == want, diff(got, want)
