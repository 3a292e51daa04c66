"""Tests that streams recover from mid-batch failures and are independent of arrival order and batch boundaries."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwise.domain import PROGRAMS
from cohortwise.queries import streams
from cohortwise.queries.definitions import build_sql
from cohortwise.sources import schemas
from cohortwise.sources.keyed_table import KeyedTable
from cohortwise.sources.records import table_path
from cohortwise.streaming import portal
from cohortwise.streaming.registrations import follow_marks, marks_table
from cohortwise.streaming.runner import Arrivals, replay_table
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    save,
    table,
    collect_tuples,
)


def deliver(source_path, stream_dir, num_files):
    """Randomly split a table into files and return a stream source that reads one file per micro-batch."""
    arrow_table = pq.read_table(source_path)
    stream_dir.mkdir()
    for i, indices in enumerate(
        np.array_split(
            np.random.default_rng(5).permutation(len(arrow_table)), num_files
        )
    ):
        pq.write_table(arrow_table.take(indices), stream_dir / f"{i}.parquet")
    return Arrivals(str(stream_dir), files_per_batch=1, partitions=2)


@pytest.fixture
def run_with_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    """Fail a stream after its second micro-batch is written but before Spark commits it, then restart the stream."""

    def run(query, table_name):
        stream_source = deliver(
            table_path(odd_dir, table_name), tmp_path / "arrivals", 4
        )
        monkeypatch.setattr(
            streams, "_replay", lambda *_: (stream_source, str(tmp_path))
        )
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(self, changes, batch=None):
            applied = original_upsert(self, changes, batch)
            if batch and batch[1] == 1:
                raise InterruptedError("This stop is made up for the test.")
            return applied

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            query(spark, odd_dir)
        return query(spark, odd_dir)

    return run


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (streams.stream_crawl_health, "portal_responses"),
        (streams.stream_latest_attempts, "registrations"),
        (streams.stream_course_catalog, "registrations"),
        (streams.stream_questionnaire_scores, "questionnaire_answers"),
    ],
)
def test_restarted_stream_does_not_drop_or_duplicate_rows(
    run_with_a_stop, odd_dir, query, source
):
    assert_matches_sql(run_with_a_stop(query, source), query.__name__, odd_dir)


def test_restarted_ingest_writes_complete_transcripts_and_each_reject_once(
    spark, run_with_a_stop, odd_dir, tmp_path
):
    assert_matches_sql(
        run_with_a_stop(streams.stream_transcript_ingest, "portal_responses"),
        "stream_transcript_ingest",
        odd_dir,
    )
    failures = (
        connect_duckdb(odd_dir)
        .sql(build_sql("classify_payloads"))
        .filter("NOT accepted")
        .order("response_id")
    )
    assert (
        collect_tuples(portal.rejects_table(spark, str(tmp_path)).read())
        == failures.fetchall()
    )
    assert (
        portal.transcripts_table(spark, str(tmp_path))
        .read()
        .filter("size(courses) <> record_count")
        .isEmpty()
    )


def test_restarted_upload_scoring_matches_single_batch(
    spark, run_with_a_stop, odd_dir, saved_model, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "train_advising_model", lambda *_: saved_model)
    restarted_rows = collect_tuples(
        run_with_a_stop(streams.stream_upload_scoring, "portal_responses")
    )
    single_batch_source = deliver(
        table_path(odd_dir, "portal_responses"), tmp_path / "whole", 1
    )
    assert portal.score_uploads(
        spark,
        single_batch_source,
        saved_model,
        table_path(odd_dir, "rubrics"),
        f"{tmp_path}/b",
    ) == {"batches": 1}
    assert restarted_rows == collect_tuples(
        portal.upload_scores_table(spark, f"{tmp_path}/b").read()
    )
    assert {row[0]: row[1] for row in restarted_rows} == {
        response_id: bool(records)
        for response_id, records in read_uploads(odd_dir).items()
    }
    rejected_ids = [
        row[:1] for row in restarted_rows if row[1:] == (False, None, None, None)
    ]
    assert (
        collect_tuples(portal.rejects_table(spark, str(tmp_path)).read(), "response_id")
        == rejected_ids
    )


def read_uploads(warehouse_dir):
    """Map each response ID to its records, or to an empty list if the body is not a top-level JSON array of objects."""
    uploads = {}
    for response_id, body in (
        connect_duckdb(warehouse_dir)
        .sql("SELECT response_id, body FROM portal_responses")
        .fetchall()
    ):
        try:
            root = json.loads(body or "")
        except ValueError:
            root = None
        uploads[response_id] = (
            root
            if isinstance(root, list) and all(isinstance(item, dict) for item in root)
            else []
        )
    return uploads


def test_upload_scoring_accuracy_is_better_than_chance(spark, data_dir):
    uploads = read_uploads(data_dir)
    match_counts = Counter()
    for row in (
        streams.stream_upload_scoring(spark, data_dir).filter("accepted").collect()
    ):
        student = uploads[row["response_id"]][0].get("student") or {}
        assert row["gpa"] == student.get("gpa") and 0.2 <= row["confidence"] <= 1
        if code := PROGRAMS.get((student.get("program") or {}).get("name", "").lower()):
            match_counts[code == row["department"]] += 1
    assert match_counts[True] / match_counts.total() >= 0.45


def test_unparseable_mark_is_treated_as_zero_not_missing(
    spark, small_dir, saved_model, tmp_path
):
    def make_upload(response_id, result):
        marks = {"termWork": 38, "examWork": 58, "result": result}
        records = [
            {**marks, "course": {"code": code}}
            for code in ("CS1104", "CS1204", "AI2108", "IS1216", "IT1112")
        ]
        return {"response_id": response_id, "body": json.dumps(records)}

    save(
        table(
            spark,
            schemas.RESPONSE,
            make_upload(1, "withheld"),
            make_upload(2, 0),
            make_upload(3, None),
        ),
        tmp_path / "in/0.parquet",
    )
    portal.score_uploads(
        spark,
        Arrivals(f"{tmp_path}/in"),
        saved_model,
        table_path(small_dir, "rubrics"),
        str(tmp_path),
    )
    unparseable, zero, missing = (
        row[1:]
        for row in collect_tuples(
            portal.upload_scores_table(spark, str(tmp_path)).read()
        )
    )
    assert unparseable == zero != missing


def test_scoring_handles_batch_with_only_rejected_uploads(
    spark, small_dir, saved_model, tmp_path
):
    save(
        table(spark, schemas.RESPONSE, {"response_id": 1, "body": '{"content": [{}]}'}),
        tmp_path / "in/0.parquet",
    )
    rubrics_path = table_path(small_dir, "rubrics")
    portal.score_uploads(
        spark, Arrivals(f"{tmp_path}/in"), saved_model, rubrics_path, str(tmp_path)
    )
    assert collect_tuples(portal.upload_scores_table(spark, str(tmp_path)).read()) == [
        (1, False, None, None, None)
    ]


def test_table_with_enough_files_is_replayed_in_place(spark, tmp_path):
    spark.range(0, 60, 1, 6).write.parquet(f"{tmp_path}/table")
    stream_source = replay_table(spark, f"{tmp_path}/table", f"{tmp_path}/copy")
    assert (stream_source.folder, stream_source.files_per_batch) == (
        f"{tmp_path}/table",
        2,
    )
    assert not (tmp_path / "copy").exists()


def test_large_backfill_respects_batch_byte_limit_and_is_compacted(
    spark, odd_dir, tmp_path
):
    stream_dir = deliver(
        table_path(odd_dir, "registrations"), tmp_path / "arrivals", 5
    ).folder
    max_file_size = max(
        path.stat().st_size for path in (tmp_path / "arrivals").iterdir()
    )
    stream_source = replay_table(
        spark, stream_dir, f"{tmp_path}/unused", bytes_per_batch=max_file_size
    )
    assert follow_marks(spark, stream_source, f"{tmp_path}/out") == {"batches": 5}
    marks_df = marks_table(spark, f"{tmp_path}/out").read()
    assert (
        len({file_path.rpartition("/")[0] for file_path in marks_df.inputFiles()}) == 1
    )
    assert marks_df.count() == len(
        connect_duckdb(odd_dir).sql(build_sql("latest_attempt")).fetchall()
    )
