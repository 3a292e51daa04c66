"""Tests for the jobs that build the training table from stored responses."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest

from cohortwise.plans import catalog, ingest, tables
from cohortwise.session import session_settings
from cohortwise.sources import schemas
from cohortwise.sources.descriptions import read_descriptions
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    read_table,
    table_path,
)
from cohortwise.sources.sheets import read_typed_sheet
from cohortwise.streaming import portal
from cohortwise.streaming.runner import Arrivals
from tests.support import executed_plans, save, table, collect_tuples

# The students and malformed response bodies in this file are synthetic test data.
STUDENT = {"gpa": 3.1, "program": {"name": " Computer  Science "}}


def record(code, grade=None, term=None, name=None, level="First Level"):
    course = {
        "code": code,
        "name": name,
        "level": {"name": level},
        "term": {"name": term},
    }
    return {"grade": grade, "student": STUDENT, "course": course}


def responses(spark, path, *response_specs):
    rows = [
        {
            "response_id": response_id,
            "source_id": source_id,
            "fetched_at": datetime(2026, 6, 1, response_id),
            "status": status,
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for response_id, (source_id, status, body) in enumerate(response_specs)
    ]
    return save(table(spark, schemas.RESPONSE, *rows), path)


@pytest.fixture
def stored(spark, tmp_path):
    return responses(
        spark,
        tmp_path / "responses.parquet",
        (
            900777,
            200,
            [
                record("CS1", "B", name="x"),
                record("CS1", term="First", name="y"),
                record("MA2", "A"),
            ],
        ),
        (900777, 500, "<html>" + "x" * 2000),
        (900555, 200, "[{"),
        (900999, 200, {"content": [], "data": [record("IT9")], "student": STUDENT}),
        (
            900888,
            200,
            {
                "data": [
                    record("CS1", "C", term="Second"),
                    record("AI3", "A", level="Third Level"),
                ]
            },
        ),
    )


def test_ingest_replaces_source_ids_with_surrogate_keys_and_keeps_failures(
    spark, stored, tmp_path
):
    report = ingest.ingest_transcripts(spark, stored, f"{tmp_path}/out")
    assert report == {
        "responses_read": 5,
        "responses_rejected": 2,
        "transcripts": 4,
        "failed_transcripts": 1,
    }
    transcripts_df = read_records(
        spark, f"{tmp_path}/out/transcripts", schemas.TRANSCRIPT
    )
    assert collect_tuples(
        transcripts_df.selectExpr(
            "id", "gpa", "size(courses)", "error", "failed_original_studentid"
        )
    ) == [
        (1, None, 0, "invalid-json", 900555),
        (2, 3.1, 3, None, None),
        (3, 3.1, 2, None, None),
        (4, 3.1, 0, None, None),
    ]
    assert not any(
        "900777" in path.read_text()
        for path in tmp_path.glob("out/transcripts/*/part-*")
    )
    rejects_df = read_parquet(spark, f"{tmp_path}/out/rejects").selectExpr(
        "outcome", "length(raw_text)"
    )
    assert collect_tuples(rejects_df) == [("http-500", 1000), ("invalid-json", 2)]

    ingest.ingest_transcripts(
        spark,
        responses(spark, tmp_path / "new.parquet", (1, 404, "")),
        f"{tmp_path}/out",
    )
    assert collect_tuples(
        read_records(spark, f"{tmp_path}/out/transcripts", schemas.TRANSCRIPT), "error"
    ) == [("http-404",)]


def test_only_response_catalog_fills_missing_terms(spark, stored, tmp_path):
    assert ingest.classify_responses(spark, stored, f"{tmp_path}/sorted") == {
        "accepted": 3,
        "rejected": 2,
    }
    assert catalog.build_catalog(
        spark, f"{tmp_path}/sorted/accepted", f"{tmp_path}/a"
    ) == {"courses": 3}
    ingest.ingest_transcripts(spark, stored, str(tmp_path))
    assert catalog.extract_catalog(
        spark, f"{tmp_path}/transcripts", f"{tmp_path}/b"
    ) == {"courses": 0, "students": 0}

    courses = [
        {"code": "CS1", "name": "x"},
        {"code": "CS1", "name": "y", "term": "First"},
    ]
    (tmp_path / "old.json").write_text(
        json.dumps([{"id": 1, "program": "computer science", "courses": courses}])
    )
    assert catalog.extract_catalog(spark, f"{tmp_path}/old.json", f"{tmp_path}/b") == {
        "courses": 1,
        "students": 1,
    }
    built_df, extracted_df = (
        read_records(spark, f"{tmp_path}/{name}", schemas.CATALOG).filter(
            "code = 'CS1'"
        )
        for name in "ab"
    )
    assert (
        collect_tuples(built_df, "name", "term"),
        collect_tuples(extracted_df, "name", "term"),
    ) == ([("x", "First")], [("x", None)])
    lines = [
        line
        for path in sorted(tmp_path.glob("a/*/part-*"))
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["code"] for line in lines] == ["AI3", "CS1", "MA2"]


def test_catalog_exports_read_json_and_report_counts(spark, stored, tmp_path):
    source = tmp_path / "courses.json"
    courses = [
        {"code": "cs101", "level": "first level"},
        {"code": "STR900", "arabicName": "مقرر"},
        {"code": "C"},
        {},
    ]
    source.write_text(json.dumps(courses, indent=1))
    assert catalog.simplify_catalog(spark, str(source), f"{tmp_path}/a") == {
        "courses_read": 4,
        "courses_kept": 1,
    }
    assert (
        catalog.reduce_catalog(spark, str(source), f"{tmp_path}/b")["courses_removed"]
        == 3
    )
    assert catalog.export_descriptions(spark, str(source), f"{tmp_path}/c") == {
        "courses_saved": 2
    }
    [output_file] = tmp_path.glob("c/*/*.json")
    defaults = dict.fromkeys(("name", "arabicName", "type", "courseDescription"))
    expected = [
        defaults | {"code": "STR900", "arabicName": "مقرر"},
        defaults | {"code": "cs101"},
    ]
    assert json.loads(output_file.read_text(encoding="utf-8")) == {
        "programs": [],
        "courses": expected,
    }

    refresh_reports = [
        catalog.refresh_catalog(spark, stored, f"{tmp_path}/b", f"{tmp_path}/b")
        for _ in range(2)
    ]
    assert [
        (run["inserted"], run["unchanged"], run["unseen"]) for run in refresh_reports
    ] == [(3, 0, 1), (0, 3, 1)]


@pytest.mark.parametrize(
    "content",
    ['[{"code": "CS1"}, {"code": ', '{"code": "CS1"}\n{"code', '{"courses": []}'],
)
def test_invalid_catalog_raises_without_publishing_output(spark, tmp_path, content):
    (tmp_path / "courses.json").write_text(content)
    with pytest.raises(ValueError, match="courses.json is invalid"):
        catalog.simplify_catalog(spark, f"{tmp_path}/courses.json", f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        read_records(spark, f"{tmp_path}/out", schemas.COURSE_LIST)


def test_preparation_resumes_after_failure_and_reruns_on_new_input(
    spark, stored, tmp_path, monkeypatch
):
    def run_and_get_reuse_flags():
        return [
            stage["reused"]
            for stage in tables.prepare_training_table(
                spark, stored, f"{tmp_path}/run"
            ).values()
        ]

    def fail_after_partial_write(df, path, _):
        df.limit(0).write.json(f"{path}/v00000001")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "write_json", fail_after_partial_write)
        run_and_get_reuse_flags()
    assert run_and_get_reuse_flags() == [True, False, False, False]
    training_df = read_typed_sheet(spark, f"{tmp_path}/run/training_table")
    assert len(training_df.columns) == 14
    assert collect_tuples(training_df, "id", "CS1_grade", "MA2_grade", "program") == [
        (2, None, "A", "Computer  Science"),
        (3, "C", None, "Computer  Science"),
        (4, None, None, "Computer  Science"),
    ]
    assert run_and_get_reuse_flags() == [True] * 4

    responses(spark, tmp_path / "responses.parquet", (1, 200, [record("DS4", "P")]))
    assert run_and_get_reuse_flags() == [False] * 4
    assert collect_tuples(
        read_typed_sheet(spark, f"{tmp_path}/run/training_table"), "DS4_grade"
    ) == [("P",)]


def test_preparation_parses_bodies_once_and_scans_ids_and_catalog_once(
    spark, stored, tmp_path
):
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), executed_plans(spark) as plans:
        report = tables.prepare_training_table(spark, stored, f"{tmp_path}/run")
    scans = re.findall(r"Location: .*", "".join(plans))
    assert "".join(plans).count("parseJson") == 1
    assert sum("responses.parquet" in scan for scan in scans) == 2
    assert sum("/run/catalog/" in scan for scan in scans) == 1
    assert report["reduced_catalog"] == {
        "courses_read": 3,
        "courses_kept": 2,
        "courses_removed": 1,
        "reused": False,
    }


def test_preparation_matches_standalone_jobs_on_edge_cases(spark, tmp_path):
    course = {
        "code": " CS2",
        "arabicName": "مقرر",
        "courseDescription": {"courseDescription": "About."},
    }
    bodies = [
        None,
        "",
        "[]",
        json.dumps(
            [record(None), record(""), None, {"course": course}, record("CS1", "A")]
        ),
    ]
    bodies.append('{"data": 1, "data": [{"course": {"code": 7, "arabicName": "x"}}]}')
    rows = [
        {
            "response_id": response_id,
            "source_id": source_id,
            "status": 200,
            "body": body,
        }
        for response_id, (source_id, body) in enumerate(
            zip([None, 5, 5, 6, None], bodies)
        )
    ]
    source = save(
        table(spark, schemas.RESPONSE, *rows, *rows, {}), tmp_path / "responses.parquet"
    )
    report = tables.prepare_training_table(spark, source, f"{tmp_path}/run")
    assert report["ingest"] == ingest.ingest_transcripts(
        spark, source, f"{tmp_path}/ingest"
    ) | {"reused": False}
    assert catalog.build_catalog(spark, source, f"{tmp_path}/catalog") == {"courses": 3}
    for name, schema in {
        "ingest/transcripts": schemas.TRANSCRIPT,
        "catalog": schemas.CATALOG,
    }.items():
        pipeline_df, standalone_df = (
            read_records(spark, f"{root}/{name}", schema)
            for root in (tmp_path / "run", tmp_path)
        )
        assert collect_tuples(pipeline_df) == collect_tuples(standalone_df)


def test_catalog_reflects_responses_replaced_during_preparation(
    spark, stored, tmp_path, monkeypatch
):
    def ingest_then_replace(*args, **kwargs):
        report = ingest.ingest_transcripts(*args, **kwargs)
        responses(spark, tmp_path / "responses.parquet", (1, 200, [record("DS4", "P")]))
        return report

    monkeypatch.setattr(tables, "ingest_transcripts", ingest_then_replace)
    tables.prepare_training_table(spark, stored, f"{tmp_path}/run")
    assert collect_tuples(
        read_records(spark, f"{tmp_path}/run/catalog", schemas.CATALOG), "code"
    ) == [("DS4",)]


def test_large_transcript_is_deduplicated_and_nested_into_one_row(spark, tmp_path):
    df = spark.range(70_000).selectExpr(
        "1000 * id AS registration_id", "7L AS student_id", "string(id) AS grade"
    )
    for name, input_df in {"once": df, "twice": df.union(df)}.items():
        source = save(input_df, tmp_path / f"{name}.parquet")
        assert ingest.nest_registrations(spark, source, f"{tmp_path}/{name}") == {
            "transcripts": 1
        }
        transcripts_df = read_parquet(spark, f"{tmp_path}/{name}")
        assert collect_tuples(transcripts_df, "id", "courses.grade") == [
            (7, list(map(str, range(70_000))))
        ]


def test_training_table_preserves_student_ids_from_nested_registrations(
    spark, small_dir, tmp_path
):
    ingest.nest_registrations(
        spark, table_path(small_dir, "registrations"), f"{tmp_path}/nested"
    )
    student_count = tables.build_training_table(
        spark, f"{tmp_path}/nested", f"{tmp_path}/table"
    )["students_kept"]
    ids = set(collect_tuples(read_typed_sheet(spark, f"{tmp_path}/table"), "id"))
    assert len(ids) == student_count > 0 and ids <= set(
        collect_tuples(read_table(spark, small_dir, "registrations"), "student_id")
    )
    with pytest.raises(ValueError, match="no column id"):
        tables.build_training_table(
            spark, table_path(small_dir, "registrations"), f"{tmp_path}/table"
        )


def test_type_mismatch_becomes_null_without_dropping_record(spark, tmp_path):
    invalid_values = [True, False, [1], {"a": 1}]
    body = [
        {
            "grade": value,
            "points": value,
            "result": 80,
            "course": {"code": value, "name": "x", "numOfHours": value},
        }
        for value in invalid_values
    ]
    body += [
        {"result": " 80", "points": text, "course": {"name": "x", "numOfHours": text}}
        for text in ("12d", "0x1p3")
    ]
    body[0]["student"] = {"gpa": True, "total": 5, "program": {"name": ["X"]}}
    source = responses(spark, tmp_path / "in" / "responses.parquet", (1, 200, body))
    ingest.ingest_transcripts(spark, source, f"{tmp_path}/batch")
    portal.follow_transcripts(spark, Arrivals(f"{tmp_path}/in"), f"{tmp_path}/stream")
    batch_df = read_records(spark, f"{tmp_path}/batch/transcripts", schemas.TRANSCRIPT)
    for transcript in (
        batch_df.first(),
        portal.transcripts_table(spark, f"{tmp_path}/stream").read().first(),
    ):
        assert (transcript["gpa"], transcript["program"], transcript["total"]) == (
            None,
            None,
            5,
        )
        non_null_values = [
            [value for value in course if value is not None]
            for course in transcript["courses"]
        ]
        assert non_null_values == [["x", 80]] * 6
    assert catalog.build_catalog(spark, source, f"{tmp_path}/catalog") == {"courses": 0}


def test_ingest_parses_valid_body_with_very_large_string(spark, tmp_path):
    body = json.dumps(
        {
            "padding": "x" * 21_000_000,
            "content": [record("CS1", "B"), 7, record("MA2", "A")],
        }
    )
    source = responses(
        spark, tmp_path / "responses.parquet", (1, 200, body), (2, 200, body[:-1])
    )
    ingest.ingest_transcripts(spark, source, str(tmp_path))
    transcripts_df = read_records(spark, f"{tmp_path}/transcripts", schemas.TRANSCRIPT)
    assert collect_tuples(transcripts_df, "id", "gpa", "courses.code", "error") == [
        (1, 3.1, ["CS1", "MA2"], None),
        (2, None, [], "invalid-json"),
    ]


def test_large_catalog_is_exported_as_single_sorted_document(spark, tmp_path):
    source = save(
        spark.range(120_000).selectExpr("concat('CS', id) AS code"),
        tmp_path / "catalog.parquet",
    )
    codes = sorted(f"CS{number}" for number in range(120_000))
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, multi_partition_conf):
        assert catalog.export_descriptions(spark, source, f"{tmp_path}/out") == {
            "courses_saved": len(codes)
        }
        assert collect_tuples(
            read_descriptions(spark, f"{tmp_path}/out"), "position", "code"
        ) == list(enumerate(codes, 1))
    [output_file] = tmp_path.glob("out/*/*.json")
    assert [
        course["code"] for course in json.loads(output_file.read_bytes())["courses"]
    ] == codes


def test_multipart_catalog_export_is_sorted_without_concatenation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("cohortwise.sources.files.concatenate")
    courses = spark.range(5000).selectExpr(
        "concat('CS', id) AS code", "'مقرر' AS arabicname"
    )
    source = save(courses, tmp_path / "catalog.parquet")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert catalog.export_descriptions(
            spark, source, f"{tmp_path}/out", parts=True
        ) == {"courses_saved": 5000}
    part_files = sorted(tmp_path.glob("out/*/part-*"))
    actual = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]
    defaults = dict.fromkeys(("name", "type", "courseDescription")) | {
        "arabicName": "مقرر"
    }
    assert len(part_files) > 1
    assert actual == [
        defaults | {"code": code}
        for code in sorted(f"CS{number}" for number in range(5000))
    ]
