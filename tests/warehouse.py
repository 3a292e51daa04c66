"""A small test warehouse of edge-case rows. All data, including the malformed strings, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from cohortwise.domain import PROGRAMS
from cohortwise.sources.schemas import TABLES
from tests.support import save, table

SHEET_COLUMNS = (
    *(f"cs1_{mark}" for mark in ("grade", "points", "termwork", "examwork", "result")),
    *(
        "ma_2_termwork",
        "ma_2_grade",
        "hu3_result",
        "gpa",
        "min_gpa",
        "notes",
        "program",
    ),
)
SCHEMAS = {
    **TABLES,
    "grade_sheets": "id bigint, "
    + ", ".join(f"{name} string" for name in SHEET_COLUMNS),
}

DEPARTMENTS = ("AI", "CS", "DS", "IS", "IT")
CODES = (
    "CS1",
    "CS1",
    "cs1",
    " CS1",
    "MA_2",
    "HU3",
    "hu4",
    "STR5",
    "X",
    "",
    " ",
    'A"I,`6.',
    "É7",
    "\U0001f4d8",
    "\uff21",
)
GRADES = ("A+", "B", "P", "F", "b+", " A\xa0", "", "nan", "~")
LEVELS = ("First Level", " second level\t", "First  Level", "Third Level", "")
TYPES = ("General", "SPECIALIZATION MANDATORY\u2003", "")
TEXTS = (
    "plain",
    " padded\u3000",
    "",
    'a "quote", a \\ and\na break',
    "cr\r\nlf\r",
    "مقرر \U0001f4d8",
    "#",
)
PROGRAM_NAMES = (
    *(name.title() for name in PROGRAMS),
    "computer  science",
    "\tCOMPUTER\xa0SCIENCE ",
    "General",
    " ",
    "",
)
PROGRAM_LABELS = (
    *PROGRAM_NAMES,
    "cs",
    " AI",
    "It\n",
    "Decision Track",
    "Operations Research & Decision Support",
    "MI",
)
CELLS = (
    "3",
    "2.50",
    "27",
    ".5",
    "4.",
    " 1e1\xa0",
    "-2",
    "+0.25",
    "27,5",
    "1e999",
    "Infinity",
    "1d",
    "\u0663",
    "NA",
    " NA",
    "",
)
INVALID_BODIES = (
    "",
    " ",
    "[]",
    "null",
    "7",
    '"text"',
    "{}",
    "[1] junk",
    "[{}],[{}]",
    "[{",
    "<html>" + "\U0001f4d8" * 1200,
)
NUMBERS = (
    4,
    3.7,
    -3.7,
    1.0,
    1e3,
    "3.7",
    " 12 ",
    "1,204",
    "NaN",
    True,
    {"amount": 3},
    [],
    2**31 - 1,
    2**31,
    "99999999999",
)


def write(
    spark: SparkSession, warehouse_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write all warehouse tables as Parquet. Any table missing from `tables` is written with no rows."""
    for name, schema in SCHEMAS.items():
        save(
            table(spark, schema, *tables.get(name, ())),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


class EdgeCaseRowGenerator:
    """Generate seeded random rows with valid keys and required columns; any other value, field or element may be null."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for every table, keyed by table name."""
        return {
            "registrations": self._with_copies(
                [self._registration(i) for i in range(400)]
            ),
            "portal_responses": [self._response(i) for i in range(120)],
            "transcripts": [self._transcript(i) for i in range(60)],
            "grade_sheets": [self._sheet(i) for i in range(80)],
            "course_catalog": [
                self._catalog_course(code) for code in sorted({*CODES, "IT9"} - {"X"})
            ],
            "rubrics": [
                *(
                    self._rubric(version, count)
                    for version, count in (("v0", 0), ("v1", 3), ("v2", 20), ("v10", 8))
                ),
                self._rubric("v11", 2) | {"departments": []},
            ],
            "questionnaire_answers": self._with_copies(self._answers()),
            "declarations": [
                self._declaration(student_id) for student_id in range(5, 75)
            ],
            "model_registry": [
                self._model(name, count)
                for name, count in (("a", 25), ("b", 0), ("z", 4))
            ],
            "model_scores": self._scores(),
            "listing_feed": self._with_copies([self._feed_entry(i) for i in range(50)]),
            "online_courses": [
                self._listing(listing_id)
                for listing_id in ("a", "b", "7", "old", "older")
            ],
        }

    def _maybe(self, value):
        return None if self._random.random() < 0.08 else value

    def _any(self, *values):
        return self._maybe(self._random.choice(values))

    def _some(self, factory, max_size: int) -> list:
        return [
            self._maybe(factory()) for _ in range(self._random.randint(0, max_size))
        ]

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.sample(rows, len(rows) // 10)
        return self._random.sample(rows, len(rows))

    def _time(self) -> datetime:
        """Return a random timestamp around the hour skipped when US daylight saving time starts."""
        return datetime(2026, 3, 8, 1) + timedelta(
            minutes=30 * self._random.randrange(6)
        )

    def _marks(self) -> dict:
        if self._random.random() < 0.15:
            return {}
        numeric_marks = {
            mark: self._any(0.0, 2.2, 30.5, 0.1 + 0.2)
            for mark in ("points", "termWork", "examWork", "result")
        }
        return {"grade": self._any(*GRADES), **numeric_marks}

    def _record(self) -> dict:
        def make_name_struct(*names: str):
            return self._maybe({"name": self._any(*names)})

        student = {
            field: self._any(2.5, 3.25, 100.0)
            for field in ("gpa", "total", "grade4TotalCourses", "percentage")
        }
        student["program"] = self._maybe(
            {"name": self._any(*PROGRAM_NAMES), "minGpa": self._any(2.0)}
        )
        course = {
            "code": self._any(*CODES),
            "name": self._any(*TEXTS),
            "arabicName": self._any(*TEXTS),
            "numOfHours": self._any(0, 3),
            "level": make_name_struct(*LEVELS),
            "term": make_name_struct("First Term", " Second", None, None),
            "type": make_name_struct(*TYPES),
            "courseDescription": self._maybe({"courseDescription": self._any(*TEXTS)}),
        }
        registration_period = {
            "level": make_name_struct(*LEVELS),
            "term": make_name_struct(*TEXTS),
        }
        return {
            **self._marks(),
            **registration_period,
            "student": self._maybe(student),
            "course": self._maybe(course),
        }

    def _registration(self, index: int) -> dict:
        student_id = self._random.choice(
            [0, self._random.randrange(40), self._random.randrange(40)]
        )
        return {
            "registration_id": index - 50,
            "student_id": student_id,
            "recorded_at": self._time(),
            **_lowercase_keys(self._record()),
        }

    def _response(self, response_id: int) -> dict:
        schema_violations = (
            {},
            {},
            {},
            {"result": "withheld"},
            {"course": "none"},
            {"student": []},
            {"GRADE": "A", "points": {}},
        )
        records = self._some(
            lambda: self._record() | self._random.choice(schema_violations), 6
        ) + self._random.choice([[], [], [5]])
        student = self._record()["student"]
        payload_variants = (
            *[records] * 4,
            {"content": records, "student": student},
            {"content": "none", "data": records},
            {"content": [], "data": records},
            {"Content": records},
            {"student": student},
        )
        body = "\n " + json.dumps(
            self._random.choice(payload_variants), ensure_ascii=response_id % 2 == 0
        )
        return {
            "response_id": response_id,
            "source_id": self._random.randrange(-5, 55) * 2**56,
            "fetched_at": self._time(),
            "status": self._any(*[200] * 12, 404),
            "transport_error": self._any(*[None] * 15, "", "timed out"),
            "body": body if self._random.random() < 0.8 else self._any(*INVALID_BODIES),
        }

    def _transcript(self, index: int) -> dict:
        def make_course() -> dict:
            text_fields = {
                field: self._any(*TEXTS)
                for field in ("name", "level", "term", "type", "register_level")
            }
            return {
                "code": self._any(*CODES),
                "credit_hours": self._any(3),
                **text_fields,
                **_lowercase_keys(self._marks()),
            }

        profile = {
            "program": self._any(*PROGRAM_NAMES),
            "gpa": self._any(2.5, 1e-7, 3.0),
            "min_gpa": self._any(2.0),
        }
        return {
            "id": index * 7919 % 101,
            **profile,
            "courses": self._some(make_course, 12),
        }

    def _sheet(self, index: int) -> dict:
        cells = {
            name: self._any(*(GRADES if name.endswith("_grade") else CELLS))
            for name in SHEET_COLUMNS
        }
        return {
            "id": index - 3,
            **cells,
            "notes": self._any(*TEXTS),
            "program": self._any(*PROGRAM_NAMES, "nan", " nan"),
        }

    def _catalog_course(self, code: str) -> dict:
        text_fields = {
            field: self._any(*TEXTS)
            for field in ("name", "arabicname", "term", "coursedescription")
        }
        level = self._any(*LEVELS, *LEVELS[:2], *LEVELS[:2])
        return {
            "code": code,
            **text_fields,
            "credithours": self._any(3),
            "level": level,
            "type": self._any(*TYPES),
        }

    def _rubric(self, version: str, num_questions: int) -> dict:
        def make_score() -> dict:
            return {
                "department": self._any(*DEPARTMENTS, "MI"),
                "points": self._any(0.0, 0.1, 0.2, 0.3, 3.0, 15.0, -1.0),
            }

        def make_question(question_id: str | None) -> dict:
            answers = [
                {"id": answer_id, "scores": self._maybe(self._some(make_score, 7))}
                for answer_id in ("a", "b", "a", None, "c")
            ]
            return {"id": question_id, "answers": [None, *answers]}

        questions = [make_question(f"Q{i}") for i in range(1, num_questions + 1)]
        invalid_questions = (
            [None, make_question(None), make_question("Q1")] if num_questions else []
        )
        questions_without_answers = (
            [{"id": "Q30", "answers": None}] if version == "v10" else []
        )
        department_codes = self._some(
            lambda: {
                "code": self._any("DS", "is", "IT"),
                "name": self._any("decision track", "General"),
            },
            8,
        )
        return {
            "rubric_version": version,
            "departments": [None, *self._random.sample(DEPARTMENTS, 4), "CS"],
            "department_codes": self._maybe(department_codes),
            "questions": questions + invalid_questions + questions_without_answers,
        }

    def _answers(self) -> list[dict]:
        events = []
        for _ in range(170):
            submission = {
                "student_id": self._random.randrange(60),
                "rubric_version": self._random.choice(
                    ["v1", "v1", "v2", "v2", "v2", "v10", "v11", "v0", "draft"]
                ),
                "wave": self._random.choice([1, 1, 1, 2, 2, 3]),
            }
            answers = [
                (f"Q{i}", self._random.choice("abc"))
                for i in range(1, self._random.choice([3, 21, 21, 21]))
            ]
            answers += [
                (
                    self._random.choice(["Q1", "Q2", "q1", "Q30"]),
                    self._any("a", "b", "c", " a", "x"),
                )
            ]
            events += [
                {
                    **submission,
                    "question_id": q,
                    "answer_id": a,
                    "answered_at": self._time(),
                }
                for q, a in answers
            ]
        return [
            {"event_id": i, **event}
            for i, event in enumerate(self._random.sample(events, len(events)))
        ]

    def _declaration(self, student_id: int) -> dict:
        return {
            "student_id": student_id,
            "cohort": self._any(0, 2020, 2021),
            "declared_program": self._any(*PROGRAM_LABELS, *DEPARTMENTS),
            "declared_at": self._any(
                datetime(2021, 12, 31, 23, 59),
                datetime(2022, 1, 1),
                datetime(2024, 1, 1),
            ),
            "advisor_pick": self._any(*PROGRAM_LABELS),
            "satisfaction": self._any(1, 3, 5),
            "regret": self._any(True, False, None),
        }

    def _model(self, name: str, num_features: int) -> dict:
        suffixes = (
            "grade",
            "grade",
            "points",
            "termWork",
            "examWork",
            "result",
            "registered",
            "termwork",
            "grade ",
        )
        features = [
            self._maybe(f"{self._random.choice(CODES)}_{self._random.choice(suffixes)}")
            for _ in range(num_features)
        ]
        non_course_features = (
            [" GPA ", "grade4TotalCourses", "program", "grade", "gpa", "gpa"]
            if num_features
            else []
        )
        return {
            "model_name": name,
            "registered_at": self._time(),
            "features": features + non_course_features,
        }

    def _scores(self) -> list[dict]:
        probabilities = (0.0, 0.1, 0.2, 0.3, 0.3, 0.7, 1.0)
        return [
            {
                "student_id": student_id,
                "model_name": model_name,
                "label": label,
                "probability": self._random.choice(probabilities),
            }
            for student_id in range(70)
            for model_name in ("a", "b", "unregistered")
            for label in self._random.sample(PROGRAM_LABELS, self._random.randint(0, 7))
        ]

    def _feed_entry(self, entry_id: int) -> dict:
        def make_result() -> dict:
            text_fields = {
                key: self._any(*TEXTS, 12, 1.5, ["x"], "\U0001f4d8" * 2100)
                for key in ("title", "url", "description")
            }
            numeric_fields = {
                key: self._any(*NUMBERS)
                for key in ("rating", "reviews", "price", "score")
            }
            listing_id = self._any(
                "a",
                "A",
                " a",
                "b",
                7,
                "7",
                7.5,
                "",
                "\U0001f4d8" * 501,
                *(f"n{i}" for i in range(20)),
            )
            return {
                "id": listing_id,
                "source": self._any("one", "two", ""),
                **text_fields,
                **numeric_fields,
            }

        results_json = json.dumps(
            [*self._random.choice([[], ["stray"]]), *self._some(make_result, 6)]
        )
        return {
            "entry_id": entry_id,
            "scraped_at": self._time(),
            "code": self._any(*CODES, "C" * 40),
            "name": self._any(*TEXTS),
            "results": (
                results_json
                if self._random.random() < 0.8
                else self._any(*INVALID_BODIES)
            ),
        }

    def _listing(self, listing_id: str) -> dict:
        required_fields = {
            "id": listing_id,
            "course_code": self._random.choice(CODES),
            "course_name": "",
            "source": "one",
            "title": "t",
        }
        return {
            **required_fields,
            "score": self._any(1.0, 4.0),
            "reviews": self._any(5),
            "last_updated": self._any(self._time()),
        }


def _lowercase_keys(value):
    return (
        {key.lower(): _lowercase_keys(item) for key, item in value.items()}
        if isinstance(value, dict)
        else value
    )
