"""Validate and flatten the questionnaire rubric, and build the compact key used for scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.columns import constant, is_true, null_to_zero
from cohortwise.session import collect_bounded

_SCORING_KEY_TYPE = """map<string, struct<
    departments: array<string>,
    questions: array<struct<id: string, slot: int, points: map<string, array<double>>>>>>"""


def parse_rubric_document(document: DataFrame, version: str) -> DataFrame:
    """Convert a questionnaire document, which stores department names and scores as JSON objects, to a rubrics row."""

    def convert_answer(answer: Column) -> Column:
        scores = F.map_entries(answer["scores"]).cast(
            "array<struct<department: string, points: double>>"
        )
        return answer.withField("scores", scores)

    def convert_question(question: Column) -> Column:
        return question.withField(
            "answers", F.transform(question["answers"], convert_answer)
        )

    return document.select(
        F.lit(version).alias("rubric_version"),
        "metadata.departments",
        F.map_entries("department_codes")
        .cast("array<struct<code: string, name: string>>")
        .alias("department_codes"),
        F.transform("questions", convert_question).alias("questions"),
    )


def entries(rubrics: DataFrame) -> DataFrame:
    """Flatten rubrics to one row per version, question, answer and scored department.

    Duplicate ids keep their first occurrence. Questions without answers and answers without scores
    keep one row, with nulls in the child columns.
    """
    return (
        rubrics.withColumn(
            "question", F.explode_outer(deduplicate_by_field(F.col("questions"), "id"))
        )
        .withColumn(
            "answer",
            F.explode_outer(deduplicate_by_field(F.col("question.answers"), "id")),
        )
        .withColumn(
            "score",
            F.explode_outer(deduplicate_by_field(F.col("answer.scores"), "department")),
        )
        .select(
            "rubric_version",
            F.col("question.id").alias("question_id"),
            F.col("answer.id").alias("answer_id"),
            "score.department",
            null_to_zero("score.points").alias("points"),
            "departments",
            "department_codes",
        )
    )


def build_points_table(rubrics: DataFrame) -> DataFrame:
    """Return a flat table of points, with each department's name and whether the rubric declares it."""
    department = F.col("department")
    matching_departments = F.filter(
        "department_codes", lambda entry: entry["code"] == department
    )
    return (
        entries(rubrics)
        .filter(department.isNotNull())
        .withColumns(
            {
                "declared": is_true(F.array_contains("departments", department)),
                "department_name": F.get(matching_departments, 0)["name"],
            }
        )
        .drop("departments", "department_codes")
    )


def problems(rubrics: DataFrame) -> DataFrame:
    """Report entries that scoring silently ignores: points for undeclared departments and duplicate answer ids."""
    key_columns = ("rubric_version", "question_id", "answer_id")
    undeclared = (
        build_points_table(rubrics)
        .filter(~F.col("declared"))
        .select(*key_columns, "department")
    )
    ids = F.col("question.answers.id")
    duplicate_ids = F.array_distinct(
        F.filter(
            ids, lambda answer_id, index: F.array_position(ids, answer_id) <= index
        )
    )
    duplicates = rubrics.withColumn(
        "question", F.explode(deduplicate_by_field(F.col("questions"), "id"))
    ).select(
        "rubric_version",
        F.col("question.id").alias("question_id"),
        F.explode(duplicate_ids).alias("answer_id"),
    )
    return undeclared.withColumn("problem", F.lit("undeclared-department")).unionByName(
        duplicates.withColumn("problem", F.lit("repeated-answer")),
        allowMissingColumns=True,
    )


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Deduplicate an array of structs by ``field``, keeping the first occurrence and dropping null keys."""
    return F.filter(
        items,
        lambda item, index: F.array_position(items[field], item[field]) == index + 1,
    )


@dataclass(frozen=True)
class ScoringKey:
    """The scoring key for all rubric versions. Its size is bounded, so it is embedded in the query plan as a literal.

    ``departments`` maps each version to its sorted declared codes. ``points`` maps version, question and
    answer to the points for each of those departments. Questions are kept in order of first occurrence.
    """

    departments: dict[str, list[str]]
    points: dict[str, dict[str, dict[str, list[float]]]]

    @classmethod
    def of(cls, rubrics: DataFrame) -> ScoringKey:
        """Load the scoring key from a rubrics table."""
        scoring_key = cls({}, {})
        rows = collect_bounded(entries(rubrics).drop("department_codes"), "keyEntries")
        for version, question_id, answer_id, department, points, declared_codes in rows:
            departments = scoring_key.departments.setdefault(
                version, sorted(set(declared_codes or ()) - {None})
            )
            questions = scoring_key.points.setdefault(version, {})
            if question_id is not None:
                questions.setdefault(question_id, {})
            if answer_id is not None:
                scores = questions[question_id].setdefault(
                    answer_id, [0.0] * len(departments)
                )
                if department in departments:
                    scores[departments.index(department)] = points
        return scoring_key

    @property
    def versions(self) -> list[str]:
        """All rubric versions, oldest first."""
        return sorted(self.points)

    @property
    def ranking_versions(self) -> list[str]:
        """The versions that declare at least one department and therefore produce totals for a sitting."""
        return [version for version in self.versions if self.departments[version]]

    @property
    def question_ids(self) -> list[str]:
        """Sorted question ids across all versions. An id's index is its ``slot`` in a sitting's answers."""
        return sorted(set().union(*self.points.values()))

    def version(self, version_name: Column) -> Column:
        """Look up a version as a struct of ``departments`` and ``questions`` (``id``, ``slot``, ``points``)."""
        slots = {
            question_id: slot for slot, question_id in enumerate(self.question_ids)
        }
        versions = {
            version: {
                "departments": self.departments[version],
                "questions": [
                    {"id": q, "slot": slots[q], "points": questions[q]}
                    for q in sorted(questions)
                ],
            }
            for version, questions in self.points.items()
        }
        return F.try_element_at(constant(versions, _SCORING_KEY_TYPE), version_name)
