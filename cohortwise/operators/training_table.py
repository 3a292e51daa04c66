"""Build the wide training table: one row per student with the five marks from their latest attempt at each course."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import MARKS
from cohortwise.functions.columns import constant, named, once
from cohortwise.functions.marks import MARK_COLUMNS, is_marked
from cohortwise.functions.text import non_empty, strip
from cohortwise.operators.catalog import is_humanities
from cohortwise.operators.transcripts import get_enrolments, is_training_program
from cohortwise.session import collect_bounded
from cohortwise.sources.sheets import rename_columns_by_position

STUDENT_COLUMNS = ("gpa", "min_gpa", "program")
STANDING_COLUMNS = ("total", "max_total", "percentage", "register_level")


def get_retained_codes(
    transcripts: DataFrame, allowlist: DataFrame | None = None, exclude_hu: bool = False
) -> list[str]:
    """Return the sorted course codes to pivot on: those taken by an eligible student that pass the optional filters."""
    codes = get_enrolments(transcripts).select("code").distinct()
    if allowlist is not None:
        codes = codes.join(allowlist, "code", "left_semi")
    if exclude_hu:
        codes = codes.filter(~is_humanities())
    return sorted(row["code"] for row in collect_bounded(codes, "courses"))


def get_latest_marks(
    transcripts: DataFrame,
    codes: Sequence[str],
    columns: Sequence[str] = STUDENT_COLUMNS,
) -> DataFrame:
    """Return, per eligible student, one array per mark holding the latest attempt's value for each of ``codes``.

    Each transcript row already contains all of a student's courses, so no shuffle is needed.
    """
    eligible = transcripts.filter(is_training_program()).withColumn(
        "program", strip("program")
    )
    eligible = eligible.withColumn("newest_first", once(F.reverse("courses.code")))

    def last_index_entry(code: Column) -> Column:
        return F.struct(
            code,
            F.size("newest_first") - F.array_position("newest_first", code).cast("int"),
        )

    last_index_by_code = F.map_from_entries(
        F.transform(F.array_distinct(F.array_compact("newest_first")), last_index_entry)
    )
    # map_zip_with emits the first map's keys first, in their original order.
    indices = F.map_zip_with(
        constant(dict.fromkeys(codes, 0), "map<string, int>"),
        last_index_by_code,
        lambda _, __, index: index,
    )
    latest_attempts = F.transform(
        F.slice(F.map_values(indices), 1, len(codes)),
        lambda index: F.get("courses", index),
    )
    marks = {mark: F.col("entries")[mark] for mark in MARK_COLUMNS}
    marks["grade"] = F.transform(marks["grade"], non_empty)
    return eligible.withColumn("entries", latest_attempts).select(
        "id", *named(marks), *columns
    )


def pivot(
    transcripts: DataFrame, codes: Sequence[str], with_standing: bool = False
) -> DataFrame:
    """Pivot transcripts to wide format: ``id``, five columns for each of ``codes``, ``gpa``, ``min_gpa`` and ``program``.

    ``with_standing`` adds the student's totals and the level at which they last registered.
    """
    columns = STUDENT_COLUMNS
    if with_standing:
        columns += STANDING_COLUMNS
        transcripts = transcripts.withColumn(
            "register_level", F.try_element_at("courses.register_level", F.lit(-1))
        )
    mark_exprs = [
        f"get({mark}, {index})" for index in range(len(codes)) for mark in MARK_COLUMNS
    ]
    mark_names = [f"{code}_{mark}" for code in codes for mark in MARKS]
    wide_df = get_latest_marks(transcripts, codes, columns).selectExpr(
        "id", *mark_exprs, *columns
    )
    return wide_df.toDF("id", *mark_names, *columns)


def unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot a typed wide table to one row per student and marked course. Students without marks keep one row."""
    codes = [
        name.removesuffix("_grade")
        for name in wide_df.columns
        if name.endswith("_grade")
    ]
    renamed_df, aliases = rename_columns_by_position(wide_df)
    mark_arrays = [
        f"array({', '.join(aliases[f'{code}_{mark}'] for code in codes)}) AS {mark.lower()}"
        for mark in MARKS
    ]
    students = renamed_df.selectExpr(
        *(f"{aliases[name]} AS {name}" for name in ("id", *STUDENT_COLUMNS)),
        *mark_arrays,
    )
    has_marks = F.greatest(*(F.array_max(mark).isNotNull() for mark in MARK_COLUMNS))
    # Position 0 is a placeholder with no code or marks, kept only for students who would otherwise have no row.
    exploded_codes = F.posexplode(constant([None, *codes], "array<string>")).alias(
        "code_position", "code"
    )
    mark_values = {
        mark: F.get(mark, F.col("code_position") - 1).cast(
            "string" if mark == "grade" else "double"
        )
        for mark in MARK_COLUMNS
    }
    return (
        students.withColumn("has_marks", has_marks)
        .select("*", exploded_codes)
        .withColumns(mark_values)
        .filter(
            is_marked(F.struct(*MARK_COLUMNS))
            | (F.col("code").isNull() & ~F.col("has_marks"))
        )
        .select("id", "code_position", "code", *MARK_COLUMNS, *STUDENT_COLUMNS)
        .withColumn("width", F.lit(len(wide_df.columns)))
    )
