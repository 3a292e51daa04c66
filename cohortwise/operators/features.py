"""Feature engineering: convert a wide sheet of raw marks into a numeric feature matrix."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.domain import COURSE_FEATURES
from cohortwise.functions.columns import clamp, constant, named, null_to_zero
from cohortwise.functions.mark_arrays import build_course_vector
from cohortwise.functions.marks import MARK_COLUMNS, NUMERIC_MARKS, impute_marks
from cohortwise.functions.text import is_present, non_empty, strip, to_number
from cohortwise.operators.ranking import exact_median
from cohortwise.operators.sampling import MAX_FOLDS, MIN_FOLDS
from cohortwise.session import create_small_df
from cohortwise.sources.sheets import rename_columns_by_position

log = logging.getLogger(__name__)

VARIANCE_THRESHOLD = 0.001

# The program's minimum GPA leaks the label, and notes are free text even when they look numeric.
LEAKING_COLUMNS = ("min_gpa",)
EXCLUDED_COLUMNS = (*LEAKING_COLUMNS, "notes")

# Maps transcript column names to the registration field names used at scoring time.
_SCORING_NAME_BY_COLUMN = {"max_total": "grade4TotalCourses"}


class Feature(NamedTuple):
    """A model input: its column ``name`` in training, and its ``source`` name when scoring registrations."""

    name: str
    source: str


@dataclass(frozen=True)
class MarkSheet:
    """A wide sheet packed into a narrow, fixed schema, so query plans stay small for any number of courses.

    ``rows`` contains ``id``, the raw ``program`` and ``gpa``, ``cells`` (one struct of five raw marks for each of
    ``codes``) and ``further`` (the raw values of any extra numeric columns). ``features`` lists six features per
    course, then the GPA, then the extra columns. ``dropped`` lists the extra columns that contain non-numeric text.
    """

    rows: DataFrame
    codes: Sequence[str]
    features: Sequence[Feature]
    dropped: Sequence[str] = ()

    @classmethod
    def of(
        cls, sheet_df: DataFrame, excluded_columns: Sequence[str] = EXCLUDED_COLUMNS
    ) -> MarkSheet:
        """Build from a wide sheet, detecting courses by column suffix. Missing columns are treated as null.

        If all mark column names are lowercase, the course codes are restored to uppercase.
        An extra column not in ``excluded_columns`` becomes a feature if all its values are numeric or missing.
        """
        renamed_df, column_mapping = rename_columns_by_position(sheet_df)
        course_columns: dict[str, dict[str, str]] = {}
        is_lowercase = True
        for name, column in column_mapping.items():
            prefix, separator, mark = name.rpartition("_")
            if separator and mark.lower() in MARK_COLUMNS:
                course_columns.setdefault(prefix, {})[mark.lower()] = column
                is_lowercase &= name == name.lower()
        prefixes = sorted(course_columns)
        student_exprs = [
            f"{column_mapping.get(name, 'NULL')} AS {name}"
            for name in ("id", "program", "gpa")
        ]
        mark_exprs = [
            f"array({', '.join(course_columns[prefix].get(mark, 'NULL') for prefix in prefixes)}) AS {mark}"
            for mark in MARK_COLUMNS
        ]
        used_columns = {
            column for course in course_columns.values() for column in course.values()
        }
        reserved_names = {
            "id",
            "program",
            "gpa",
            *excluded_columns,
            *(f"{prefix}_registered" for prefix in prefixes),
        }
        candidates = {
            name: column
            for name, column in column_mapping.items()
            if column not in used_columns and name not in reserved_names
        }
        if text_columns := _find_text_columns(renamed_df, candidates):
            log.warning(
                "These columns hold text and are not features: %s.",
                ", ".join(text_columns),
            )
        extra_columns = {
            name: column
            for name, column in candidates.items()
            if name not in text_columns
        }
        packed_df = renamed_df.selectExpr(
            *student_exprs,
            *mark_exprs,
            f"{_string_array_sql(extra_columns.values())} AS further",
        )
        return replace(
            cls.of_arrays(packed_df, prefixes, is_lowercase, list(extra_columns)),
            dropped=text_columns,
        )

    @classmethod
    def of_arrays(
        cls,
        students_df: DataFrame,
        prefixes: Sequence[str],
        is_lowercase: bool = False,
        extra_columns: Sequence[str] = (),
    ) -> MarkSheet:
        """Build from one array column per mark, aligned with ``prefixes``, plus ``further`` for any extra columns."""
        codes = [prefix.upper() if is_lowercase else prefix for prefix in prefixes]
        features = [
            Feature(
                f"{prefix}_{suffix.lower() if is_lowercase else suffix}",
                f"{code}_{suffix}",
            )
            for prefix, code in zip(prefixes, codes)
            for suffix in COURSE_FEATURES
        ]
        # Doubles round-trip through strings unchanged, so skip casting them to string.
        double_dtypes = {
            name: dtype
            for name, dtype in students_df.dtypes
            if name in NUMERIC_MARKS and dtype == "array<double>"
        }
        mark_arrays = (
            F.col(mark).cast(double_dtypes.get(mark, "array<string>")).alias(mark)
            for mark in MARK_COLUMNS
        )
        cells = F.arrays_zip(*mark_arrays)
        string_columns = (F.col(name).cast("string") for name in ("program", "gpa"))
        extra_values = (
            F.col("further") if extra_columns else F.array().cast("array<string>")
        )
        df = students_df.select(
            F.col("id").cast("bigint"),
            *string_columns,
            cells.alias("cells"),
            extra_values.alias("further"),
        )
        return cls(
            df,
            codes,
            [
                *features,
                *(
                    Feature(name, _SCORING_NAME_BY_COLUMN.get(name, name))
                    for name in ("gpa", *extra_columns)
                ),
            ],
        )


def parse_label(program: Column) -> Column:
    """Return the stripped program name as the class label, or null if it is missing or blank."""
    return F.when(is_present(program), non_empty(strip(program)))


def course_features(cells: Column) -> dict[str, Column]:
    """Return the six features of one course. A course counts as registered if any of its marks is present."""
    raw_marks = {mark: cells[mark].cast("string") for mark in MARK_COLUMNS}
    numeric_marks = (to_number(raw_marks[mark]) for mark in NUMERIC_MARKS)
    is_registered = F.greatest(*map(is_present, raw_marks.values()))
    return {
        **impute_marks(raw_marks["grade"], *numeric_marks),
        "registered": is_registered.cast("int"),
    }


def explode_filled_cells(sheet_df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-missing cell, with its raw text and its numeric value, if any."""
    renamed_df, column_mapping = rename_columns_by_position(sheet_df)
    id_column = column_mapping.pop("id")
    value_columns_sql = ", ".join(column_mapping.values())
    cells_df = renamed_df.selectExpr(
        f"{id_column} AS id", f"posexplode(array({value_columns_sql})) AS (index, cell)"
    )
    return cells_df.filter(is_present(F.col("cell"))).select(
        "id",
        constant(list(column_mapping), "array<string>")[F.col("index")].alias(
            "column_name"
        ),
        "cell",
        to_number(F.col("cell")).alias("number"),
    )


def engineer(sheet: MarkSheet) -> DataFrame:
    """Return one row per student and course, with the six course features."""
    courses_df = sheet.rows.select(
        "id", F.posexplode_outer("cells").alias("index", "cells")
    ).dropna(subset="index")
    code = constant(list(sheet.codes), "array<string>")[F.col("index")]
    return courses_df.select(
        "id", code.alias("code"), *named(course_features(F.col("cells")))
    )


def compute_gpa_median(df: DataFrame) -> float:
    """Return the exact median of the parseable ``gpa`` values, or zero if there are none."""
    return exact_median(df, to_number(F.col("gpa"))) or 0.0


def impute_gpa(df: DataFrame, median: float) -> DataFrame:
    """Parse ``gpa`` as a number, fill missing values with ``median`` and flag those rows as ``imputed``."""
    parsed_gpa = to_number(F.col("gpa"))
    return df.withColumns(
        {"gpa": F.coalesce(parsed_gpa, F.lit(median)), "imputed": parsed_gpa.isNull()}
    )


def build_feature_vectors(sheet: MarkSheet, median: float | None = None) -> DataFrame:
    """Return ``id``, the ``program`` label and ``features`` (in ``sheet.features`` order) for every row.

    Missing GPAs are imputed with ``median``, which defaults to the median of the whole sheet.
    Other missing numbers are filled with zero.
    """
    imputed_df = impute_gpa(
        sheet.rows, compute_gpa_median(sheet.rows) if median is None else median
    )
    extra_features = F.transform("further", lambda cell: null_to_zero(to_number(cell)))
    features = F.concat(build_course_vector("cells"), F.array("gpa"), extra_features)
    return imputed_df.select(
        "id", parse_label(F.col("program")).alias("program"), features.alias("features")
    )


def build_feature_matrix(sheet: MarkSheet, median: float | None = None) -> DataFrame:
    """Return the output of ``build_feature_vectors`` for labelled rows only."""
    return build_feature_vectors(sheet, median).filter(F.col("program").isNotNull())


def expand_feature_columns(
    matrix_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Expand a feature matrix into ``id``, ``label`` and one column per feature."""
    feature_exprs = (f"features[{index}]" for index in range(len(feature_names)))
    return matrix_df.selectExpr("id", "program", *feature_exprs).toDF(
        "id", "label", *feature_names
    )


def classify_columns(
    columns: Sequence[str], sheet: MarkSheet, vectors_df: DataFrame
) -> DataFrame:
    """Return the ``role`` of each column and derived feature, with each feature's ``mean`` and ``nonzero`` count."""
    feature_names = [feature.name for feature in sheet.features]
    roles = (
        dict.fromkeys(columns, "excluded")
        | dict.fromkeys(sheet.dropped, "dropped")
        | {"program": "label"}
    )
    role_rows = (
        {"column_name": name, "role": role}
        for name, role in (roles | dict.fromkeys(feature_names, "feature")).items()
    )
    stats_df = (
        vectors_df.select(F.posexplode_outer("features").alias("index", "value"))
        .groupBy("index")
        .agg(
            F.avg("value").alias("mean"),
            F.count_if(F.col("value") != 0).alias("nonzero"),
        )
        .select(
            _feature_name_at_index(feature_names).alias("column_name"),
            "mean",
            "nonzero",
        )
    )
    return (
        create_small_df(
            vectors_df.sparkSession, role_rows, "column_name string, role string"
        )
        .join(stats_df, "column_name", "left")
        .withColumn(
            "nonzero", F.when(F.col("role") == "feature", null_to_zero("nonzero"))
        )
    )


def select_features(matrix_df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Select the elements of ``features`` at the given 0-based indices, in that order."""
    selected = F.transform(
        constant(list(indices), "array<int>"), lambda index: F.col("features")[index]
    )
    return matrix_df.withColumn("features", selected)


def compute_feature_moments(
    matrix_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's ``mean`` and population ``variance``. Constant features get exactly zero variance."""
    values_df = matrix_df.select(F.posexplode_outer("features").alias("index", "value"))
    variance = F.when(F.min("value") < F.max("value"), F.var_pop("value")).otherwise(
        0.0
    )
    moments_df = values_df.groupBy("index").agg(
        F.avg("value").alias("mean"), variance.alias("variance")
    )
    return moments_df.select(_feature_name_at_index(feature_names), "mean", "variance")


def compute_variance_mask(
    matrix_df: DataFrame,
    feature_names: Sequence[str],
    threshold: float = VARIANCE_THRESHOLD,
) -> DataFrame:
    """Return the feature moments with a ``kept`` flag for features whose variance exceeds ``threshold``."""
    return compute_feature_moments(matrix_df, feature_names).withColumn(
        "kept", F.col("variance") > threshold
    )


def compute_feature_drift(
    training_df: DataFrame, scoring_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the shift in each feature's mean from training to scoring, in training standard deviations."""
    stats_dfs = [
        compute_feature_moments(matrix_df, feature_names).select(
            "feature",
            F.col("mean").alias(f"{prefix}_mean"),
            F.sqrt("variance").alias(f"{prefix}_sd"),
        )
        for prefix, matrix_df in (("train", training_df), ("score", scoring_df))
    ]
    shift = F.try_divide(F.col("score_mean") - F.col("train_mean"), F.col("train_sd"))
    return stats_dfs[0].join(stats_dfs[1], "feature", "left").withColumn("shift", shift)


def compute_training_serving_skew(
    paired_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compare ``features`` with ``as_in_training``, returning the mismatch count and mean difference per feature."""
    diffs = F.zip_with(
        "features", "as_in_training", lambda serving, training: serving - training
    )
    stats_df = (
        paired_df.select(F.posexplode_outer(diffs).alias("index", "gap"))
        .groupBy("index")
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.col("gap") != 0).alias("affected"),
            F.avg("gap").alias("gap"),
        )
    )
    return stats_df.select(
        _feature_name_at_index(feature_names),
        "students",
        "affected",
        F.col("gap").alias("mean_gap"),
    )


def compute_class_weights(sheet_df: DataFrame) -> DataFrame:
    """Return each label's index, size and balanced class weight, plus a fold count based on the smallest class."""
    class_counts_df = sheet_df.groupBy(
        parse_label(F.col("program")).alias("program")
    ).agg(F.count("*").alias("students"))
    global_window = Window.partitionBy()
    num_folds = clamp(F.min("students").over(global_window), MIN_FOLDS, MAX_FOLDS)
    return class_counts_df.filter(F.col("program").isNotNull()).select(
        "program",
        (F.row_number().over(global_window.orderBy("program")) - 1).alias(
            "label_index"
        ),
        "students",
        (F.avg("students").over(global_window) / F.col("students")).alias("weight"),
        num_folds.cast("int").alias("folds"),
    )


def approximate_gpa_quartiles(sheet_df: DataFrame) -> DataFrame:
    """Compute approximate GPA quartiles (0.01% rank error) per label, and overall under the empty-string label."""
    group_label = F.explode(F.array(F.lit(""), parse_label(F.col("program"))))
    gpa_df = sheet_df.select(
        to_number(F.col("gpa")).alias("gpa"), group_label.alias("program")
    ).dropna()
    stats_df = gpa_df.groupBy("program").agg(
        F.count("*").alias("known"),
        F.percentile_approx("gpa", [0.25, 0.5, 0.75], 10_000).alias("quartiles"),
    )
    quartiles = {
        name: F.col("quartiles")[index]
        for index, name in enumerate(("q1", "median", "q3"))
    }
    return stats_df.select("program", "known", *named(quartiles))


def _find_text_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> list[str]:
    """Return the names of the columns that contain a value that is neither numeric nor missing."""
    if not column_mapping:
        return []
    cells_df = df.selectExpr(
        f"posexplode({_string_array_sql(column_mapping.values())}) AS (index, cell)"
    )
    text_indices_df = (
        cells_df.filter(is_present(F.col("cell")) & to_number(F.col("cell")).isNull())
        .select("index")
        .distinct()
    )
    text_indices = {index for (index,) in text_indices_df.collect()}
    return [name for index, name in enumerate(column_mapping) if index in text_indices]


def _string_array_sql(columns: Iterable[str]) -> str:
    return f"array({', '.join(f'string({column})' for column in columns)})"


def _feature_name_at_index(feature_names: Sequence[str]) -> Column:
    return constant(list(feature_names), "array<string>")[F.col("index")].alias(
        "feature"
    )
