"""Build a saved model's input features for a whole cohort from raw registrations.

Scoring differs from training in two ways: a course counts as registered even if its last attempt has
no marks, and a missing GPA is imputed with zero rather than the median.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import COURSE_FEATURES
from cohortwise.functions.arrays import zeros
from cohortwise.functions.columns import constant, named, once, null_to_zero
from cohortwise.functions.marks import MARK_COLUMNS, impute_marks, is_marked
from cohortwise.functions.text import WHITE_SPACE, finite_or_null
from cohortwise.operators.registrations import course_code
from cohortwise.session import collect_bounded

STUDENT_FEATURES = ("gpa", "total", "grade4totalcourses", "percentage")
_COURSE_VALUES = (*COURSE_FEATURES, "marked")


def get_registered_features(registry: DataFrame) -> dict[str, list[str | None]]:
    """Return the ordered feature list of each registered model."""
    features = registry.select(
        "model_name", F.posexplode_outer("features").alias("index", "feature")
    )
    model_features: dict[str, list[str | None]] = {}
    rows = collect_bounded(features, "registeredFeatures")
    for model, index, feature in sorted(rows, key=lambda row: row[:2]):
        model_features.setdefault(model, []).extend([] if index is None else [feature])
    return model_features


def build_student_vectors(
    registrations: DataFrame,
    features: Sequence[str | None],
    training_gpa: float | None = None,
) -> DataFrame:
    """Return one row per student with ``student_id``, ``gpa`` and a null-free ``features`` vector in the given order.

    Pass the training table's median GPA as ``training_gpa`` to apply the two training rules instead of the scoring ones.
    """
    return _build_vectors(registrations, features, features=training_gpa)


def build_paired_vectors(
    registrations: DataFrame, features: Sequence[str | None], training_gpa: float
) -> DataFrame:
    """Build student vectors under scoring rules (``features``) and training rules (``as_in_training``) in one pass."""
    return _build_vectors(
        registrations, features, features=None, as_in_training=training_gpa
    )


def align_features(
    registrations: DataFrame, model_features: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Return one row per student, model and 1-based feature ``position``, with the feature's ``value``."""
    distinct_features = list(
        dict.fromkeys(
            feature for features in model_features.values() for feature in features
        )
    )
    feature_indices = {
        feature: index for index, feature in enumerate(distinct_features)
    }
    model_inputs = constant(
        [
            {
                "model_name": model,
                "position": position,
                "feature": feature,
                "slot": feature_indices[feature],
            }
            for model, features in model_features.items()
            for position, feature in enumerate(features, start=1)
        ],
        "array<struct<model_name: string, position: int, feature: string, slot: int>>",
    )
    exploded = build_student_vectors(registrations, distinct_features).select(
        "student_id", "features", F.inline(model_inputs)
    )
    return exploded.select(
        "student_id",
        "model_name",
        "position",
        "feature",
        F.get("features", "slot").alias("value"),
    )


def count_matched_courses(
    registrations: DataFrame, model_features: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Count, per student and model, the courses the student has taken that the model has a grade feature for."""
    codes_by_model = {
        model: sorted(
            {
                course[0]
                for course in map(_parse_course_feature, features)
                if course and course[1] == "grade"
            }
        )
        for model, features in model_features.items()
    }
    model_codes = constant(
        sorted(set().union(*codes_by_model.values())), "array<string>"
    )
    code = course_code()
    attempts = registrations.groupBy(
        "student_id", F.when(F.array_contains(model_codes, code), code).alias("code")
    ).agg(
        F.min("registration_id").alias("registration_id"),
        F.min_by("student.gpa", "registration_id").alias("gpa"),
    )
    students = attempts.groupBy("student_id").agg(
        F.min_by("gpa", "registration_id").alias("gpa"),
        F.collect_list("code").alias("taken"),
    )
    exploded_models = F.explode(
        constant(codes_by_model, "map<string, array<string>>")
    ).alias("model_name", "graded")
    return students.select("*", exploded_models).select(
        "student_id",
        "model_name",
        "gpa",
        F.size("graded").alias("graded_courses"),
        F.size(F.array_intersect("graded", "taken")).alias("courses_matched"),
    )


def _build_vectors(
    registrations: DataFrame,
    features: Sequence[str | None],
    /,
    **training_gpas: float | None,
) -> DataFrame:
    """Build one vector column per keyword argument, using its value as ``training_gpa`` in ``build_student_vectors``."""
    parsed_features = [_parse_course_feature(feature) for feature in features]
    codes = sorted({course[0] for course in parsed_features if course})
    course_offsets = {
        code: len(STUDENT_FEATURES) + index * len(_COURSE_VALUES)
        for index, code in enumerate(codes)
    }

    def build_vector(training_gpa: float | None) -> Column:
        suffix_overrides = {} if training_gpa is None else {"registered": "marked"}
        indices = [
            (
                course_offsets[course[0]]
                + _COURSE_VALUES.index(suffix_overrides.get(course[1], course[1]))
                if course
                else _student_feature_index(feature)
            )
            for feature, course in zip(features, parsed_features)
        ]

        def get_value(index: Column) -> Column:
            return F.coalesce(
                F.get("values", index),
                F.when(index == _student_feature_index("gpa"), training_gpa),
                F.lit(0.0),
            )

        return F.transform(constant(indices, "array<int>"), get_value)

    course_values = F.transform(
        constant(list(range(1, len(codes) + 1)), "array<int>"),
        lambda course_number: F.coalesce(
            F.try_element_at("taken", course_number), zeros(len(_COURSE_VALUES))
        ),
    )
    return (
        _aggregate_latest_marks(registrations, codes)
        .withColumn(
            "values",
            once(F.concat(F.array(*STUDENT_FEATURES), F.flatten(course_values))),
        )
        .select(
            "student_id",
            "gpa",
            *named({name: build_vector(gpa) for name, gpa in training_gpas.items()}),
        )
    )


def _aggregate_latest_marks(
    registrations: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Return each student's first profile and ``taken``, a map of course number to the last attempt's ``_COURSE_VALUES``.

    The first aggregation combines map-side, so a student's group is bounded by ``codes`` regardless of how many
    registrations they have. Its buffers are all numeric, so it needs no sort. It also spreads a student's courses
    across partitions, so they are repartitioned by student before ``collect_list``, which avoids sorting all of them.
    """
    marked = is_marked(F.struct(*MARK_COLUMNS)).cast("double")
    marks = {
        **impute_marks(*map(F.col, MARK_COLUMNS)),
        "registered": F.lit(1.0),
        "marked": marked,
    }
    attempts = registrations.select(
        "student_id",
        "registration_id",
        null_to_zero(F.array_position(constant(codes, "array<string>"), course_code()))
        .cast("int")
        .alias("number"),
        *named(marks),
        *named(
            {name: finite_or_null(F.col("student")[name]) for name in STUDENT_FEATURES}
        ),
    )
    first_profile = named(
        {name: F.min_by(name, "registration_id") for name in STUDENT_FEATURES}
    )
    latest_attempts = attempts.groupBy("student_id", "number").agg(
        F.array(*(F.max_by(mark, "registration_id") for mark in marks)).alias("marks"),
        F.min("registration_id").alias("registration_id"),
        *first_profile,
    )
    marks_by_course = F.map_from_entries(F.collect_list(F.struct("number", "marks")))
    return (
        latest_attempts.repartition("student_id")
        .groupBy("student_id")
        .agg(marks_by_course.alias("taken"), *first_profile)
    )


def _parse_course_feature(feature: str | None) -> tuple[str, str] | None:
    """Split a feature such as ``CS1104_termWork`` into course code and suffix. Return None for non-course features."""
    prefix, _, suffix = (feature or "").rpartition("_")
    code = prefix.strip(WHITE_SPACE)
    return (code, suffix) if code and suffix in COURSE_FEATURES else None


def _student_feature_index(feature: str | None) -> int | None:
    name = (feature or "").strip(WHITE_SPACE).lower()
    return STUDENT_FEATURES.index(name) if name in STUDENT_FEATURES else None
