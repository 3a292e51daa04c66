"""Normalize program names, aliases and codes to canonical department codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.domain import DEPARTMENT_ALIASES
from cohortwise.functions.columns import constant, once, null_to_zero
from cohortwise.functions.text import WHITE_SPACE, non_empty, strip_field

SCORE_KEY = ("student_id", "model_name")


@dataclass(frozen=True)
class DepartmentCodes:
    """Lookup from uppercase label to department code. Unknown labels map to themselves."""

    by_label: dict[str, str]

    @classmethod
    def of(cls, rubrics_df: DataFrame) -> DepartmentCodes:
        """Build the lookup. Static aliases take precedence, then the latest rubric's declared codes, then its names."""
        by_label = {name.upper(): code for name, code in DEPARTMENT_ALIASES.items()}
        latest_rubric = (
            rubrics_df.orderBy(F.desc("rubric_version"))
            .select("departments", "department_codes")
            .first()
        )
        declared_codes, code_name_pairs = latest_rubric or ((), ())
        for code in filter(None, declared_codes or ()):
            by_label.setdefault(code.upper(), code.upper())
        for code, name in filter(None, code_name_pairs or ()):
            if name and code is not None:
                by_label.setdefault(name.upper(), code)
        return cls(by_label)

    def code(self, normalized_label: Column) -> Column:
        """Look up the code for the output of ``normalize_label``. Null or empty labels return null."""
        return F.coalesce(
            F.try_element_at(
                constant(self.by_label, "map<string, string>"), normalized_label
            ),
            non_empty(normalized_label),
        )

    def code_of_class(self, label: str) -> str:
        """Return the department code for a model's class label."""
        normalized_label = label.strip(WHITE_SPACE).upper()
        return self.by_label.get(normalized_label, normalized_label)


def normalize_label(col_name: str) -> Column:
    """Trim and uppercase a label column."""
    return F.upper(strip_field(F.col(col_name)))


def standardize_scores(model_scores_df: DataFrame, codes: DepartmentCodes) -> DataFrame:
    """Sum logged probabilities per student, model and ``department``, merging labels that map to the same code."""
    normalized_df = model_scores_df.withColumn(
        "label", once(normalize_label("label"))
    ).filter(F.col("label") != "")
    encoded_df = normalized_df.withColumn("department", codes.code(F.col("label")))
    return encoded_df.groupBy(*SCORE_KEY, "department").agg(
        F.sum("probability").alias("probability"),
        F.count("*").cast("int").alias("labels"),
    )


def build_score_maps(model_scores_df: DataFrame, codes: DepartmentCodes) -> DataFrame:
    """Collect ``standardize_scores`` output into a department-to-probability ``scores`` map per student and model.

    Each group has only one row per model class, so repartitioning up front lets both aggregations share one shuffle.
    """
    standardized_df = standardize_scores(model_scores_df.repartition(*SCORE_KEY), codes)
    score_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("department", "probability")))
    )
    return standardized_df.groupBy(*SCORE_KEY).agg(score_map.alias("scores"))


def encode_declarations(
    declarations_df: DataFrame, codes: DepartmentCodes
) -> DataFrame:
    """Add the ``declared`` and ``advised`` department codes, and default null cohorts to 0."""
    return declarations_df.withColumns(
        {
            "declared": codes.code(normalize_label("declared_program")),
            "advised": codes.code(normalize_label("advisor_pick")),
            "cohort": null_to_zero("cohort"),
        }
    )
