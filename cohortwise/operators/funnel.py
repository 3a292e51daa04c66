"""Questionnaire funnel metrics: drop-off, answer changes and time spent per question.

A sitting's raw events are never sorted or collected, so a sitting with many events does not cause skew. Events are
aggregated to one step per question, then scanned again to find the event that precedes each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import constant, is_true, null_to_zero
from cohortwise.operators.questionnaire import SITTING_KEY
from cohortwise.operators.ranking import quantile_from_counts, with_running_total
from cohortwise.operators.rubric import ScoringKey
from cohortwise.session import materialize, create_small_df

_QUESTION_KEY = ["rubric_version", "position"]


def build_question_funnel(events_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    """Return sitting counts per version and question, with ``position`` in order of first appearance in the rubric.

    A sitting has ``reached`` every question up to the furthest one it has an event for, and has ``stopped`` there if
    it is incomplete. It has ``answered`` a question if its final answer is a valid choice, and ``changed`` it if it
    gave several distinct answers. ``median_seconds`` is the exact median time between a sitting's first event for the
    question and the preceding event. Duplicate rows count once, and events for questions that are not in their rubric
    version are ignored.
    """
    known_events_df = _filter_known_events(events_df, scoring_key)
    sittings_df = materialize(_aggregate_sittings(known_events_df, scoring_key))
    is_furthest = F.col("position") == F.col("furthest")
    counts_df = (
        sittings_df.select("*", F.inline("steps"))
        .groupBy(_QUESTION_KEY)
        .agg(
            F.count_if(is_furthest).alias("ended"),
            F.count_if(is_furthest & ~F.col("complete")).alias("stopped"),
            F.count_if("answered").alias("answered"),
            F.count_if("changed").alias("changed"),
        )
    )
    question_rows = [
        {"rubric_version": version, "question_id": question_id, "position": position}
        for version, questions in scoring_key.points.items()
        for position, question_id in enumerate(questions, start=1)
    ]
    questions_df = create_small_df(
        events_df.sparkSession,
        question_rows,
        "rubric_version string, question_id string, position int",
    )
    descending_window = Window.partitionBy("rubric_version").orderBy(F.desc("position"))
    metrics_df = questions_df.join(counts_df, _QUESTION_KEY, "left").join(
        _compute_median_seconds(known_events_df, sittings_df), _QUESTION_KEY, "left"
    )
    return metrics_df.select(
        *questions_df.columns,
        null_to_zero(F.sum("ended").over(descending_window)).alias("reached"),
        *(
            null_to_zero(name).alias(name)
            for name in ("stopped", "answered", "changed")
        ),
        "median_seconds",
    )


def _filter_known_events(events_df: DataFrame, scoring_key: ScoringKey) -> DataFrame:
    questions_by_version = constant(
        {version: list(questions) for version, questions in scoring_key.points.items()},
        "map<string, array<string>>",
    )
    position = F.array_position(
        F.try_element_at(questions_by_version, "rubric_version"), F.col("question_id")
    ).cast("int")
    event_order = F.struct("answered_at", "event_id")
    positioned_df = events_df.select(
        *SITTING_KEY,
        position.alias("position"),
        event_order.alias("moment"),
        "answer_id",
    )
    return positioned_df.filter(
        F.col("rubric_version").isin(scoring_key.versions) & (F.col("position") > 0)
    )


def _aggregate_sittings(
    known_events_df: DataFrame, scoring_key: ScoringKey
) -> DataFrame:
    """Aggregate events to one row per sitting, with ``steps`` sorted by their ``first`` event."""
    choices_by_version = {
        version: list(map(list, questions.values()))
        for version, questions in scoring_key.points.items()
    }
    valid_choices = constant(choices_by_version, "map<string, array<array<string>>>")[
        F.col("rubric_version")
    ]
    final_answer = F.max(F.struct("moment", "answer_id"))["answer_id"]
    steps_df = known_events_df.groupBy(*SITTING_KEY, "position").agg(
        F.min("moment").alias("first"),
        is_true(
            F.array_contains(valid_choices[F.col("position") - 1], final_answer)
        ).alias("answered"),
        is_true(F.min("answer_id") != F.max("answer_id")).alias("changed"),
    )
    return steps_df.groupBy(*SITTING_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("first", "position", "answered", "changed"))
        ).alias("steps"),
        F.max("position").alias("furthest"),
        (F.count_if("answered") == F.size(valid_choices)).alias("complete"),
    )


def _compute_median_seconds(
    known_events_df: DataFrame, sittings_df: DataFrame
) -> DataFrame:
    """Compute the median step duration per question. A duration is the minimum time from an earlier event to the step."""
    next_step = F.get(
        F.filter("steps", lambda step: step["first"] > F.col("moment")), 0
    )
    next_steps_df = (
        known_events_df.drop("position")
        .join(sittings_df, list(SITTING_KEY))
        .select(*SITTING_KEY, "moment", next_step.alias("step"))
    )
    elapsed_seconds = (
        (F.col("step.first.answered_at") - F.col("moment.answered_at"))
        .cast("decimal(20, 6)")
        .cast("double")
    )
    # Group by a struct to avoid reusing the join's partitioning, so Spark can still split skewed join partitions.
    durations_df = next_steps_df.groupBy(
        F.struct(*SITTING_KEY), "rubric_version", "step.position"
    ).agg(F.min(elapsed_seconds).alias("seconds"))
    counts_df = materialize(
        durations_df.dropna(subset="seconds").groupBy(*_QUESTION_KEY, "seconds").count()
    )
    seconds, count = F.col("seconds"), F.col("count")
    cumulative_df = with_running_total(
        counts_df,
        "running",
        count,
        seconds,
        F.floor(256 * F.log1p(seconds)),
        _QUESTION_KEY,
    )
    median = quantile_from_counts(
        seconds, count, F.col("running"), F.col("group_total"), 0.5
    )
    return cumulative_df.groupBy(_QUESTION_KEY).agg(median.alias("median_seconds"))
