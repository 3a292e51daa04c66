"""Classification metrics, shared by logged models and newly trained random forests.

Every metric first aggregates predictions into confusion counts. Partial aggregation reduces the rows
in each task before the shuffle, which avoids skew when one model has most of the predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.columns import clamp, named, null_to_zero
from cohortwise.functions.statistics import quantize_score, top_entry

METRICS = ("accuracy", "macro_f1", "log_loss", "top2", "top3")
CONFIDENCE_BINS = 10

_EPSILON = 2.0**-52
_CLASS_METRICS = ("precision", "recall", "f1")


def evaluate_predictions(labelled_df: DataFrame) -> DataFrame:
    """Evaluate each row's ``scores`` map against its ``actual`` class.

    Adds ``predicted``, ``confidence``, ``actual_probability`` and ``actual_rank``. Ties are broken in favor
    of the lowest class label for the prediction, but the highest for the rank.
    """
    actual = F.col("actual")
    actual_score = F.col("own")

    def outranks_actual(class_name: Column, probability: Column) -> Column:
        margin = quantize_score(probability) - quantize_score(actual_score)
        return (margin > 0) | ((margin == 0) & (class_name > actual))

    return (
        labelled_df.withColumns(
            {
                "top": top_entry(F.col("scores")),
                "own": F.try_element_at("scores", actual),
            }
        )
        .withColumns(
            {
                "predicted": F.col("top.key"),
                "confidence": F.col("top.value"),
                "actual_probability": null_to_zero(actual_score),
                "actual_rank": F.when(
                    actual_score.isNotNull(),
                    F.size(F.map_filter("scores", outranks_actual)) + 1,
                ),
            }
        )
        .drop("scores", "top", "own")
    )


def join_declared_labels(scores_df: DataFrame, declarations_df: DataFrame) -> DataFrame:
    """Add ``cohort`` and the declared department as ``actual`` to score maps, dropping undeclared students."""
    labels_df = declarations_df.select(
        "student_id", "cohort", F.col("declared").alias("actual")
    )
    return scores_df.join(labels_df.filter(F.col("actual").isNotNull()), "student_id")


def compute_class_metrics(predictions_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute precision, recall and F1 per model for every actual or predicted class.

    ``extra_aggs`` are additional aggregates, summed by actual class.
    """
    confusion_df = predictions_df.groupBy("model_name", "actual", "predicted").agg(
        F.count("*").alias("cases"), *named(extra_aggs)
    )
    is_actual, is_predicted = (
        F.col("class_name") == F.col(label_col) for label_col in ("actual", "predicted")
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    class_counts_df = (
        confusion_df.withColumn(
            "class_name", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy("model_name", "class_name")
        .agg(
            sum_if("cases", is_actual).alias("support"),
            sum_if("cases", is_predicted).alias("predictions"),
            sum_if("cases", is_actual & is_predicted).alias("hits"),
            *named({name: sum_if(name, is_actual) for name in extra_aggs}),
        )
    )
    true_positives = F.col("hits")
    support = F.col("support")
    predicted_count = F.col("predictions")
    return class_counts_df.withColumns(
        {
            "precision": null_to_zero(F.try_divide(true_positives, predicted_count)),
            "recall": null_to_zero(F.try_divide(true_positives, support)),
            "f1": 2 * true_positives / (support + predicted_count),
        }
    )


def compute_model_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute sample count, accuracy, macro F1, log loss, and top-2 and top-3 accuracy per ``model_name``."""
    clipped_probability = clamp(F.col("actual_probability"), _EPSILON, 1 - _EPSILON)
    class_metrics_df = compute_class_metrics(
        predictions_df,
        log_loss=F.sum(-F.log(clipped_probability)),
        top2=F.count_if(F.col("actual_rank") <= 2),
        top3=F.count_if(F.col("actual_rank") <= 3),
    )
    total_support = F.sum("support")
    return class_metrics_df.groupBy("model_name").agg(
        total_support.alias("cases"),
        (F.sum("hits") / total_support).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        *named(
            {name: F.sum(name) / total_support for name in ("log_loss", "top2", "top3")}
        ),
    )


def rank_models(metrics_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Rank ``compute_model_metrics`` output by macro F1, accuracy and log loss. Ties go to the older model."""
    rank_window = Window.orderBy(
        quantize_score(F.col("macro_f1")).desc(),
        quantize_score(F.col("accuracy")).desc(),
        quantize_score(F.col("log_loss")),
        F.asc_nulls_last("registered_at"),
        "model_name",
    )
    joined_df = metrics_df.join(
        registry_df.select("model_name", "registered_at"), "model_name", "left"
    )
    return joined_df.withColumn("rank", F.row_number().over(rank_window)).drop(
        "registered_at"
    )


def build_classification_report(predictions_df: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, with macro and support-weighted averages."""
    report_rows = F.array(
        *(
            F.struct(name.alias("class_name"), weight.alias("weight"))
            for name, weight in (
                (F.col("class_name"), F.lit(1)),
                (F.lit("macro avg"), F.lit(1)),
                (F.lit("weighted avg"), F.col("support")),
            )
        )
    )
    weighted_df = compute_class_metrics(predictions_df).select(
        "model_name", *_CLASS_METRICS, "support", F.inline(report_rows)
    )
    weighted_means = {
        name: F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in _CLASS_METRICS
    }
    return weighted_df.groupBy("model_name", "class_name").agg(
        *named(weighted_means), F.sum("support").alias("support")
    )


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return the non-zero confusion matrix cells per model and cohort, with each cell's share of its actual class."""
    row_key_cols = ("model_name", "cohort", "actual")
    confusion_df = predictions_df.groupBy(*row_key_cols, "predicted").agg(
        F.count("*").alias("cases"), F.avg("confidence").alias("mean_confidence")
    )
    share = F.col("cases") / F.sum("cases").over(Window.partitionBy(*row_key_cols))
    return confusion_df.select(
        *row_key_cols, "predicted", "cases", share.alias("share"), "mean_confidence"
    )


def compute_reliability_curve(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence per model and equal-width bin, with the expected calibration error."""
    bin_index = F.least(
        F.floor(F.round(F.col("confidence") * CONFIDENCE_BINS, 8)),
        F.lit(CONFIDENCE_BINS - 1),
    )
    bins_df = predictions_df.groupBy(
        "model_name", bin_index.cast("int").alias("bin")
    ).agg(
        F.count("*").alias("cases"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("predicted") == F.col("actual")).cast("int")).alias("accuracy"),
    )
    model_window = Window.partitionBy("model_name")
    calibration_gap = F.abs(F.col("accuracy") - F.col("mean_confidence"))
    return bins_df.withColumn(
        "calibration_error",
        F.sum(calibration_gap * F.col("cases")).over(model_window)
        / F.sum("cases").over(model_window),
    )
