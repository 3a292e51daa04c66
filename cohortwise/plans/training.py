"""Jobs for feature selection and for tuning, training and comparing models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.domain import SEED
from cohortwise.functions.statistics import COMPARISON_DECIMALS
from cohortwise.functions.text import normalize_text
from cohortwise.learning.classifiers import build_settings
from cohortwise.learning.dataset import FINAL_FIT_SPLITS, Dataset
from cohortwise.learning.model import ProgramModel, link_model
from cohortwise.learning.search import (
    CANDIDATE_GRIDS,
    DEFAULT_NUM_DRAWS,
    FOREST_GRIDS,
    run_random_search,
)
from cohortwise.learning.selection import (
    REPORT_SCHEMA,
    FeatureSelectionConfig,
    rank_features,
)
from cohortwise.learning.settings import ForestSettings
from cohortwise.operators import evaluation
from cohortwise.operators.catalog import is_pre_specialization
from cohortwise.operators.features import (
    LEAKING_COLUMNS,
    MarkSheet,
    classify_columns,
    build_feature_vectors,
    parse_label,
    expand_feature_columns,
)
from cohortwise.operators.training_table import get_latest_marks, get_retained_codes
from cohortwise.plans.stages import Report, reported
from cohortwise.session import cached, materialize, create_small_df
from cohortwise.sources import schemas, versions
from cohortwise.sources.records import read_records, write_parquet
from cohortwise.sources.sheets import read_sheet, write_sheet


def select_columns(
    spark: SparkSession,
    table: Sequence[str],
    output: str,
    excluded: Sequence[str] = LEAKING_COLUMNS,
) -> Report:
    """Select the feature columns of a training table: marks, GPA and all other numeric columns.

    Writes each column's role to ``columns``, and the labelled rows' id, label and features to the CSV ``matrix``.
    """
    return write_selected_columns(_read_labelled_table(spark, table), output, excluded)


def write_selected_columns(
    table: DataFrame, output: str, excluded: Sequence[str] = LEAKING_COLUMNS
) -> Report:
    """Run ``select_columns`` on an already loaded DataFrame."""
    sheet = MarkSheet.of(table, excluded)
    vectors_df = materialize(build_feature_vectors(sheet))
    feature_names = [feature.name for feature in sheet.features]
    write_parquet(
        classify_columns(table.columns, sheet, vectors_df), f"{output}/columns"
    )
    rows_written = write_sheet(
        expand_feature_columns(vectors_df.dropna(subset="program"), feature_names),
        f"{output}/matrix",
    )
    return reported(
        "select_columns",
        labelled_rows=rows_written,
        features=len(feature_names),
        dropped_columns=list(sheet.dropped),
    )


def split_table(
    spark: SparkSession, table: Sequence[str], output: str, seed: int = SEED
) -> Report:
    """Build all features from a training table and save stratified train, validation and test splits."""
    dataset = Dataset.of(read_labelled_sheet(spark, table), seed)
    dataset.save(output)
    return reported(
        "split_table",
        features=len(dataset.features),
        rows_by_class_and_split=dataset.sizes,
    )


def select_features(
    spark: SparkSession,
    table: Sequence[str],
    output: str,
    merge_spellings: bool = False,
    trees: int = FeatureSelectionConfig.forest.trees,
    min_features: int = FeatureSelectionConfig.min_features,
    max_features: int = FeatureSelectionConfig.max_features,
    seed: int = SEED,
) -> Report:
    """Clean and split the first existing training table, then select features on the train split.

    Writes the ``splits`` with their label order and feature list, the ``selection`` (variance mask,
    importances, ranks), the ``importance_forest`` and the ids of ``unlabelled`` rows. With
    ``merge_spellings``, labels that differ only in case or whitespace are merged into one class.
    """
    sheet = read_labelled_sheet(spark, table)
    unlabelled_df = sheet.rows.filter(parse_label(F.col("program")).isNull()).select(
        "id", "program"
    )
    unlabelled_count = write_parquet(unlabelled_df, f"{output}/unlabelled")["rows"]
    dataset = Dataset.of(
        _normalize_program_names(sheet) if merge_spellings else sheet, seed
    ).materialized()
    forest_settings = replace(FeatureSelectionConfig.forest, trees=trees, seed=seed)
    config = FeatureSelectionConfig(
        forest=forest_settings, min_features=min_features, max_features=max_features
    )
    with versions.publishing(spark, f"{output}/importance_forest") as forest_path:
        rankings = rank_features(
            dataset.part("train"), dataset.names, dataset.classes, config, forest_path
        )
    write_parquet(
        create_small_df(spark, rankings, REPORT_SCHEMA).coalesce(1),
        f"{output}/selection",
    )
    selected = sorted(
        (entry["selected_rank"], entry["feature"])
        for entry in rankings
        if entry["selected_rank"]
    )
    dataset.select([name for _, name in selected]).save(f"{output}/splits")
    return reported(
        "select_features",
        labelled_rows=sum(map(sum, dataset.sizes.values())),
        unlabelled_rows=unlabelled_count,
        dropped_columns=list(sheet.dropped),
        features=len(rankings),
        features_kept=sum(entry["kept"] for entry in rankings),
        features_selected=len(selected),
    )


def train_model(
    spark: SparkSession,
    splits: str,
    output: str,
    settings: dict | None = None,
    calibrate: bool = False,
) -> Report:
    """Fit one forest on the saved train split or, with ``calibrate``, one per fold on train plus validation."""
    dataset = Dataset.load(spark, splits)
    forest_settings = ForestSettings(**(settings or {}))
    training_set = dataset.training_set(
        *(FINAL_FIT_SPLITS if calibrate else ["train"]), seed=forest_settings.seed
    )
    model = ProgramModel.train(
        training_set, dataset.sources, forest_settings, output, calibrate
    )
    return reported(
        "train_model",
        rows=model.learner.summary.fitted_rows,
        classes=model.classes,
        model_path=output,
    )


def tune_families(
    spark: SparkSession,
    splits: str,
    output: str,
    grids: dict | None = None,
    draws: int = DEFAULT_NUM_DRAWS,
    seed: int = SEED,
) -> Report:
    """Tune each model family by random search on the train split, and save its best refit to ``output/<family>``."""
    dataset = Dataset.load(spark, splits)
    training_set = dataset.training_set("train", seed=seed)
    family_results = {}
    for family, grid in (grids or FOREST_GRIDS).items():
        search = run_random_search(training_set, family, grid, draws, seed)
        ProgramModel.train(
            training_set, dataset.sources, search.best, f"{output}/{family}"
        )
        trials = [
            {
                "draw": draw,
                **settings.parameters(),
                "mean_macro_f1": score,
                "best": settings == search.best,
            }
            for draw, (settings, score) in enumerate(
                zip(search.candidates, search.scores), start=1
            )
        ]
        best_config = {
            "classifier": search.best.family,
            "params": search.best.parameters(),
        }
        family_results[family] = best_config | {
            "search_seconds": search.seconds,
            "trials": trials,
        }
    report = reported(
        "tune_families", folds=len(training_set.counts), families=family_results
    )
    versions.write_document(spark, f"{output}/search", report)
    return report


def compare_families(
    spark: SparkSession,
    splits: str,
    output: str,
    grids: dict | None = None,
    draws: int = DEFAULT_NUM_DRAWS,
    seed: int = SEED,
) -> Report:
    """Tune probabilistic classifiers on the saved train split and rank them on the validation split.

    Each entry in ``grids`` lists parameter values and names a forest or a Spark ML class under ``classifier``. The
    default compares logistic regression, a decision tree and a forest. Writes the tuned ``candidates``, a link to the
    best one as ``model``, and the ``ranking``, which is also returned as the report.
    """
    family_results, best_family = _tune_and_rank_families(
        spark, splits, output, grids or CANDIDATE_GRIDS, draws, seed
    )
    link_model(spark, output, "model", f"candidates/{best_family}")
    report = reported(
        "compare_families",
        winner=best_family,
        model_path=f"{output}/model",
        candidates=family_results,
    )
    versions.write_document(spark, f"{output}/ranking", report)
    return report


def train_best_model(
    spark: SparkSession,
    splits: str,
    output: str,
    grids: dict | None = None,
    draws: int = DEFAULT_NUM_DRAWS,
    seed: int = SEED,
) -> Report:
    """Tune all families, refit and calibrate the best on validation, and evaluate it once on the test split.

    Writes the tuned ``candidates``, the final ``model`` and its ``metadata``, which is also returned as the report.
    """
    dataset = Dataset.load(spark, splits)
    family_results, best_family = _tune_and_rank_families(
        spark, splits, output, grids, draws, seed
    )
    settings = build_settings(
        family_results[best_family]["classifier"],
        family_results[best_family]["params"],
        seed,
    )
    training_set = dataset.training_set(*FINAL_FIT_SPLITS, seed=seed)
    model = ProgramModel.train(
        training_set, dataset.sources, settings, f"{output}/model", calibrate=True
    )
    with model, cached(evaluate_model(model, dataset.part("test"))) as evaluated_df:
        test_metrics = _compute_metrics(evaluated_df)
        class_metrics = [
            row.asDict()
            for row in sorted(
                evaluation.build_classification_report(evaluated_df)
                .drop("model_name")
                .collect()
            )
        ]
    metadata = reported(
        "train_best_model",
        best_model_name=best_family,
        best_params=settings.parameters(),
        validation_metrics=family_results[best_family]["validation_metrics"],
        test_metrics=test_metrics,
        test_report=class_metrics,
        selected_features_count=len(dataset.features),
        model_path=f"{output}/model",
        candidates=family_results,
    )
    versions.write_document(spark, f"{output}/metadata", metadata)
    return metadata


def measure_leakage(
    spark: SparkSession,
    transcripts: str,
    catalog: str,
    output: str,
    settings: dict | None = None,
) -> Report:
    """Train the same forest on all courses and on leakage-free courses, and compare both on the same test rows."""
    transcripts_df = read_records(spark, transcripts, schemas.TRANSCRIPT_MARKS)
    pre_specialization_df = read_records(spark, catalog, schemas.CATALOG).filter(
        is_pre_specialization()
    )
    course_sets = {
        "all": get_retained_codes(transcripts_df),
        "pre_specialization": get_retained_codes(
            transcripts_df, pre_specialization_df, exclude_hu=True
        ),
    }
    forest_settings = ForestSettings(**(settings or {}))
    results = {}
    for name, codes in course_sets.items():
        marks_df = get_latest_marks(
            read_records(spark, transcripts, schemas.TRANSCRIPT_MARKS, spread=True),
            codes,
        )
        dataset = Dataset.of(
            _normalize_program_names(MarkSheet.of_arrays(marks_df, codes)),
            forest_settings.seed,
        ).materialized()
        with ProgramModel.train(
            dataset.training_set("train"),
            dataset.sources,
            forest_settings,
            f"{output}/{name}",
        ) as model:
            results[name] = {
                "feature_count": len(dataset.features),
                "students": sum(map(sum, dataset.sizes.values())),
                **_compute_metrics(evaluate_model(model, dataset.part("test"))),
            }
    return reported("measure_leakage", **results)


def read_labelled_sheet(spark: SparkSession, paths: Sequence[str]) -> MarkSheet:
    """Read the first existing training table in ``paths``. It must have a ``program`` column."""
    return MarkSheet.of(_read_labelled_table(spark, paths))


def evaluate_model(model: ProgramModel, labelled_df: DataFrame) -> DataFrame:
    """Score labelled rows of a feature matrix and evaluate each prediction against its label."""
    scored_df = model.predict(
        labelled_df.select(F.col("program").alias("actual"), "features")
    )
    return evaluation.evaluate_predictions(
        scored_df.select(F.lit("model").alias("model_name"), "actual", "scores")
    )


def _read_labelled_table(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    df = read_sheet(spark, paths, spread=True)
    if "program" not in df.columns:
        raise ValueError("The training table has no program column to learn from.")
    return df


def _tune_and_rank_families(
    spark: SparkSession,
    splits: str,
    output: str,
    grids: dict | None,
    draws: int,
    seed: int,
) -> tuple[dict[str, dict], str]:
    """Tune each family and ``rank`` it on validation. Return the results and the best family (the first if tied)."""
    validation_df = Dataset.load(spark, splits).part("validation")
    family_results = tune_families(
        spark, splits, f"{output}/candidates", grids, draws, seed
    )["families"]
    for family, result in family_results.items():
        with ProgramModel.load(spark, f"{output}/candidates/{family}") as candidate:
            result["validation_metrics"] = _compute_metrics(
                evaluate_model(candidate, validation_df)
            )

    def sort_key(family: str) -> tuple[float, ...]:
        metrics = family_results[family]["validation_metrics"]
        criteria = metrics["macro_f1"], metrics["accuracy"], -metrics["log_loss"]
        return tuple(round(value, COMPARISON_DECIMALS) for value in criteria)

    ranked_families = sorted(family_results, key=sort_key, reverse=True)
    return {
        family: result | {"rank": ranked_families.index(family) + 1}
        for family, result in family_results.items()
    }, ranked_families[0]


def _compute_metrics(evaluated_df: DataFrame) -> dict[str, float]:
    metrics_row = (
        evaluation.compute_model_metrics(evaluated_df).drop("model_name").first()
    )
    if metrics_row is None:
        raise ValueError("There are too few labelled rows to hold any out.")
    return metrics_row.asDict()


def _normalize_program_names(sheet: MarkSheet) -> MarkSheet:
    return replace(
        sheet,
        rows=sheet.rows.withColumn(
            "program", normalize_text(parse_label(F.col("program")))
        ),
    )
