"""Build a mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``documents``. Each stage's operator defines how null, empty, long and duplicate rows are handled.
Every stage accepts an empty table, and extra columns are passed through to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.mixing import CorpusMixer
from cohortwise.llm.quality import clean_documents
from cohortwise.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    round_trip_documents,
    compute_default_targets,
)
from cohortwise.llm.simhash import drop_near_duplicates
from cohortwise.session import new_work_dir
from cohortwise.sources.records import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop documents that are too short, repetitive or lose too much text."""
    return _update_char_count(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size.

    A document has one row per epoch that includes it, and one document per source is truncated.
    """
    mixer = CorpusMixer(docs)
    return _update_char_count(mixer.mix(compute_default_targets(mixer)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids with digests of the ids and of the decoded bytes."""
    return round_trip_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
