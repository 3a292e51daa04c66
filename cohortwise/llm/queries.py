"""Predefined queries over a data directory with ``documents``, ``pages``, ``embeddings`` and ``conversations``.

Each query processes its entire input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.alignment import align_tokens, count_links, score_links
from cohortwise.llm.byte_pairs import decode_tokens, encode_texts
from cohortwise.llm.chats import digest_chats, format_chats
from cohortwise.llm.columns import text_or_empty
from cohortwise.llm.derivatives import derive_records
from cohortwise.llm.embeddings import ProjectionSearch, group_near_vectors
from cohortwise.llm.extraction import extract_main_text
from cohortwise.llm.language_model import score_documents
from cohortwise.llm.licenses import scan_licenses
from cohortwise.llm.mixing import CorpusMixer
from cohortwise.llm.quality import evaluate_documents
from cohortwise.llm.simhash import group_near_duplicates
from cohortwise.llm.spellings import group_spellings, extract_word_occurrences
from cohortwise.llm.storage import SMALL_BATCH_CONF, checkpoint_and_release, store
from cohortwise.llm.token_counts import count_tokens
from cohortwise.llm.vocabularies import vocabulary_path
from cohortwise.llm.warc import read_warc
from cohortwise.session import session_settings
from cohortwise.sources.records import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.93
COUNTING_VOCABULARY = "word_bpe_49k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
FOLDS, HELD_OUT_FOLD = 7, 2
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_EPOCHS, MAX_EPOCHS = 1.5, 2
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
FORM_RATIO = 5
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical hash and the known licenses matching the document or its lines."""
    return scan_licenses(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after per-source boilerplate removal."""
    quality_df = evaluate_documents(_read_documents(spark, data_dir))
    return quality_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages", spread=True))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label."""
    return group_near_vectors(
        read_table(spark, data_dir, "embeddings"), ProjectionSearch(MIN_COSINE)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    return count_tokens(
        _read_documents(spark, data_dir), vocabulary_path(COUNTING_VOCABULARY)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = group_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return score_documents(
        read_table(spark, data_dir, "documents"), training=fold != HELD_OUT_FOLD
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token IDs and decoded bytes."""
    return round_trip_documents(_read_documents(spark, data_dir)).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the default corpus mix."""
    mixer = CorpusMixer(_read_documents(spark, data_dir))
    return mixer.plan(compute_default_targets(mixer))


def build_archive_derivatives(spark: SparkSession, warc_path: str) -> DataFrame:
    """Build metadata and conversion records for all responses in a WARC file or directory of WARC files."""
    return derive_records(read_warc(spark, warc_path))


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word meeting the length and count thresholds to its more frequent spelling, if any."""
    return group_default_spellings(
        extract_word_occurrences(_read_documents(spark, data_dir), MIN_WORD_LENGTH)
    )


def compute_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    aligned = align_tokens(
        _read_documents(spark, data_dir), *map(vocabulary_path, ALIGNED_VOCABULARIES)
    )
    groups_hash = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    base_cols = ("doc_id", "n_a", "n_b", "n_groups")
    with session_settings(spark, SMALL_BATCH_CONF):
        links_df = store(aligned.select(*base_cols, groups_hash, "links"), "alignments")
        scored_df = score_links(links_df, count_links(links_df))
        return checkpoint_and_release(
            scored_df.select(
                *base_cols, "n_links", "n_best", "count_sum", "groups_sha256"
            )
        )


def compute_chat_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of the turns and masked text parsed back from each formatted conversation."""
    return round_trip_conversations(read_table(spark, data_dir, "conversations"))


def group_default_spellings(occurrences: DataFrame) -> DataFrame:
    """Group spelling variants in the given word occurrences using the default thresholds."""
    return group_spellings(occurrences, MIN_WORD_LENGTH, MIN_WORD_COUNT, FORM_RATIO)


def round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations with the instruction template, parse them back and hash the result."""
    return digest_chats(format_chats(turns))


def compute_default_targets(mixer: CorpusMixer) -> DataFrame:
    """Compute the targets for the default corpus mix."""
    return mixer.targets(
        mixer.repeating_weights(SOURCE_WEIGHTS),
        BUDGET_EPOCHS * mixer.total_size,
        MAX_EPOCHS,
    )


def round_trip_documents(documents: DataFrame) -> DataFrame:
    """Encode and decode each document, returning its token IDs, token count, and hashes of the IDs and decoded bytes."""
    rank_file = vocabulary_path(ENCODING_VOCABULARY)
    return decode_tokens(encode_texts(documents, rank_file), rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
