"""Group rare spelling variants under a more frequent word at edit distance 1.

Each prefix gets a node ID in a trie of all words, and each suffix gets one in a trie of the reversed words
(Brodal and Gasieniec, 1996). A (prefix node, suffix node) pair is then a key for a word with one gap. A word of length
L has L keys where a code point fills the gap and L + 1 where the gap is empty. Two words that fill the same gap differ
by a substitution; if one fills it and the other leaves it empty, they differ by an insertion. Matches are exact, so no
verification pass is needed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.columns import quoted_col
from cohortwise.llm.storage import checkpoint_and_release
from cohortwise.llm.tries import build_trie_paths

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_word_occurrences(
    documents: DataFrame,
    min_length: int = 1,
    *,
    letter_pattern: str = LATIN_LETTER,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null or empty text produces no rows, long text is never truncated, and duplicate rows are processed separately.
    """
    matches = F.regexp_extract_all(
        quoted_col(text_column), F.lit(f"{letter_pattern}{{{max(1, min_length)},}}"), 0
    )
    occurrences = documents.select(
        quoted_col(id_column).alias("doc_id"), F.explode(matches).alias("word")
    )
    word = F.col("word")
    is_ascii = F.octet_length(word) == F.length(word)
    lowercased = F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )
    return occurrences.withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    *,
    word_column: str = "word",
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` is the number of neighbors, i.e. words that differ by exactly one inserted, deleted or substituted code
    point. The most frequent neighbor (ties broken by code-point order) becomes the word's ``form`` if its count
    ``form_n`` >= ``ratio`` * ``n``; otherwise both columns are null. ``root`` is the word reached by following ``form``
    transitively until it is null.

    Each input row is one occurrence, so duplicates are counted. Null words and other columns are ignored, word length
    is unlimited, and empty input produces no rows. Map-side partial aggregation counts frequent words before the shuffle.
    """
    if ratio <= 1:
        raise ValueError(
            "A form has to be more frequent than its variants: the ratio must exceed 1."
        )
    counts = occurrences.groupBy(
        F.make_valid_utf8(quoted_col(word_column)).alias("word")
    ).agg(F.count("*").alias("n"))
    frequent = counts.filter(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)
    )
    # IDs follow this sort order, so the best form in any set of words is the one with the lowest ID.
    words = checkpoint_and_release(
        frequent.orderBy(F.desc("n"), "word").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )

    candidates = words.select(
        F.col("id").alias("form_id"),
        F.col("word").alias("form"),
        F.col("n").alias("form_n"),
    )
    neighbors_df = words.join(
        _aggregate_neighbours(_build_deletion_keys(words)).join(candidates, "form_id"),
        "id",
        "left",
    )
    meets_ratio = F.col("form_n") >= ratio * F.col("n")
    forms_df = checkpoint_and_release(
        neighbors_df.withColumns(
            {name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")}
        )
    )
    return forms_df.join(_roots(forms_df), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )


def _build_deletion_keys(words: DataFrame) -> DataFrame:
    """Return the (``prefix``, ``suffix``) keys for each word ``id``, with ``filled`` set if a character fills the gap.

    Deleting any character in a run of identical characters yields the same word, so only the run's first key is
    marked ``leading``.
    """
    prefix_paths = build_trie_paths(
        words.select("id", F.col("word").alias("key"))
    ).toDF("id", "prefixes")
    suffix_paths = build_trie_paths(
        words.select("id", F.reverse("word").alias("key"))
    ).toDF("id", "suffixes")
    letters_df = words.select(
        "id", F.regexp_extract_all("word", F.lit("(?s)."), 0).alias("letters")
    )
    letters = F.col("letters")
    suffixes = F.col("suffixes")

    def build_key(position: Column, filled: bool, leading: Column) -> Column:
        return F.struct(
            F.get("prefixes", position).alias("prefix"),
            F.get(suffixes, F.size(letters) - position - int(filled)).alias("suffix"),
            F.lit(filled).alias("filled"),
            leading.alias("leading"),
        )

    deletion_keys = F.transform(
        letters,
        lambda letter, i: build_key(i, True, ~letter.eqNullSafe(F.get(letters, i - 1))),
    )
    insertion_keys = F.transform(
        "prefixes", lambda _, i: build_key(i, False, F.lit(False))
    )
    return (
        letters_df.join(prefix_paths, "id")
        .join(suffix_paths, "id")
        .select("id", F.inline(F.concat(deletion_keys, insertion_keys)))
    )


def _aggregate_neighbours(keys_df: DataFrame) -> DataFrame:
    """For each word ``id`` with neighbors, return the neighbor count and the lowest ID among the word and its neighbors.

    Words sharing a key are counted over a window instead of being paired. Each window partition holds at most one word
    per code point, plus one with an empty gap.
    """
    key_window = Window.partitionBy("prefix", "suffix")
    filled = F.col("filled")
    n_substitutions = F.count_if(filled).over(key_window) - 1
    n_deletions = F.when(
        F.col("leading"), F.count_if(~filled).over(key_window)
    ).otherwise(0)
    n_neighbors = F.when(filled, n_substitutions + n_deletions).otherwise(
        F.count_if("leading").over(key_window)
    )
    matched_df = keys_df.select(
        "id", n_neighbors.alias("near"), F.min("id").over(key_window).alias("best")
    ).filter(F.col("near") > 0)
    return matched_df.groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("form_id")
    )


def _roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling.

    Counts grow geometrically along a chain, so chains are short.
    """
    edges = forms_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        two_hop_df = checkpoint_and_release(
            edges.join(edges.toDF("root", "further"), "root", "left")
        )
        edges = two_hop_df.select("word", F.coalesce("further", "root").alias("root"))
        if two_hop_df.filter(F.col("further").isNotNull()).isEmpty():
            return edges
