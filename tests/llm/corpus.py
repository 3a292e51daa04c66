"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import base64
import random
import re
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.vocabularies import vocabulary_path
from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for their own output and temporary columns.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "count",
    "kept",
    "fingerprint",
    "n_tokens",
    "score",
    "id",
    "_work",
    "_cut",
    "_size",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "Ünïcode İstanbul ΟΔΟΣ straße é \U0001f4d8\U0001f4d8 日本語のテキスト",
    "no break em\x1cfile\x85next line \0 nul",
    "it's they'RE we'll 'd ''s 12345 3.14 a1b2 <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "  leading and trailing  \n\n\n  ",
    "a b c d e a b c d e a b c d e\na b\n\na b\r\na b\n#*$%&|<>",
)


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate ``num_words`` random words, with ``per_line`` words on each line."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(random_words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) tuples. The source is optional."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        *(dict(zip(("doc_id", "text", "source"), row)) for row in rows),
    )


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Return an (id, text) row per text, plus a row with a null id and a duplicate of the last text's row."""
    rows = list(enumerate(texts))
    return [*rows, (None, "a text that has no id"), rows[-1]]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names and map type could break the operators."""
    return df.withColumns(
        {name: F.create_map(F.lit("other"), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


@cache
def ranked_bytes(name: str) -> dict[int, bytes]:
    """Load a vocabulary's rank file as a mapping from rank to token bytes."""
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    return {
        int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)
    }
