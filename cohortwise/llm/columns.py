"""Column helpers that let operators work with arbitrary input schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, matching the behavior of ``bytes.split``.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RESULTS_PER_BATCH = 256


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(quoted_col(name), F.lit(""))


def unique_column_name(df: DataFrame, prefix: str = "_work") -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def row_key(id_col: Column, *content_cols: Column) -> Column:
    """Build a join key that distinguishes rows even with null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(id_col.alias("id"), F.xxhash64(*content_cols).alias("content"))


def map_values(
    values: Column, func_factory: Callable[[], Callable[[Any], Any]], data_type: str
) -> Column:
    """Apply a Python function to every value in Arrow batches. ``func_factory`` creates the function once per task."""
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            # Yield results in small batches, since Python objects use many times more memory than Arrow arrays.
            for start in range(0, len(batch), _RESULTS_PER_BATCH):
                yield pa.array(
                    [func(value) for value in batch.slice(start, _RESULTS_PER_BATCH)],
                    arrow_type,
                )

    return F.arrow_udf(map_batches, result_type)(values)


def map_texts(
    text: Column, func_factory: Callable[[], Callable[[bytes], Any]], data_type: str
) -> Column:
    """Apply ``map_values`` to a text column, passing each value as bytes. Nulls are passed as empty bytes."""

    def make_scalar_func() -> Callable[[pa.Scalar], Any]:
        func = func_factory()
        return lambda value: func(value.as_py() or b"")

    return map_values(text.cast("binary"), make_scalar_func, data_type)
