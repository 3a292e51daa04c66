"""Vectorized computation of course features for batches of students.

Spark interprets higher-order functions element by element, and would regex-match and parse every value separately.
This Arrow UDF parses each distinct value once per chunk and does the rest with NumPy array operations.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.domain import COURSE_FEATURES, GRADE_SCALE, NULL_MARKERS
from cohortwise.functions.text import WHITE_SPACE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMAL_CHARACTERS = frozenset("0123456789+-.eE")
_COURSES_PER_CHUNK = 2**17


def build_course_vector(cells: Column | str) -> Column:
    """Convert an array of ``MARK_COLUMNS`` structs to a flat vector of each course's ``COURSE_FEATURES``.

    Marks may be strings or doubles. Parsing matches ``to_number`` and imputation matches ``impute_marks``.
    """

    def vectorize_batch(students: pa.Array) -> pa.Array:
        courses = students.flatten()
        offsets = students.offsets.to_numpy()
        features = np.empty((len(courses), len(COURSE_FEATURES)))
        for start in range(0, len(courses), _COURSES_PER_CHUNK):
            chunk = slice(start, start + _COURSES_PER_CHUNK)
            np.stack(_features(courses[chunk]), axis=1, out=features[chunk])
        return pa.ListArray.from_arrays(
            (offsets - offsets[0]) * len(COURSE_FEATURES), features.ravel()
        )

    return F.arrow_udf(vectorize_batch, "array<double>")(cells)


def _features(courses: pa.StructArray) -> list[np.ndarray]:
    (grades, grade_indices), *numeric_marks = encoded_marks = [
        _dictionary_encode(marks) for marks in courses.flatten()
    ]
    grade_lookup = np.array(
        [GRADE_SCALE.get(grade.strip(WHITE_SPACE), (0, 0)) for grade in grades], float
    )
    ordinal, grade_points = grade_lookup.T.take(grade_indices, axis=1)
    points, termwork, examwork, result = (
        np.array([*map(_number, values)]).take(indices)
        for values, indices in numeric_marks
    )
    termwork = _coalesce_nan(termwork, 0.0)
    examwork = _coalesce_nan(examwork, 0.0)
    with np.errstate(over="ignore"):
        result = _coalesce_nan(result, termwork + examwork)
    present_masks = [
        np.array([text not in NULL_MARKERS for text in values]).take(indices)
        for values, indices in encoded_marks
    ]
    return [
        ordinal,
        _coalesce_nan(points, grade_points),
        termwork,
        examwork,
        result,
        np.any(present_masks, axis=0),
    ]


def _dictionary_encode(marks: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the distinct values as strings, plus an empty string for null, and each element's index into them."""
    encoded = marks.dictionary_encode()
    if pa.types.is_floating(marks.type):
        values = map(str, encoded.dictionary.to_pylist())
    else:
        values = (
            text.decode(errors="replace")
            for text in encoded.dictionary.cast(pa.large_binary()).to_pylist()
        )
    return [*values, ""], encoded.indices.fill_null(
        len(encoded.dictionary)
    ).to_numpy().astype(np.intp)


def _number(text: str) -> float:
    """Parse a finite ASCII decimal. Return NaN for anything else."""
    text = text.strip(WHITE_SPACE)
    try:
        number = float(text) if _DECIMAL_CHARACTERS.issuperset(text) else math.nan
    except ValueError:
        return math.nan
    return number if math.isfinite(number) else math.nan


def _coalesce_nan(values: np.ndarray, fallback: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(values), fallback, values)
