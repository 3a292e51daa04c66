"""Record boundary detection for JSON arrays and CSV files when a task sees only one split of the file.

A task can't tell whether its split starts inside quotes, so it first summarizes the split for both cases. Chaining the
summaries from the start of the file gives each split its actual parser state, which is then used to find its boundaries.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _BACKSLASH, _COMMA = b'"\\,'
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_BYTE = np.array([byte in b'[]{},"' for byte in range(256)])

# A quote opens a quoted CSV field only at the start of the field. Elsewhere outside quotes, as in 5" disk, it is literal.
_QUOTED = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^,"][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}'
_STILL_QUOTED_PATTERN = f'{_QUOTED}(?:"{_UNQUOTED},{_OPEN_QUOTE_PATTERN})?'


class Block(NamedTuple):
    """A chunk of a split: the segments between separators, the raw bytes, and each segment's leading separator offset."""

    pieces: pa.Array
    data: np.ndarray
    starts: np.ndarray


class ParserState(NamedTuple):
    """Parser state at a file offset: the ``record`` number, whether it is inside quotes, and the nesting ``depth``."""

    record: int
    quoted: bool = False
    depth: int = 0


@dataclass(frozen=True)
class JsonArraySyntax:
    """Records are delimited by the root array's brackets and top-level commas. No escape sequence spans the separator."""

    separator = "{"
    leads_the_file = False

    def summarize(self, blocks: Iterable[Block]) -> dict:
        """Compute the depth change and the comma and closing bracket counts at the two lowest depths, per initial quote state.

        Also report whether the split ``flips`` the quote state, and its last two non-whitespace characters as ``end``.
        """
        flipped, suffix = False, ""
        cases = [
            {"depth": 0, "commas": Counter(), "closings": Counter()} for _ in range(2)
        ]
        for block in blocks:
            offsets, quote_parity, flips_quote_state = _find_structural_chars(
                block.data
            )
            for quoted, case in enumerate(cases):
                tokens = block.data[offsets[quote_parity == (quoted ^ flipped)]]
                depths = case["depth"] + np.cumsum(depth_deltas := _DEPTH_DELTA[tokens])
                case["depth"] += int(depth_deltas.sum())
                for name, mask in (
                    ("commas", tokens == _COMMA),
                    ("closings", depth_deltas < 0),
                ):
                    case[name].update(
                        dict(
                            zip(
                                *(
                                    array[:2].tolist()
                                    for array in np.unique_counts(depths[mask])
                                )
                            )
                        )
                    )
            flipped ^= flips_quote_state
            suffix = (
                suffix
                + block.data.tobytes()
                .translate(None, b" \t\r\n")[-2:]
                .decode("latin-1")
            )[-2:]
        for case in cases:
            case |= {
                name: sorted(case[name].items())[:2] for name in ("commas", "closings")
            }
        return {"flips": flipped, "end": suffix, "cases": cases}

    def follow(self, summaries: Iterable[dict]) -> Iterator[ParserState]:
        """Yield each split's initial state, then the state at the last record. The file must start with a bracket."""
        state, root_closings, suffix = ParserState(0), 0, ""
        for summary in summaries:
            yield state._replace(record=state.record + root_closings)
            case, opens_root = summary["cases"][state.quoted], bool(
                summary["end"] and not suffix
            )
            root_closings += sum(
                count for depth, count in case["closings"] if state.depth + depth <= 0
            )
            record_count = (
                state.record + opens_root + dict(case["commas"]).get(1 - state.depth, 0)
            )
            state = ParserState(
                record_count,
                state.quoted ^ summary["flips"],
                state.depth + case["depth"],
            )
            suffix = (suffix + summary["end"])[-2:]
        if state.quoted:
            raise ValueError("a quote is never closed")
        if state.depth > 0:
            raise ValueError("its array is never closed")
        if root_closings > 1 or not suffix.endswith("]"):
            raise ValueError("it doesn't end where its array does")
        yield ParserState(0) if suffix == "[]" else state

    def bounds(
        self, block: Block, state: ParserState
    ) -> tuple[np.ndarray, ParserState]:
        """Return the byte offsets of the record boundaries in a block, and the parser state after it."""
        offsets, quote_parity, flips_quote_state = _find_structural_chars(block.data)
        offsets = offsets[quote_parity == state.quoted]
        depth_deltas = _DEPTH_DELTA[block.data[offsets]]
        boundaries = offsets[
            state.depth + np.cumsum(depth_deltas) == (depth_deltas >= 0)
        ]
        return boundaries, ParserState(
            state.record + len(boundaries),
            state.quoted ^ flips_quote_state,
            state.depth + int(depth_deltas.sum()),
        )


@dataclass(frozen=True)
class CsvSyntax:
    """Records are delimited by unquoted line breaks that are not followed by a blank line. The header is record 0."""

    separator: str = "\n"
    leads_the_file = True

    def summarize(self, blocks: Iterable[Block]) -> list[ParserState]:
        """For each initial quote state, return how many records start in the split and whether it ends inside quotes."""
        cases = [ParserState(0, quoted) for quoted in (False, True)]
        for block in blocks:
            transitions = _compute_quote_transitions(block.pieces)
            cases = [self._bounds(block, transitions, case)[1] for case in cases]
        return cases

    def follow(self, summaries: Iterable[list]) -> Iterator[ParserState]:
        """Yield each split's initial state, then the state at the file's last record."""
        state = ParserState(-1)
        for summary in summaries:
            yield state
            case = ParserState(*summary[state.quoted])
            state = ParserState(state.record + case.record, case.quoted)
        if state.quoted:
            raise ValueError(f"a quote in record {state.record} is never closed")
        yield state

    def bounds(
        self, block: Block, state: ParserState
    ) -> tuple[np.ndarray, ParserState]:
        """Return the byte offsets of the record boundaries in a block, and the parser state after it."""
        return self._bounds(block, _compute_quote_transitions(block.pieces), state)

    def _bounds(
        self, block: Block, transitions: list[np.ndarray], state: ParserState
    ) -> tuple[np.ndarray, ParserState]:
        # Each line preserves the quote state, flips it, or resets it to a fixed value. Only flips since the last reset matter.
        opens_quote, stays_quoted = (
            np.append(state.quoted, transition) for transition in transitions
        )
        last_reset = np.maximum.accumulate(
            np.arange(len(opens_quote)) * (opens_quote == stays_quoted)
        )
        flip_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
        quoted = opens_quote[last_reset] ^ flip_parity[last_reset] ^ flip_parity
        is_blank = pc.match_substring_regex(block.pieces, r"\A\r*\z").to_numpy(
            zero_copy_only=False
        )
        boundaries = block.starts[~quoted[:-1] & ~is_blank]
        return boundaries, ParserState(state.record + len(boundaries), bool(quoted[-1]))


Syntax = JsonArraySyntax | CsvSyntax


def _find_structural_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return bracket and comma offsets, the parity of unescaped quotes before each, and whether the quote total is odd."""
    backslash_offsets = np.flatnonzero(data == _BACKSLASH)
    run_starts = np.maximum.accumulate(
        backslash_offsets * (np.diff(backslash_offsets, prepend=-2) > 1)
    )
    is_structural = np.append(_IS_STRUCTURAL_BYTE[data], False)
    escaped_offsets = backslash_offsets[(backslash_offsets - run_starts) % 2 == 0] + 1
    is_structural[
        escaped_offsets[data.take(escaped_offsets, mode="clip") == _QUOTE]
    ] = False
    offsets = np.flatnonzero(is_structural)
    is_quote = data[offsets] == _QUOTE
    return (
        offsets[~is_quote],
        np.logical_xor.accumulate(is_quote)[~is_quote],
        bool(is_quote.sum() % 2),
    )


def _compute_quote_transitions(lines: pa.Array) -> list[np.ndarray]:
    """Return two masks of whether each line ends inside quotes: one if it starts unquoted, one if it starts quoted."""
    matches = (
        pc.match_substring_regex(lines, rf"\A{pattern}\z")
        for pattern in (_OPEN_QUOTE_PATTERN, _STILL_QUOTED_PATTERN)
    )
    return [match.to_numpy(zero_copy_only=False) for match in matches]
