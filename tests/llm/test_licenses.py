"""Tests for license detection on reformatted and modified texts. All copyright holders are fictional."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from cohortwise.llm.known_licenses import LICENSE_TEXTS, get_built_in_texts
from cohortwise.llm.licenses import EQUIVALENT_SPELLINGS, read_licenses, scan_licenses
from cohortwise.llm.queries import find_licenses
from cohortwise.sources.records import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def match_full_license_texts(spark, texts, licenses=None):
    matches_df = scan_licenses(
        documents(spark, list(enumerate(texts))), licenses
    ).filter("line_number IS NULL")
    return [
        license_id
        for _, license_id in collect_tuples(matches_df, "doc_id", "license_id")
    ]


def test_detects_every_license_regardless_of_line_wrapping(spark):
    def wrap_as_comment(text, width):
        return "\r\n".join(
            f" * {line}"
            for paragraph in text.splitlines()
            for line in textwrap.wrap(paragraph, width)
        )

    cases = [
        (license_id, wrap_as_comment(text, width))
        for license_id, text in LICENSE_TEXTS.items()
        for width in range(45, 85)
    ]
    assert match_full_license_texts(spark, [text for _, text in cases]) == [
        license_id for license_id, _ in cases
    ]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    bulleted = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii. ")
    )
    texts = [
        f"MIT Licence\n\nCopyright (c) 2021 Example Org\n\n{LICENSE_TEXTS['MIT'].upper()}",
        "© Example\n"
        + LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        f"Copyright 1999, Example Org.\nAll rights reserved.\n\n{bulleted.replace('HOLDER OR', 'OWNER OR')}",
        "Copyright [yyyy] [name]\n"
        + LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"),
    ]
    assert match_full_license_texts(spark, texts) == [
        "MIT",
        "MIT",
        "BSD-3-Clause",
        "Apache-2.0",
    ]


def test_modified_license_text_does_not_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    texts = [
        mit.replace("without restriction", "with restriction"),
        f"{mit} Only for good.",
        mit[:-30],
    ]
    assert (
        match_full_license_texts(
            spark, [*texts, LICENSE_TEXTS["Apache-2.0"].replace("2.0", "1.1")]
        )
        == [None] * 4
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system doesn't ship the published texts.",
)
def test_long_licenses_match_on_full_text(spark):
    spdx_ids = {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
    }
    cases = []
    for name in (*spdx_ids, "Apache-2.0", "MPL-2.0", "CC0-1.0"):
        text = (SYSTEM_LICENSES_DIR / name).read_text()
        with_copyright = "Copyright 2020 Example\n\n" + text.replace(
            "[yyyy] [name of copyright owner]", "2020 Ex, Inc."
        )
        variants = (
            text,
            with_copyright,
            " ".join(text.split()),
            textwrap.fill(text.upper(), 53),
            text.replace("\n", "\r"),
        )
        cases += [
            *((variant, spdx_ids.get(name, name)) for variant in variants),
            (text.replace(" not ", " ", 1), None),
        ]
    assert match_full_license_texts(spark, [text for text, _ in cases]) == [
        name for _, name in cases
    ]


def test_strips_copyright_notice_but_not_following_text(spark):
    notices = [
        "Copyright Example Org and contributors",
        "copyright 2019-2021, 2023 j. r. example <jr@example.org> & the example authors.",
        "Copyright (c) 2020 Example, Inc. and its affiliates. All rights reserved.",
    ]
    restrictive_notices = [
        f"Copyright 2020 Ex{suffix} Commercial use is forbidden."
        for suffix in (".", ",", ", Inc.", "")
    ]
    texts = [
        f"{line}\n\n{LICENSE_TEXTS['MIT']}"
        for line in (*notices, *restrictive_notices, "Copyright Ex, for friends only")
    ]
    assert match_full_license_texts(spark, texts) == ["MIT"] * 3 + [None] * 5
    texts_with_headers = {
        "MIT": f"MIT License\n\nCopyright (c) 2020 Ex\n\n{LICENSE_TEXTS['MIT']}"
    }
    texts_with_headers["BSD-3-Clause"] = f"© 2020 Ex\n{LICENSE_TEXTS['BSD-3-Clause']}"
    texts = [
        text.replace("\n", separator)
        for text in texts_with_headers.values()
        for separator in " \r"
    ]
    texts.append("(c) 2020 Ex. Licensed under CC BY-NC 4.0.")
    assert match_full_license_texts(spark, texts) == [
        "MIT",
        "MIT",
        "BSD-3-Clause",
        "BSD-3-Clause",
        "CC-BY-NC-4.0",
    ]


def test_find_licenses_matches_python_reference(spark, data_dir):
    def normalize(text):
        normalized = "".join(
            filter(
                str.isalnum,
                re.sub(r"^copyright (\(c\) )?\d{4} [^.]*\.", "", text.lower()),
            )
        )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            normalized = normalized.replace(variant, canonical)
        return normalized

    license_id_by_text = {
        normalize(text): license_id for license_id, text in get_built_in_texts()
    }
    expected = [
        (doc_id, line_number, license_id_by_text[normalize(line)])
        for doc_id, text in collect_tuples(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
        for line_number, line in enumerate(text.split("\n"), start=1)
        if normalize(line) in license_id_by_text
        and not re.match("(?i)copyright.*all rights reserved", line)
    ]
    assert (
        collect_tuples(find_licenses(spark, data_dir).dropna().drop("digest"))
        == expected
        != []
    )


def test_detects_notices_per_line_and_computes_digests_for_edge_case_rows(spark):
    notices = "Copyright 2020 Example\nAll rights reserved.\nRELEASED under the MIT licence\nNot under the MIT License."
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            f"{random_text(1, 120_000)}\nLicensed under CC BY-NC 4.0.",
            notices,
        ]
    )
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    line_matches = [
        (len(EDGE_CASE_TEXTS), 10_001, "CC-BY-NC-4.0"),
        *[(len(EDGE_CASE_TEXTS) + 1, 3, "MIT")] * 2,
    ]
    assert_same_rows(
        collect_tuples(result_df.drop("digest")),
        [*((doc_id, None, None) for doc_id, _ in rows), *line_matches],
    )
    digests = dict(collect_tuples(result_df.filter("doc_id < 5"), "doc_id", "digest"))
    assert (digests[0], digests[4]) == (
        hashlib.sha256(b"").hexdigest(),
        hashlib.sha256(b"onetwo").hexdigest(),
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_reads_licenses_from_files_and_resolves_duplicates_to_first_id(spark, tmp_path):
    for license_id, text in {
        "B-1.0": "Use it\nfreely.",
        "A-1.0": "use it freely",
        "Blank": "Copyright 2020 X",
    }.items():
        (tmp_path / f"{license_id}.txt").write_text(text)
    assert match_full_license_texts(
        spark, ["USE IT, FREELY!", ""], read_licenses(spark, str(tmp_path))
    ) == ["A-1.0", None]
