"""Test WARC files and their WAT/WET derivatives using an independent parser. All records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from html.parser import HTMLParser

import pytest
import zstandard

from cohortwise.llm.derivatives import build_derivatives, derive_records
from cohortwise.llm.queries import build_archive_derivatives
from cohortwise.llm.responses import read_response
from cohortwise.llm.warc import read_warc, write_warc
from cohortwise.session import session_settings
from cohortwise.sources.records import read_table
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import table, collect_tuples

PAGE = (
    "<html><head><title>Caf&eacute;</title><meta name=author content='A. Writer'><script src=/s.js>x()</script></head>"
    "<body><h1>Menü</h1><p>See <a href='/a?x=1&amp;y=2'>the <b>list</b></a>.<img src=i.png></body></html>"
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_bytes(content):
    return gzip.compress(content, mtime=0)


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(record_id, block, warc_type="response", *fields):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
    ]
    lines += [
        "WARC-Date: 2026-01-02T03:04:05Z",
        f"WARC-Target-URI: https://example.org/{record_id}",
        *fields,
    ]
    return {
        "header": "\r\n".join([*lines, f"Content-Length: {len(block or b'')}"]),
        "block": block,
    }


def serialize_record(entry):
    return entry["header"].encode() + b"\r\n\r\n" + entry["block"] + b"\r\n\r\n"


def records(spark, *entries):
    return table(spark, "header string, block binary", *entries)


def parse(directory):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in directory.glob("*/part-*")
    )
    records_by_source_id = {}
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        block = content[:length]
        separator = content[length : length + 4]
        content = content[length + 4 :]
        assert (version, separator, fields["WARC-Block-Digest"]) == (
            "WARC/1.1",
            b"\r\n\r\n",
            sha1(block),
        )
        records_by_source_id[fields["WARC-Refers-To"]] = fields, block
    return records_by_source_id


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(
    spark, tmp_path
):
    block = http(
        PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2"
    )
    digests = (
        f"WARC-Payload-Digest: {sha1(PAGE.encode())}",
        f"warc-block-digest: {sha1(b'x')}",
    )
    page = record(1, block, "response", *digests)
    entries = [
        record(0, b"GET / HTTP/1.1", "request"),
        page,
        record(2, http(b"\x89PNG", "Content-Type: image/png")),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(serialize_record(entry)) for entry in entries)
    )
    counts = build_derivatives(
        spark, str(tmp_path / "crawl.warc.gz"), str(tmp_path / "out")
    )
    assert counts == {"metadata": 2, "conversion": 1}

    (wat, metadata), (wet, text) = (
        parse(tmp_path / "out" / name)["<urn:test:1>"] for name in ("wat", "wet")
    )
    assert text.decode() == "Menü\nSee the list."
    assert (wat["WARC-Type"], wet["WARC-Type"]) == ("metadata", "conversion")
    assert wat["WARC-Concurrent-To"] == wet["WARC-Record-ID"] != wat["WARC-Record-ID"]
    for fields in (wat, wet):
        copied_values = [
            fields[f"WARC-{name}"]
            for name in ("Target-URI", "Date", "Source-Payload-Digest")
        ]
        assert copied_values == [
            "https://example.org/1",
            "2026-01-02T03:04:05Z",
            sha1(PAGE.encode()),
        ]
    envelope = json.loads(metadata)
    assert [": ".join(pair.values()) for pair in envelope.pop("warc_headers")] == page[
        "header"
    ].split("\r\n")[1:]
    assert [pair["value"] for pair in envelope.pop("http_headers")] == [
        "text/html",
        "a=1",
        "b=2",
    ]
    assert envelope == {
        "refers_to": "<urn:test:1>",
        "conversion": wet["WARC-Record-ID"],
        "complete": True,
        "block_digest": {"stated": sha1(b"x"), "actual": sha1(block), "matches": False},
        "payload_digest": {
            "stated": sha1(PAGE.encode()),
            "actual": sha1(PAGE.encode()),
            "matches": True,
        },
        "status": 200,
        "media_type": "text/html",
        "payload_length": len(PAGE.encode()),
        "title": "Café",
        "metas": [{"name": "author", "value": "A. Writer"}],
        "links": [
            {"tag": "script", "url": "/s.js"},
            {"tag": "a", "url": "/a?x=1&y=2", "text": "the list"},
            {"tag": "img", "url": "i.png"},
        ],
    }


def test_derive_records_handles_edge_case_rows(spark):
    text = random_text(1, 150_000)
    long_record = record(3, http(text.encode(), "Content-Type: text/plain"))
    record_without_id = {
        "header": "WARC/1.1\r\nWARC-Type: response",
        "block": http(b"", "Content-Type: text/html"),
    }
    input_df = records(
        spark,
        {"block": b"x"},
        record(1, None),
        record(2, b""),
        long_record,
        long_record,
        record_without_id,
    )
    derived = collect_tuples(
        derive_records(with_conflicting_columns(input_df)),
        "warc_type",
        "refers_to",
        "block",
    )
    conversions = [row[1:] for row in derived if row[0] == "conversion"]
    assert conversions == [(None, b""), *[("<urn:test:3>", text.encode())] * 2]
    errors = [
        json.loads(block).get("error")
        for warc_type, _, block in derived
        if warc_type == "metadata"
    ]
    assert errors == [None, "not-http", "not-http", None, None]
    assert derive_records(records(spark)).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_arbitrary_bytes_and_embedded_records_round_trip(spark, tmp_path, compression):
    nested_block = b"see\r\n\r\n" + serialize_record(record(9, b"inner")) * 2
    blocks = [
        b"",
        bytes(range(256)),
        b"\r\n\r\n",
        b"ends in\r\n",
        nested_block,
        nested_block,
    ]
    input_df = records(
        spark, *(record(record_id, block) for record_id, block in enumerate(blocks))
    )
    assert write_warc(input_df.repartition(2), str(tmp_path), compression) == len(
        blocks
    )
    assert collect_tuples(read_warc(spark, str(tmp_path))) == [
        (*row, False) for row in collect_tuples(input_df)
    ]


def test_truncated_record_is_flagged_without_affecting_others(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        (
            serialize_record(record(1, b"whole"))
            + serialize_record(record(2, b"x" * 900))
        )[:-500]
    )
    truncated_record = record(3, b"x" * 900) | {"block": b"short"}
    (tmp_path / "b.warc").write_bytes(
        serialize_record(truncated_record) + serialize_record(record(4, b"other"))
    )
    actual = collect_tuples(read_warc(spark, str(tmp_path)), "block", "damaged")
    assert actual == [
        (b"other", False),
        (b"short", True),
        (b"whole", False),
        (b"x" * 404, True),
    ]


@pytest.mark.parametrize("split_bytes", [10**8, 700, 97])
def test_read_warc_is_independent_of_split_size(spark, tmp_path, split_bytes):
    embedded_record = serialize_record(
        record(8, b"\r\n\r\n" + serialize_record(record(9, http(b"innermost"))))
    )
    blocks = [
        b"a" * 900,
        b"b" * 600 + b"\r\n\r\n" + embedded_record * 3 + b"\xff" * 600,
        b"\nWARC/1.x",
        b"\r\n\r\n" + embedded_record,
        b"",
    ]
    entries = [record(record_id, block) for record_id, block in enumerate(blocks * 2)]
    bad_length_record = {
        "header": record(10, b"")["header"] + "9" * 15,
        "block": b"far too short",
    }
    with_short_separators = (
        serialize_record(entry)[: -2 if i % 2 else None]
        for i, entry in enumerate([bad_length_record, *entries])
    )
    (tmp_path / "a crawl.warc").write_bytes(b"".join(with_short_separators))
    (tmp_path / "quoting first.warc").write_bytes(serialize_record(entries[1]))
    (tmp_path / "plain.warc").write_bytes(serialize_record(entries[0])[:-2] * 5)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "4",
    }
    with session_settings(spark, split_conf):
        actual = collect_tuples(read_warc(spark, str(tmp_path)))
    valid_entries = [*entries, entries[1], *[entries[0]] * 5]
    assert actual == sorted(
        [
            *((*entry.values(), False) for entry in valid_entries),
            (*bad_length_record.values(), True),
        ]
    )


def test_decompression_limit_can_be_disabled_and_truncated_block_is_flagged(
    spark, tmp_path
):
    compressed_record = record(
        1, http(gzip_bytes(b"<p>" + b"x" * 5000), "Content-Encoding: gzip")
    )
    (tmp_path / "a.warc").write_bytes(
        serialize_record(compressed_record)
        + serialize_record(record(2, http(b"<p>" + b"y" * 99)))[:-50]
    )
    for limit, expected_conversions in ((100, 1), (None, 2)):
        counts = build_derivatives(
            spark, f"{tmp_path}/a.warc", f"{tmp_path}/{limit}", limit
        )
        assert counts == {"metadata": 2, "conversion": expected_conversions}
    conversions = [
        (fields.get("WARC-Truncated"), text)
        for fields, text in parse(tmp_path / "None" / "wet").values()
    ]
    assert sorted(conversions, key=str) == [
        ("unspecified", b"y" * 53),
        (None, b"x" * 5000),
    ]


def test_empty_archive_has_no_derivatives(spark, tmp_path):
    (tmp_path / "empty.warc").touch()
    assert build_derivatives(spark, f"{tmp_path}/empty.warc", f"{tmp_path}/out") == {
        "metadata": 0,
        "conversion": 0,
    }


def test_query_matches_stdlib_html_parser_on_sample_pages(spark, small_dir, tmp_path):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += (
                ""
                if self.cdata_elem or self.lasttag == "title"
                else "".join(data.split())
            )

    pages = collect_tuples(read_table(spark, small_dir, "pages"), "page_id", "html")
    (tmp_path / "pages.warc").write_bytes(
        b"".join(
            serialize_record(record(page_id, http(html.encode())))
            for page_id, html in pages
        )
    )
    derived = {
        (row.refers_to, row.warc_type): row
        for row in build_archive_derivatives(spark, str(tmp_path)).collect()
    }
    assert len(derived) == 2 * len(pages)
    for page_id, html in pages:
        conversion, metadata = (
            derived[f"<urn:test:{page_id}>", warc_type]
            for warc_type in ("conversion", "metadata")
        )
        (parser := VisibleTextParser()).feed(html)
        assert "".join(conversion.block.decode().split()) == parser.text
        assert conversion.source_digest == metadata.source_digest == sha1(html.encode())
        assert json.loads(metadata.block)["conversion"] == conversion.record_id


@pytest.mark.parametrize(
    ("body", "headers", "outcome"),
    [
        (
            b"3\r\n<p>\r\n2;x=y\r\n\xc3\xa9\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
            "é",
        ),
        ("<p>é".encode(), ["Transfer-Encoding: chunked"], "é"),
        (gzip.compress("<p>é".encode(), mtime=0), ["Content-Encoding: gzip"], "é"),
        (zlib.compress("<p>é".encode())[2:], ["Content-Encoding: deflate"], "é"),
        (zstandard.compress("<p>é".encode()), ["Content-Encoding: zstd"], "é"),
        (b"<p>\xe9", ["Content-Type: text/html; charset=ISO-8859-1"], "é"),
        (
            b"<meta charset='latin1'><p>\xe9",
            ["Content-Type: text/html; charset=nonsense"],
            "é",
        ),
        ("<p>é".encode("utf-16"), ["Content-Type: text/html"], "é"),
        (b"\x1f\x8bjunk", ["Content-Encoding: gzip"], "broken-encoding"),
        (
            gzip_bytes(b"<p>one ") + gzip_bytes(b"two") + b"\r\n",
            ["Content-Encoding: gzip"],
            "one two",
        ),
        (
            zstandard.compress(b"<p>one ") + zstandard.compress(b"two"),
            ["Content-Encoding: zstd"],
            "one two",
        ),
        (
            gzip_bytes(b"<p>only half of this comes")[:22],
            ["Content-Encoding: gzip"],
            "cut-off-encoding",
        ),
        (
            zstandard.compress(b"<p>only half of this comes")[:18],
            ["Content-Encoding: zstd"],
            "cut-off-encoding",
        ),
        (
            b"<p>\x93a\x94",
            ["Content-Type: text/html; charset=ISO-8859-1", "Content-Type: image/png"],
            "“a”",
        ),
        (b"junk", ["Content-Encoding: br"], "unsupported-encoding"),
        (
            gzip.compress(b"<p>" * 1000, mtime=0),
            ["Content-Encoding: gzip"],
            "inflates-too-far",
        ),
    ],
)
def test_read_response_decodes_payload_or_reports_error(body, headers, outcome):
    response = read_response(http(body, *headers), max_inflated_bytes=100)
    assert (response.get("text") or response["error"]) == outcome
