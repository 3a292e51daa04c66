"""Parse an archived HTTP response into its headers and the text, title and links of its payload."""

from __future__ import annotations

import codecs
import hashlib
import re
import zlib
from functools import partial

import zstandard

from cohortwise.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    scan_tags,
    normalize_text,
)

_NAME_VALUE_PAIRS_TYPE = "array<struct<name: string, value: string>>"
HTTP_RESPONSE_SCHEMA = (
    f"status int, headers {_NAME_VALUE_PAIRS_TYPE}, payload_sha1 string, payload_length long, media_type string, error string, "
    f"text string, title string, metas {_NAME_VALUE_PAIRS_TYPE}, links array<struct<tag: string, url: string, text: string>>"
)

_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_RE = re.compile(r"HTTP/[\d.]+ +(\d{3})")
_HEADER_RE = re.compile(r"\n([^\s:]+):(.*(?:\n[ \t].*)*)")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HTML_START_RE = re.compile(rb"(?:\xef\xbb\xbf)?\s*<[!a-zA-Z]")
_GZIP_MAGIC = b"\x1f\x8b"
_HTML_TYPES = ("text/html", "application/xhtml+xml")

# Maps each HTML tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {"a": "href", "area": "href", "link": "href", "form": "action"}
_LINK_ATTRIBUTES |= dict.fromkeys(
    ("audio", "embed", "iframe", "img", "script", "source", "video"), "src"
)

# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024

# Encodings that browsers decode as a superset, per the WHATWG Encoding Standard.
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
}

# Decompress in small chunks so the output can't greatly exceed the size limit between checks.
_DECOMPRESS_CHUNK_BYTES = 1024


def read_response(block: bytes, max_inflated_bytes: int | None) -> dict:
    """Parse a response into the fields of ``HTTP_RESPONSE_SCHEMA``.

    The payload is the body with its transfer encoding removed, matching how archives compute payload digests.
    """
    head, body = [*_HEADER_END_RE.split(block, maxsplit=1), b""][:2]
    head = head.decode("latin-1")
    if not (status_match := _STATUS_LINE_RE.match(head)):
        return {"error": "not-http"}
    headers = [
        (name, " ".join(value.split())) for name, value in _HEADER_RE.findall(head)
    ]
    header_map = {name.lower(): value.lower() for name, value in reversed(headers)}
    payload = (
        _decode_chunked(body)
        if "chunked" in header_map.get("transfer-encoding", "")
        else body
    )
    content_type = header_map.get("content-type", "")
    media_type = content_type.partition(";")[0].strip()
    response = {
        "status": int(status_match[1]),
        "headers": headers,
        "payload_sha1": hashlib.sha1(payload, usedforsecurity=False).hexdigest(),
        "payload_length": len(payload),
        "media_type": media_type or None,
    }
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return response
    try:
        content = _decompress(
            payload, header_map.get("content-encoding", ""), max_inflated_bytes
        )
    except ValueError as exc:
        return response | {"error": str(exc)}
    if media_type == "text/plain":
        return response | {"text": _decode_text(content, content_type.encode())}
    if media_type or _HTML_START_RE.match(content):
        return response | _parse_html_page(
            _decode_text(content, content_type.encode(), content[:_PRESCAN_BYTES])
        )
    return response


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    A body that isn't chunked is returned unchanged, since some crawlers decode it but leave the header in place.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_RE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(payload: bytes, encoding: str, max_bytes: int | None) -> bytes:
    """Decompress a payload by its content encoding, including all concatenated gzip members or zstd frames."""
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        wbits = (
            32 + zlib.MAX_WBITS
            if payload.startswith((_GZIP_MAGIC, b"\x78"))
            else -zlib.MAX_WBITS
        )
        make_decompressor = partial(zlib.decompressobj, wbits)
    elif encoding == "zstd":
        make_decompressor = zstandard.ZstdDecompressor().decompressobj
    else:
        raise ValueError("unsupported-encoding")
    content, offset = bytearray(), 0
    try:
        while offset == 0 or payload.startswith(
            (_GZIP_MAGIC, zstandard.FRAME_HEADER), offset
        ):
            decompressor = make_decompressor()
            while not decompressor.eof:
                if not (chunk := payload[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
                    raise ValueError("cut-off-encoding")
                content += decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
                if max_bytes is not None and len(content) > max_bytes:
                    raise ValueError("inflates-too-far")
    except (zlib.error, zstandard.ZstdError) as exc:
        raise ValueError("broken-encoding") from exc
    return bytes(content)


def _decode_text(content: bytes, *charset_hints: bytes) -> str:
    """Decode using the byte order mark if present, then the first hint with a known charset, falling back to UTF-8."""
    if content.startswith((b"\xff\xfe", b"\xfe\xff")):
        return content.decode("utf-16", errors="replace")
    for hint in () if content.startswith(b"\xef\xbb\xbf") else charset_hints:
        if charset_match := _CHARSET_RE.search(hint):
            try:
                codec = codecs.lookup(charset_match[1].decode()).name
                text = content.decode(
                    _ENCODING_OVERRIDES.get(codec, codec), errors="replace"
                )
                return (
                    text if codec == "utf-8" else text.encode(errors="replace").decode()
                )
            except (LookupError, UnicodeError):
                continue
    return content.decode("utf-8-sig", errors="replace")


def _parse_html_page(html: str) -> dict:
    lines = []
    line_parts = []
    links = []
    metas = []
    title = None
    anchor_parts = None
    for text, tag, raw_attrs, content in scan_tags(html):
        if text:
            line_parts.append(text)
            if anchor_parts is not None:
                anchor_parts.append(text)
        if tag.lstrip("/") in BLOCK_TAGS:
            if line_parts:
                lines.append(normalize_text("".join(line_parts)))
                line_parts = []
        elif tag in _LINK_ATTRIBUTES:
            link_parts = []
            anchor_parts = link_parts if tag == "a" else anchor_parts
            if raw_attrs and (
                url := parse_attributes(raw_attrs).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append((tag, url, link_parts))
        elif tag == "/a":
            anchor_parts = None
        elif tag == "title" and title is None:
            title = normalize_text(content or "")
        elif tag == "meta" and "content" in (attrs := parse_attributes(raw_attrs)):
            metas.append(
                (
                    attrs.get("name")
                    or attrs.get("property")
                    or attrs.get("http-equiv"),
                    attrs["content"],
                )
            )
    return {
        "text": "\n".join(filter(None, [*lines, normalize_text("".join(line_parts))])),
        "title": title,
        "metas": metas,
        "links": [
            (tag, url, normalize_text("".join(link_parts)) or None)
            for tag, url, link_parts in links
        ],
    }
