"""Derive metadata and plain-text records from web-archive responses.

Every ``response`` record of a WARC file yields two records: ``metadata``, which
lists what the page says about itself (title, language, links, HTTP status and
headers) and all WARC headers of its source as ``application/json``, and ``conversion``, its readable text. Both name
their source by ``WARC-Refers-To``, keep its target URI and date, record the
source's digests, and carry digests of their own; the metadata record also names
the conversion record, so the three can be found from each other.

Scale: a map over responses, one page at a time, without a shuffle.

Defined cases: a null or headless payload, and a body that isn't text, still get
their metadata record, with ``conversion`` left out only when there is no HTML or
plain text to convert; undecodable bytes become replacement characters; repeated
responses yield repeated records with the same identifiers; other record types
are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = "record_type string, record_id string, refers_to string, headers map<string,string>, payload binary"

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-zA-Z][^<>]*>|<![^<>]*>|<\?[^<>]*>")
_TITLE = re.compile(r"<title\b[^<>]*>(.*?)</title\s*>", re.S | re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.I)


def digest(data: bytes) -> str:
    """Labelled digest in the customary form: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(payload: bytes) -> tuple[int | None, list[list[str]], bytes]:
    """Status, header fields in order, and body of an HTTP response."""
    head, found, body = payload.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return None, [], payload
    lines = head.decode("latin-1").split("\r\n")
    status = lines[0].split(" ")[1:2]
    fields = [[n.strip(), v.strip()] for n, colon, v in (x.partition(":") for x in lines[1:]) if colon]
    return int(status[0]) if status and status[0].isdigit() else None, fields, body


def unchunked(body: bytes) -> bytes:
    """Body without chunk sizes; as it stands if it has none, up to the break if it is cut off."""
    at, parts = 0, []
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            break
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) or body


def inflated(body: bytes) -> bytes:
    """Body without gzip or deflate compression; as it stands if it isn't compressed."""
    for bits in (47, -15):  # gzip or zlib by their headers, else a bare deflate stream
        out, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                out.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if any(out):
            return b"".join(out)
    return body


def without_encodings(body: bytes, fields: list[list[str]]) -> bytes:
    """Body as the page was before the server encoded it for transfer."""
    for header in ("transfer-encoding", "content-encoding"):
        named = ",".join(v for n, v in fields if n.lower() == header).lower().split(",")
        for coding in reversed([x.strip() for x in named]):
            if coding == "chunked":
                body = unchunked(body)
            elif coding in ("gzip", "x-gzip", "deflate"):
                body = inflated(body)
    return body


def decoded(body: bytes, content_type: str) -> str:
    """Body as text by the charset of its header, else of its first bytes, else UTF-8."""
    named = _CHARSET.search(content_type.encode("latin-1", "replace")) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def readable_text(html: str) -> str:
    """Visible text of a page, one line per block, white space collapsed."""
    text = unescape(_TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", html.replace("\n", " ")))))
    lines = (" ".join(x.split()) for x in text.split("\n"))
    return "\n".join(x for x in lines if x)


def page_facts(html: str) -> dict:
    title, language = _TITLE.search(html), _LANGUAGE.search(html)
    return {
        "title": " ".join(unescape(title[1]).split()) if title else None,
        "language": language[1] if language else None,
        "links": [unescape(a or b or c) for a, b, c in _LINK.findall(html)],
    }


def derive(headers: dict[str, str], payload: bytes) -> list[tuple[str, dict[str, str], bytes]]:
    """(type, WARC headers, payload) of the records derived from one response."""
    source = {k.lower(): v for k, v in headers.items()}
    origin = source.get("warc-record-id") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest(payload))}>"
    status, fields, body = split_http(payload)
    content_type = next((v for n, v in fields if n.lower() == "content-type"), "")
    kind = content_type.split(";")[0].strip().lower()
    page = without_encodings(body, fields)
    html = kind in ("text/html", "application/xhtml+xml") or not kind and b"<" in page[:1024]
    text = decoded(page, content_type) if html or kind == "text/plain" else None

    def record(name: str, media: str, data: bytes, more: dict[str, str]) -> tuple[str, dict[str, str], bytes]:
        kept = {n: source[n.lower()] for n in ("WARC-Target-URI", "WARC-Date") if n.lower() in source}
        own = {
            "WARC-Type": name,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} of {origin}')}>",
            "WARC-Refers-To": origin,
            **kept,
            **more,
            "WARC-Block-Digest": digest(data),
            "Content-Type": media,
            "Content-Length": str(len(data)),
        }
        return name, own, data

    digests = {
        "WARC-Source-Block-Digest": source.get("warc-block-digest") or digest(payload),
        "WARC-Source-Payload-Digest": source.get("warc-payload-digest") or digest(body),
    }
    out = []
    if text is not None:
        plain = (readable_text(text) if html else text).encode("utf-8", "replace")
        out.append(record("conversion", "text/plain; charset=utf-8", plain, digests))
    facts = {
        "status": status,
        "http_headers": fields,
        "warc_headers": headers,
        "source_block_digest": digests["WARC-Source-Block-Digest"],
        "source_payload_digest": digests["WARC-Source-Payload-Digest"],
        "conversion": out[0][1]["WARC-Record-ID"] if out else None,
        **(page_facts(text) if html and text is not None else {}),
    }
    data = json.dumps(facts, ensure_ascii=False).encode("utf-8", "replace")
    return [record("metadata", "application/json", data, {}), *out]


def _derived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for headers, payload in zip(batch["headers"], batch["payload"], strict=True):
            fields = {k: v for k, v in dict(headers if headers is not None else {}).items() if v is not None}
            if {k.lower(): v for k, v in fields.items()}.get("warc-type", "response") == "response":
                rows += [(t, h["WARC-Record-ID"], h["WARC-Refers-To"], h, d) for t, h, d in derive(fields, payload or b"")]
        yield pd.DataFrame(rows, columns=["record_type", "record_id", "refers_to", "headers", "payload"])


def build_derivatives(records: DataFrame) -> DataFrame:
    """Derived records of ``records`` (``headers`` map of WARC header fields, ``payload``
    binary block): ``record_type``, ``record_id``, ``refers_to``, ``headers``, ``payload``."""
    return records.select("headers", "payload").mapInPandas(_derived, SCHEMA)


def to_warc(headers: dict[str, str], payload: bytes) -> bytes:
    """One record in WARC/1.1 file form."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def from_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payloads of the records of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {n.strip(): v.strip() for n, _, v in (x.partition(":") for x in lines)}
        size = int(next(v for n, v in headers.items() if n.lower() == "content-length"))
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4
