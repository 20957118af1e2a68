"""Derive metadata and plain-text records from WARC response records.

Every response yields a ``metadata`` record that points back to it (media type, character
set and, for HTML, title, language and outgoing links, as ``application/warc-fields``), and
every text also a ``conversion`` record (the readable text). Both name the response in
``WARC-Refers-To`` and carry over its URI, date, payload digest and HTTP headers, so each
derived record can be traced and checked without the archive it came from.

Archives hold broken pages. Every pattern here that looks for the end of a tag also accepts
the end of the page, so a page is read once however many of its tags are never closed.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = ("refers_to string, record_id string, record_type string, target_uri string, warc_date string, "
          "content_type string, refers_to_digest string, block_digest string, source_headers string, "
          "block binary, record binary")
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)([^<]*)", re.I)
_ROOT = re.compile(r"<html\b[^>]*", re.I)
_LANGUAGE = re.compile(r"\slang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR = re.compile(r"<a\s[^>]*", re.I)
_TARGET = re.compile(r"\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|"
                    r"hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*(?:>|\Z)")
#: Numeric references beyond any character, which may have more digits than Python converts.
_NO_CHARACTER = re.compile(r"&#[0-9]{8,};?")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_HEADER = re.compile(r"^(content-type|content-encoding|transfer-encoding)[ \t]*:[ \t]*([^\r\n]*)", re.I | re.M)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
#: Bytes that are unpacked at once.
_PIECE = 16384
_HTML = ("text/html", "application/xhtml+xml")
#: Media types outside text/ that are text all the same.
_TEXT = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:json|xml)\Z|application/(?:javascript|x-ndjson)\Z")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _unescape(text: str) -> str:
    return html.unescape(_NO_CHARACTER.sub("\ufffd", text))


def _lines(text: str) -> str:
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def plain_text(page: str) -> str:
    """The readable text of an HTML page, a line per block element."""
    return _lines(_unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))))


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; as it is, if it doesn't start with the size of a chunk."""
    out, at = [], 0
    while size := _CHUNK.match(body, at):
        start, length = size.end(), int(size[1], 16)
        out.append(body[start:start + length])
        at = start + length
        at += 2 if body[at:at + 2] == b"\r\n" else 1 if body[at:at + 1] == b"\n" else 0
        if not length:
            break
    return b"".join(out) if at else body


def _inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, up to its first fault; as it is, if it was unpacked before."""
    out, start = [], 0
    while start < len(body):  # a gzip body may have several members
        headed = body[start:start + 2] == b"\x1f\x8b" or int.from_bytes(body[start:start + 2]) % 31 == 0
        unpack, at = zlib.decompressobj(47 if headed else -15), start
        try:
            while at < len(body) and not unpack.eof:
                out.append(unpack.decompress(body[at:at + _PIECE]))
                at += _PIECE
        except zlib.error:
            break
        start = min(at, len(body)) - len(unpack.unused_data)
    return b"".join(out) or body


def content(headers: dict[str, str], payload: bytes) -> bytes | None:
    """The body that a response stands for, without the codings of its transfer; None for codings not known here."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _joined_chunks(payload)
    for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
        coding = coding.strip().removeprefix("x-")
        if coding in ("gzip", "deflate"):
            payload = _inflated(payload)
        elif coding not in ("", "identity", "utf-8", "none"):
            return None
    return payload


def _fields(page: str, uri: str) -> list[tuple[str, str]]:
    """Title, language and links of an HTML page."""
    seen = _HIDDEN.sub(" ", page)
    title, root = _TITLE.search(seen), _ROOT.search(seen)
    language = _LANGUAGE.search(root[0]) if root else None
    out = [("title", " ".join(_unescape(title[1]).split()))] if title else []
    out += [("language", language[1])] if language else []
    targets = (_TARGET.search(tag[0]) for tag in _ANCHOR.finditer(seen))
    for link in dict.fromkeys(_unescape(t[1] or t[2] or t[3] or "").strip() for t in targets if t):
        try:
            out.append(("outlink", " ".join(f"{urljoin(uri, link)} L/a/@href".split())))
        except ValueError:  # not a URL
            continue
    return out


def _blocks(uri: str, headers: str, payload: bytes) -> Iterator[tuple[str, str, str]]:
    """(record type, content type, text) of the records that a response gives."""
    known = {name.lower(): value for name, value in _HEADER.findall(headers)}
    media = known.get("content-type", "").split(";")[0].strip().lower()
    body = content(known, payload)
    fields = [("content-type", media)] if media else []
    text = None
    if body is not None and (_TEXT.match(media) or media in _HTML or not media and b"\0" not in body[:1024]):
        found = _CHARSET.search(known.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
        charset = found[1].lower() if found else "utf-8"
        try:
            page = body.decode(charset, "replace")
        except (LookupError, ValueError):  # no such character set, or not one of text
            charset, page = "utf-8", body.decode("utf-8", "replace")
        is_page = not media or media in _HTML
        fields = (_fields(page, uri) if is_page else []) + fields + [("charset", charset)]
        text = plain_text(page) if is_page else _lines(page)
    yield "metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)
    if text is not None:
        yield "conversion", "text/plain; charset=utf-8", text


def _derive(refers_to: str, uri: str, date: str, headers: str, payload: bytes, payload_digest: str) -> Iterator[tuple]:
    for kind, content_type, block in _blocks(uri, headers, payload):
        data = block.encode("utf-8", "replace")
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
        own = digest(data)
        lines = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", refers_to),
                 ("WARC-Refers-To-Payload-Digest", payload_digest), ("WARC-Target-URI", uri), ("WARC-Date", date),
                 ("WARC-Block-Digest", own), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
        head = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in lines if v)
        head += "".join(f"WARC-Source-Header: {' '.join(h.split())}\r\n" for h in headers.splitlines() if h.strip())
        yield (refers_to, name, kind, uri, date, content_type, payload_digest, own, headers, data,
               head.encode("utf-8", "replace") + b"\r\n" + data + b"\r\n\r\n")


def derive_records(responses: DataFrame) -> DataFrame:
    """One or two records per response; columns as in ``SCHEMA``, ``record`` holding the whole record as written to a file.

    ``responses`` has record_id, target_uri, warc_date, http_headers (strings), payload
    (binary) and payload_digest (computed when NULL). Responses without a record id or
    payload can't be referred to and give nothing; other NULLs count as empty. Chunked, gzip
    and deflate bodies are unpacked, damaged ones as far as they go. Images and other content
    that isn't text, and bodies in other codings, give a metadata record only; a response
    without a media type is read as HTML unless it starts like a binary file. Repeated
    responses give equal records with equal ids. Other columns are ignored; an empty
    table gives no records.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                made = [r for name, uri, date, headers, payload, known in zip(*(c.to_pylist() for c in part.columns))
                        for r in _derive(name, uri or "", date or "", headers or "", payload, known or digest(payload))]
                if made:
                    types = [pa.binary() if n in ("block", "record") else pa.string() for n in names]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)

    return (responses.where("record_id is not null and payload is not null")
            .select("record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest")
            .mapInArrow(run, SCHEMA))
