"""Derived WARC records: for each archived response, linked metadata and its plain text."""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.llm.main_text import blocks
from gearwise.llm.words import columns_of

#: The blank line after the headers, and the size of a chunk (after the end of the one before).
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\r\n]*\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_FIELDS = ["record_id", "type", "refers_to", "target_uri", "date", "content_type", "block_digest",
           "source_digest", "content_length", "content"]


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a message without a status line is all body."""
    if not message.startswith(b"HTTP/"):
        return "", [], message
    end = _HEAD_END.search(message)
    head, body = (message[:end.start()], message[end.end():]) if end else (message, b"")
    status, *lines = head.decode("latin-1").replace("\r\n", "\n").split("\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return status, headers, body


def unpacked(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without chunks and compression; where it isn't what its headers say, as it is."""
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        at, parts = 0, []
        while size := _CHUNK_SIZE.match(body, at):
            start, at = size.end(), size.end() + int(size[1], 16)
            parts.append(body[start:at])
            if start == at:
                break
        body = b"".join(parts) if parts else body
    kind = named.get("content-encoding", "")
    # zlib finds out itself whether gzip or zlib headers are there; some servers send deflate without any
    for bits in {"gzip": [47], "x-gzip": [47], "deflate": [47, -15]}.get(kind, []):
        try:
            return zlib.decompressobj(bits).decompress(body)
        except zlib.error:
            continue
    return body


def decoded(body: bytes, headers: list[tuple[str, str]]) -> str:
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    charset = _CHARSET.search(kind)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def derive_records(responses: DataFrame, id_col: str = "record_id", uri_col: str = "target_uri",
                   date_col: str = "date", payload_col: str = "payload") -> DataFrame:
    """A metadata and a conversion record for each response record.

    The payload is the whole HTTP message.  Both records refer to the source by its
    id and have its URI and date; source_digest is that of its payload's body.  The
    metadata record lists the status, every source header and the digest, as
    ``application/warc-fields``; the conversion has the text of the page, a line for
    each block.  Record ids follow from the source's, so that a rerun makes
    the same ones.  A null payload is an empty body; a source without an id has
    records that refer to nothing, with ids from its URI and payload.
    """
    rows = responses.select(id_col, uri_col, F.col(date_col).cast("string"), F.col(payload_col).cast("binary"))
    return rows.mapInArrow(_derived, ", ".join(f"{name} {'long' if name == 'content_length' else 'string'}" for name in _FIELDS))


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns in columns_of(batches, 500):
        out = []
        for source, uri, date, payload in zip(*columns):
            status, headers, body = split_response(payload or b"")
            fields = [("http-status", status), *((f"http-header-{name}", value) for name, value in headers),
                      ("source-payload-digest", digest(body))]
            metadata = "".join(f"{name}: {value}\r\n" for name, value in fields)
            text = "\n".join(block.text for block in blocks(decoded(unpacked(body, headers), headers)))
            seed = source or f"{uri} {digest(payload or b'')}"
            for kind, content_type, content in (("metadata", "application/warc-fields", metadata),
                                                ("conversion", "text/plain; charset=utf-8", text)):
                data = content.encode("utf-8", "replace")
                out.append((f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {seed}')}>", kind, source, uri, date,
                            content_type, digest(data), digest(body), len(data), data.decode()))
        kinds = [pa.int64() if name == "content_length" else pa.string() for name in _FIELDS]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * len(_FIELDS), kinds)], _FIELDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files, one for each partition, to any file system that Spark reaches."""
    fields = [("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
              ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")) for name, column in fields]
    head = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))
    # the writer ends each value with the last byte of the record's closing "\r\n\r\n"
    (records.select(F.concat(head, F.col("content"), F.lit("\r\n\r")).alias("value"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))
