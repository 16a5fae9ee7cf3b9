"""Metadata and plain-text records derived from the web pages of response records, as WARC files hold them.

Every response gives two records: ``metadata``, with the page's title, links and source headers as JSON, and ``conversion``,
with its text. Both name the response that they refer to and carry the digest of its payload.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civicreq.llm.batches import pieces

# A tag that never closes reaches to the end of the page, as in browsers. So no pattern reads a part of the page twice.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)", re.S | re.I)
TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title\s*>|\Z)", re.S | re.I)
ANCHOR = re.compile(r"<a\b[^>]*", re.I)
TARGET = re.compile(r"\shref\s*=\s*", re.I)
VALUE = re.compile(r""""[^"]*"|'[^']*'|[^\s>]+""")
#: Tags that end a line of text.
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
    r"pre|section|table|td|th|title|tr|ul)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")

#: Columns of a derived record besides the key.
TEXT_COLUMNS = ["warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "payload_digest", "block_digest", "block"]


def digest(content: bytes) -> str:
    """SHA-1 in base 32, the usual form of digests in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_name(*parts: object) -> str:
    """The same identifier for the same parts, so that a repeated run names its records alike."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(map(str, parts)))}>"


def page_text(page: str) -> str:
    """Visible text of a page: a line for each block of text, single spaces, entities decoded."""
    visible = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", SPACES.sub(" ", page.replace("\n", " ")))))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(visible).replace("\r", " "))).strip()


def page_links(page: str, base: str) -> list[str]:
    """Absolute targets of the page's links in order; one that cannot be resolved is kept as it stands."""
    found = []
    for anchor in ANCHOR.finditer(page):
        name = TARGET.search(page, anchor.start(), anchor.end())
        value = name and VALUE.match(page, name.end())
        if not value:
            continue
        target = html.unescape(value[0].strip("\"'")).strip()
        try:
            found.append(urljoin(base, target))
        except ValueError:
            found.append(target)
    return found


def as_responses(pages: DataFrame, captured: str, key: str, url: str = "url", page: str = "html") -> DataFrame:
    """A table of pages as response records: ``pages`` with ``record_id``, ``target_uri``, ``date``, ``http_headers`` and
    ``payload``. ``captured`` is the date of all, in the form of WARC dates. Null addresses and pages stay null. Records
    are named by ``key``, address, date and page, so equal pages with different keys have different names."""
    named_by = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (key, url, page)]
    name = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("\n", F.lit(captured), *named_by)),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    return pages.withColumns({
        "record_id": name, "target_uri": F.col(url), "date": F.lit(captured),
        "http_headers": F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8")), "payload": F.col(page)})


def derive(responses: DataFrame, key: str) -> DataFrame:
    """Two rows for each response: its metadata and its conversion record.

    ``responses`` has ``key`` (kept), ``record_id``, ``target_uri``, ``date``, ``http_headers`` (a map) and ``payload``; other
    columns are ignored. A null payload counts as empty, a null address as an empty one. Repeated responses give repeated records.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "payload"):
                rows = []
                for row in piece.to_pylist():
                    page, uri = row["payload"] or "", row["target_uri"] or ""
                    source = digest(page.encode())
                    title = TITLE.search(page)
                    about = {
                        "url": uri, "title": page_text(title[1]) if title else None,
                        "headers": dict(row["http_headers"] or []), "links": page_links(HIDDEN.sub(" ", page), uri)}
                    for kind, content_type, block in (
                        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                        ("conversion", "text/plain; charset=utf-8", page_text(page)),
                    ):
                        content = block.encode()
                        rows.append({
                            key: row[key], "warc_type": kind, "record_id": record_name(row["record_id"], kind),
                            "refers_to": row["record_id"], "target_uri": uri, "date": row["date"],
                            "content_type": content_type, "payload_digest": source, "block_digest": digest(content),
                            "content_length": len(content), "block": block})
                columns = [(name, pa.string()) for name in TEXT_COLUMNS] + [("content_length", pa.int64())]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([piece.schema.field(key), *columns]))

    needed = responses.select(key, "record_id", "target_uri", "date", "http_headers", "payload")
    columns = [StructField(name, StringType()) for name in TEXT_COLUMNS] + [StructField("content_length", LongType())]
    return needed.mapInArrow(build, StructType([needed.schema[key], *columns]))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes derived records as gzipped WARC files, one for each partition, into the new folder ``path``."""
    fields = [
        ("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("Content-Type", "content_type"),
        ("WARC-Payload-Digest", "payload_digest"), ("WARC-Block-Digest", "block_digest"), ("Content-Length", "content_length")]
    header = [F.concat(F.lit(f"{name}: "), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit("\r\n")) for name, column in fields]
    record = F.concat(F.lit("WARC/1.0\r\n"), *header, F.lit("\r\n"), F.col("block"))
    # Two line ends close a record, which is just what the text writer puts after each row.
    records.select(record.alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")
