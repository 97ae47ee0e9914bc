"""WARC 1.1 archives stored as seekable Zstandard bundles with a record index.

An archive is a directory. ``bundles`` holds ``.warc.zst`` files, whose records are grouped into
independent frames. ``index`` is a Parquet table that maps each record id to its bundle, its frame
and its offset within that frame, so fetching a record reads only one frame.

Tasks write bundles under unique names, and Spark commits the index. Reads go through the index, so
orphan files from failed or speculative task attempts are never read. The directory must be on a
file system that PyArrow can access from every executor, such as a shared mount, HDFS or S3.
"""

import re
import uuid
from datetime import datetime, timezone
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    isnotnull,
    isnull,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from starmart.llm.documents import text_bytes
from starmart.llm.seekable import FrameReader, FrameWriter
from starmart.llm.tasks import Rows, chunk_by_size, map_groups, map_rows
from starmart.operators.joins import lookup_join
from starmart.scratch import discarding_intermediates, materialize
from starmart.sources.files import resolve_hadoop_path

REVISIT_FROM_BYTES = 100
FRAME_BYTES = 1 << 18
BUNDLE_FRAMES = 4096

_FRAMES_PER_READ = 16
_INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
_RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to string, "
    "payload_digest string, payload binary"
)
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Archive:
    """A directory of WARC bundles and their record index."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        fs, bundles_path = resolve_hadoop_path(spark, f"{path}/bundles")
        self._spark = spark
        self._index = f"{path}/index"
        uri = fs.makeQualified(bundles_path).toUri().toASCIIString()
        self._bundles = re.sub("^s3a:", "s3:", uri)

    @discarding_intermediates()
    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = REVISIT_FROM_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_frames: int = BUNDLE_FRAMES,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The archive must be new.

        The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
        response and the others as revisits. Null ids sort last, and tied pages are all responses.
        Duplicate rows produce duplicate records with the same record id. The header for a null id
        or URL is omitted, and spaces and control characters in URLs are percent-encoded. A record
        never spans frames, regardless of its size.
        """
        date = (captured_at or datetime.now()).astimezone(timezone.utc)
        write_partition = partial(
            _write_bundles,
            self._bundles,
            f"{date:%Y-%m-%dT%H:%M:%SZ}",
            frame_bytes,
            bundle_frames,
        )
        records = _with_revisits(pages, min_revisit_bytes)
        map_rows(records, write_partition, _INDEX_SCHEMA).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Read the ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length`` per ``record_id``."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those for the given index ``entries``, and verify their digests.

        Returns ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` (the record id
        that a revisit references), ``payload_digest`` and ``payload`` (responses only).
        """
        entries = self.index() if entries is None else entries
        group_key = concat_ws("/", "bundle", floor(col("frame") / _FRAMES_PER_READ))
        locations = entries.select(
            group_key.alias("section"), "bundle", "frame", "offset", "length"
        )
        return map_groups(
            locations, "section", partial(_read_records, self._bundles), _RECORD_SCHEMA
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page's id as ``original_id``."""
    responses = records.filter(isnull("refers_to")).select(
        col("record_id").alias("_response"),
        struct("page_id", *columns).alias("_original"),
    )
    with_join_key = records.withColumn("_response", coalesce("refers_to", "record_id"))
    joined = lookup_join(
        with_join_key, responses.dropDuplicates(["_response"]), "_response", "left"
    )
    resolved = {name: col("_original")[name] for name in columns}
    resolved["original_id"] = when(isnotnull("refers_to"), col("_original.page_id"))
    return joined.withColumns(resolved).drop("_response", "_original")


def _record_id(*key_cols: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference a record written by another task."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload")
    )
    records = payloads.withColumns(
        {"digest": sha2("payload", 256), "size": F.length("payload")}
    ).withColumn("record_id", _record_id("page_id", "url", "digest"))
    canonical = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "record_id")
    )
    duplicate_digests = (
        records.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical.alias("first"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    is_revisit = isnotnull("first") & ~col("page_id").eqNullSafe(col("first.page_id"))
    return lookup_join(
        records, materialize(duplicate_digests), "digest", "left"
    ).select(
        "record_id",
        "page_id",
        "url",
        "digest",
        "size",
        when(is_revisit, col("first.record_id")).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _write_bundles(
    uri: str, date: str, frame_bytes: int, bundle_frames: int, rows: Rows
) -> Rows:
    fs, bundles_path = FileSystem.from_uri(uri)
    records = ((row[:2], _format_record(date, row)) for row in rows)
    frames = chunk_by_size(records, lambda record: len(record[1]), frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(bundles_path)
        with fs.open_output_stream(
            f"{bundles_path}/{bundle}", compression=None
        ) as stream:
            writer = FrameWriter(stream)
            for frame in chain([first_frame], islice(frames, bundle_frames - 1)):
                frame_index, offset = (
                    writer.add(b"".join(record for _, record in frame)),
                    0,
                )
                for ids, record in frame:
                    yield *ids, bundle, frame_index, offset, len(record)
                    offset += len(record)
            writer.finish()


def _format_record(date: str, row: tuple) -> bytes:
    record_id, page_id, url, digest, size, refers_to, payload = row
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http_header.encode() + _BLANK_LINE + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _read_records(uri: str, entries: list[tuple]) -> Rows:
    fs, bundles_path = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{bundles_path}/{entries[0][0]}") as file:
        reader = FrameReader(file)
        for frame_index, frame_entries in groupby(sorted(entries), itemgetter(1)):
            frame = reader.frame(frame_index)
            for *_, offset, length in frame_entries:
                yield _parse_record(frame[offset : offset + length])


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"].strip("<>")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if sha256(payload).hexdigest() != digest:
            raise ValueError(f"The payload of {record_id} does not match its digest.")
    page_id = fields.get("Page-ID")
    refers_to = fields.get("WARC-Refers-To")
    return (
        record_id,
        page_id and int(page_id),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        refers_to and refers_to.strip("<>"),
        digest,
        payload,
    )
