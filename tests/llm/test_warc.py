"""WARC archive tests, using synthetic pages and simulated corruption."""

import io

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from starmart.llm.seekable import FrameReader, FrameWriter
from starmart.llm.warc import Archive, resolve_revisits
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import create_documents_df, sort_rows, random_text

SCHEMA = "page_id bigint, url string, html string"
SHARED = random_text(1, 50)
EXACTLY_100 = "é" * 50
ONLY_99 = "a" * 99
EDGE_CASE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00🙂"
# (page_id, url, html, expected original_id); original_id is set only for revisit records.
PAGES = [
    (5, "http://a.example/5", SHARED, 0),
    (0, "http://a.example/0", SHARED, None),
    (0, "http://a.example/0", SHARED, None),
    (None, None, SHARED, 0),
    (7, "http://a.example/ü", EXACTLY_100, None),
    (8, "", EXACTLY_100, 7),
    (9, None, ONLY_99, None),
    (10, None, ONLY_99, None),
    (11, None, None, None),
    (12, None, "", None),
    (13, None, EDGE_CASE_PAYLOAD, None),
    (14, None, random_text(2, 100_000), None),
    *((page_id, None, random_text(page_id, 40), None) for page_id in range(20, 80)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("an archive")
    pages = create_documents_df(spark, [page[:3] for page in PAGES], SCHEMA)
    Archive(spark, str(path)).write(pages, frame_bytes=2000, bundle_frames=3)
    return path


def test_pages_round_trip_and_revisits_reference_lowest_page_id(spark, folder):
    records = resolve_revisits(Archive(spark, str(folder)).records(), "payload")
    assert collect_sorted_rows(
        records, "page_id", "url", "payload", "original_id", "record_type"
    ) == sort_rows(
        (
            page_id,
            url,
            (html or "").encode(),
            original_id,
            "response" if original_id is None else "revisit",
        )
        for page_id, url, html, original_id in PAGES
    )


def test_bundles_decode_with_standard_zstd_and_revisits_omit_payload(folder):
    bundles = list(folder.glob("bundles/*.warc.zst"))
    reader = zstandard.ZstdDecompressor().stream_reader
    content = b"".join(
        reader(bundle.read_bytes(), read_across_frames=True).read()
        for bundle in bundles
    )
    assert len(bundles) > 3
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    assert content.count(EXACTLY_100.encode()) == 1


def test_record_lookup_reads_only_its_own_frame(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    rows = [
        (page_id, "http://a.example/a b\r\nX: y", random_text(page_id, 60))
        for page_id in range(9)
    ]
    archive.write(
        create_documents_df(spark, rows, SCHEMA).coalesce(1), frame_bytes=2000
    )
    (bundle,) = tmp_path.glob("bundles/*")
    bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    (tmp_path / "bundles" / "left-by-a-lost-executor.warc.zst").write_bytes(
        b"unfinished"
    )

    entry = (
        archive.index().filter("frame = 1 AND offset > 0").orderBy("offset").limit(1)
    )
    (record,) = archive.records(entry).collect()
    assert record.payload == random_text(entry.first().page_id, 60).encode()
    assert record.url == "http://a.example/a%20b%0D%0AX:%20y"
    with pytest.raises(PythonException):
        archive.records().collect()


def test_seek_table_matches_zstd_seekable_format():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    assert [writer.add(b"first"), writer.add(b"second")] == [0, 1]
    seek_table_offset = stream.tell()
    writer.finish()
    seek_table = stream.getvalue()[seek_table_offset:]
    assert seek_table[:8].hex() == "5e2a4d18" + "19000000"
    assert seek_table[-9:].hex() == "02000000" + "00" + "b1ea928f"
    assert FrameReader(pa.BufferReader(stream.getvalue())).frame(1) == b"second"
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(stream.getvalue()[:-1]))


def test_archive_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(create_documents_df(spark, [], SCHEMA))
    assert archive.records().collect() == []
    with pytest.raises(AnalysisException):
        archive.write(create_documents_df(spark, [], SCHEMA))
