"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import gzip
from collections import Counter
from hashlib import sha1

import pytest

from tallyweave.llm.warc import build_page_index, read_warc, write_warc
from tests.llm import brute_force
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_multiset, write_files

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % (
        length or len(block)
    )
    return header + block + b"\r\n\r\n"


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, as_if_large, gzip_level
):
    embedded_records = (record(b"not a page") * 40).decode()
    pages = dict(
        enumerate(
            [
                None,
                "",
                "é" * 500,
                "é" * 500,
                "s" * 999,
                "s" * 999,
                embedded_records,
                generate_text(1, 30_000),
            ]
        )
    )
    pages |= dict.fromkeys(range(10, 40), generate_text(2, 400))
    urls = [
        None,
        "",
        "http://example.com/ä b\r\nWARC-Type: revisit",
        "http://example.com/" + "x" * 20_000,
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in pages.items()]
    output_dir = str(tmp_path / "wärc out")
    write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        output_dir,
        gzip_level=gzip_level,
    )

    records_df = read_warc(spark, output_dir, split_bytes=5_000)
    assert collect_multiset(build_page_index(records_df).drop("url")) == Counter(
        brute_force.archived_pages(pages)
    )
    for row in records_df.collect():
        html = (
            pages[int(row.fields["page-id"])]
            if row.fields["warc-type"] == "response"
            else None
        )
        assert row.payload == (html or "").encode()


def test_writes_duplicate_rows_and_null_ids_in_standard_warc_format(spark, tmp_path):
    html = "x" * 1_000
    pages_df = spark.createDataFrame(
        [(page_id, None, html) for page_id in (1, 1, 2, 2, None)], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path / "out"))
    index_df = build_page_index(read_warc(spark, str(tmp_path / "out")))
    assert collect_multiset(index_df.select("page_id", "refers_to")) == {
        (1, 2): 2,
        (2, None): 2,
        (None, None): 1,
    }
    assert collect_multiset(index_df.select("payload_digest", "url")) == {
        (sha1(html.encode()).hexdigest(), "about:blank"): 5
    }

    (warc_file,) = (tmp_path / "out").glob("*.warc.gz")
    content = gzip.decompress(warc_file.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert content.count(html.encode()) == 3 and content.endswith(b"x\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


@pytest.mark.parametrize("split_bytes", [61, 2**20])
def test_ignores_records_embedded_in_payloads_regardless_of_split_offset(
    spark, tmp_path, split_bytes
):
    embedded_record = record(b"quoted")
    # The third block's embedded record ends at the same offset as its enclosing record, so a real record follows it.
    blocks = [
        b"first",
        embedded_record * 5,
        b"x" * 70 + embedded_record[:-4],
        gzip.compress(embedded_record) * 3,
        record(b"", 10**17),
        b"",
        b"last",
    ]
    files = {
        "plain.warc": b"".join(map(record, blocks)),
        "deep/stored.warc.gz": b"".join(
            gzip.compress(record(block), 0) for block in blocks
        ),
        "empty.warc": b"",
    }
    rows = (
        read_warc(spark, write_files(tmp_path, files), split_bytes)
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.payload for row in rows] == blocks * 2


def test_corrupt_record_raises_unless_salvaging_preceding_records(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"cut.warc": record(b"whole") + record(b"cut short")[:-6] + record(b"after")},
    )
    with pytest.raises(
        ValueError,
        match=f"cut.warc has no WARC record at offset {len(record(b'whole'))}",
    ):
        read_warc(spark, input_dir)
    assert [
        row.payload for row in read_warc(spark, input_dir, salvage=True).collect()
    ] == [b"whole"]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert build_page_index(read_warc(spark, str(tmp_path / "out"))).isEmpty()
