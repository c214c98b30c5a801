import gzip
from collections import Counter
from random import Random

import duckdb
import pytest

from salesloom.llm import queries
from salesloom.llm.definitions import WARC_ROUND_TRIP_SQL
from salesloom.llm.warc import (
    list_archives,
    extract_page_id,
    read_archives,
    resolve_revisits,
    write_archives,
)
from salesloom.llm.warc_records import encode_record
from salesloom.sources.scratch import materialize
from tests.llm.corpus import random_text, make_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_multiset

PAGES = "page_id long, url string, html string"


def make_resource_record(block: bytes, gzip_level=None) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, gzip_level)


@pytest.mark.parametrize("gzip_level", [None, 0, 6])
@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_archives_embedded_in_payload_are_not_parsed_as_records(
    spark, tmp_path, gzip_level, range_bytes
):
    embedded = [
        make_resource_record(b"quoted") * 30,
        make_resource_record(b"quoted", 6) * 30,
        b"WARC/1.0\r\n" * 99,
        b"\x1f\x8b\x08" * 99,
    ]
    # The last embedded record ends at the same offset as its enclosing record, so it is followed by a real record.
    blocks = [
        *embedded,
        make_resource_record(b"joins the chain")[:-4],
        b"",
        b"last",
    ] * 2
    (tmp_path / "a b%.warc").write_bytes(
        b"".join(make_resource_record(block, gzip_level) for block in blocks)
    )
    records = read_archives(list_archives(spark, str(tmp_path)), range_bytes).collect()
    assert [
        record.payload for record in sorted(records, key=lambda record: record.offset)
    ] == blocks


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_reports_corrupt_records_as_damaged(spark, tmp_path, gzip_level):
    # cut.warc and junk.warc are intentionally corrupt.
    valid_record = make_resource_record(b"whole", gzip_level)
    (tmp_path / "cut.warc").write_bytes(valid_record * 2 + valid_record[:-3])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").touch()
    assert collect_multiset(
        read_archives(list_archives(spark, str(tmp_path)), len(valid_record)),
        "offset",
        "record_type",
    ) == Counter(
        [
            (0, "resource"),
            (len(valid_record), "resource"),
            (2 * len(valid_record), "damaged"),
            (0, "damaged"),
        ]
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    duplicate_html = "é" * 500
    long_html = random_text(Random(0), 300_000)
    pages = [
        (0, None, None),
        (1, "http://a.example/ü \r\nWARC-Type: forged", "\r\n\r\n"),
        (2, "x" * 30_000, long_html),
    ]
    pages += [(n, "http://b.example", duplicate_html) for n in (None, -4, 3, 3, 5, 5)]
    write_archives(
        with_conflicting_columns(make_df(pages, PAGES)).coalesce(1),
        str(tmp_path),
        archive_bytes=2000,
    )
    archives = list(tmp_path.glob("*.warc.gz"))
    assert len(archives) > 2
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") for path in archives
    ) == len(pages)

    (tmp_path / "of-a-lost-task.warc.gz").write_bytes(archives[0].read_bytes())
    records_df = resolve_revisits(
        materialize(
            read_archives(list_archives(spark, str(tmp_path)), 100_000), "records"
        )
    )
    actual = collect_multiset(
        records_df.select(
            extract_page_id("record_id"), "payload", extract_page_id("refers_to")
        )
    )
    assert actual == Counter(
        (n, (html or "").encode(), 5 if n in (-4, 3) else None) for n, _, html in pages
    )
    assert ("http://a.example/%C3%BC%20%0D%0AWARC-Type:%20forged",) in collect_multiset(
        records_df, "url"
    )


def read_records_sequentially(path):
    with gzip.open(path) as archive:
        while archive.readline() == b"WARC/1.1\r\n":
            headers = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(archive.readline, b"\r\n")
            )
            block = archive.read(int(headers["Content-Length"]))
            assert archive.read(4) == b"\r\n\r\n"
            payload = block.partition(b"\r\n\r\n")[2]
            yield headers["WARC-Record-ID"], headers["WARC-Type"], headers.get(
                "WARC-Refers-To"
            ), payload


def test_byte_range_reads_match_sequential_read(tmp_path):
    rng = Random(1)
    htmls = [
        random_text(rng, rng.randint(0, 400))
        + make_resource_record(b"quoted").decode() * (n % 3)
        for n in range(60)
    ]
    pages_df = make_df(
        [(n, f"http://a.example/{n}", rng.choice(htmls)) for n in range(200)], PAGES
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), gzip_level=0, archive_bytes=100_000),
        1500,
    )
    expected = Counter(
        record
        for path in tmp_path.glob("*.warc.gz")
        for record in read_records_sequentially(path)
    )
    assert (
        collect_multiset(records_df, "record_id", "record_type", "refers_to", "payload")
        == expected
        and len(expected) == 200
    )


def test_empty_input_writes_no_archives(tmp_path):
    files_df = write_archives(make_df([], PAGES), str(tmp_path))
    assert files_df.isEmpty() and read_archives(files_df).isEmpty()


def test_round_trip_matches_reference_sql(spark, data_root, tmp_path, as_if_large):
    duplicate_pages = [
        (10_000 + n, None, ["x" * 1000, "x" * 999, None][n % 3]) for n in range(900)
    ]
    pages_df = queries.read_table(spark, str(data_root / "sf0.01"), "pages").union(
        make_df(duplicate_pages, PAGES)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    expected = connection.sql(WARC_ROUND_TRIP_SQL).to_arrow_table()
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)).toArrow(), expected)
