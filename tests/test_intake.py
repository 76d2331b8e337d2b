"""Test file ingestion against Python's CSV reader. The malformed files are synthetic."""

import csv
import io
from collections import Counter, defaultdict
from typing import NamedTuple

from dealtally.functions.fields import MISSING_MARKERS
from dealtally.functions.headers import normalize_columns, resolve_duplicate_headers
from dealtally.intake import files, ingest, queries
from dealtally.sources.layouts import BOOKINGS, FEED_FILES, FEEDS
from dealtally.sources.warehouse import Warehouse
from dealtally.streaming.queries import stream_feed_file_intake
from tests.support import assert_same_rows, cleaned, raw, collect_tuples

REQUIRED_COLUMNS = {feed.name: feed.required for feed in FEEDS}


class ParsedFile(NamedTuple):
    id: int
    feed: str
    content: str
    header: list
    names: list
    missing: str
    records: list

    @property
    def accepted(self):
        return bool(self.header) and not self.missing

    @property
    def malformed(self):
        return [
            i for i, fields in enumerate(self.records) if len(fields) > len(self.header)
        ]


def parse_feed_files(data):
    for file_id, feed, content in collect_tuples(
        data.feed_files, "file_id", "feed", "content"
    ):
        buffer = io.StringIO((content or "").removeprefix("\N{BOM}"), newline="")
        header, *rows = [row for row in csv.reader(buffer, strict=True) if row] or [[]]
        names = normalize_columns(header)
        names = resolve_duplicate_headers(names) if feed == "bookings" else names
        missing = ",".join(sorted(set(REQUIRED_COLUMNS.get(feed, ())) - set(names)))
        padded = (row + [""] * (len(header) - len(row)) for row in rows)
        records = [
            [None if value in MISSING_MARKERS else value for value in row]
            for row in padded
        ]
        yield ParsedFile(file_id, feed, content, header, names, missing, records)


def test_scan(data):
    expected = [
        (file.id, i, fields, len(fields) > len(file.header))
        for file in parse_feed_files(data)
        for i, fields in enumerate(file.records)
    ]
    assert_same_rows(queries.scan_feed_files(data.spark, data.path), expected)


def test_headers(data):
    expected = [
        (file.id, i, *pair)
        for file in parse_feed_files(data)
        for i, pair in enumerate(zip(file.header, file.names))
    ]
    assert_same_rows(queries.normalize_feed_headers(data.spark, data.path), expected)


def test_validation(data):
    expected = [
        (
            file.id,
            file.feed,
            file.missing,
            len(file.records),
            len(file.malformed),
            file.accepted,
        )
        for file in parse_feed_files(data)
    ]
    assert_same_rows(queries.validate_feed_files(data.spark, data.path), expected)


def test_ingest_cleans_valid_records_and_quarantines_invalid_records(spark, data):
    warehouse = Warehouse.temporary(spark)
    ingested = ingest.ingest_booking_files(data.feed_files, warehouse)

    booking_files = [file for file in parse_feed_files(data) if file.feed == "bookings"]
    accepted = [file for file in booking_files if file.accepted]
    columns = ingested.columns[2:-3]
    records = [
        (
            file.id,
            i,
            *(
                fields[file.names.index(c)] if c in file.names else None
                for c in columns
            ),
        )
        for file in accepted
        for i, fields in enumerate(file.records)
        if len(fields) == len(file.header)
    ]
    expected = cleaned(
        spark, BOOKINGS, " ".join(["opp_id", "row_index", *columns]), *records
    )
    assert_same_rows(ingested, expected.select("opp_id", *ingested.columns[1:]))
    assert_same_rows(
        warehouse.table(ingest.REJECTED_FILES_TABLE).drop("file_name"),
        [(file.id, file.missing) for file in booking_files if not file.accepted],
    )
    assert_same_rows(
        warehouse.table(ingest.MALFORMED_RECORDS_TABLE),
        [(file.id, i, file.records[i]) for file in accepted for i in file.malformed],
    )


def test_streaming_ingest_deduplicates_files_by_content(data):
    counts, seen = defaultdict(Counter), set()
    for file in parse_feed_files(data):
        if not file.accepted:
            counts[file.feed].update(files=1, rejected=1)
        elif (file.feed, file.content) in seen:
            counts[file.feed].update(files=1, repeated=1)
        else:
            num_bad = len(file.malformed)
            counts[file.feed].update(
                files=1, loaded=1, good=len(file.records) - num_bad, bad=num_bad
            )
        seen.add((file.feed, file.content))
    metrics = ["files", "rejected", "repeated", "loaded", "good", "bad"]
    expected = [
        (feed, *(count[name] for name in metrics)) for feed, count in counts.items()
    ]
    assert_same_rows(stream_feed_file_intake(data.spark, data.path), expected)


def test_header_normalization_edge_cases(spark):
    header = (
        "Type.1,Type,Type,TYPE, Net New ACV (USD) ,,Équipe / Zone #2,_a__b_,###,Type"
    )
    other_names = [
        "net_new_acv_usd",
        "unnamed_5",
        "équipe_zone_2",
        "a__b",
        "",
        "type_2",
    ]
    normalized = ["type_1", "type", "type_1", "type", *other_names]
    resolved = ["type_1", "opp_type", "type", "type", *other_names]
    assert normalize_columns(header.split(",")) == normalized
    assert resolve_duplicate_headers(normalized) == resolved

    files_df = raw(
        spark, FEED_FILES, "feed content", ("targets", header), ("bookings", header)
    )
    names = collect_tuples(files.normalize_feed_headers(files_df), "column_name")
    assert [name for (name,) in names] == normalized + resolved


def test_long_fields_and_malformed_quotes_do_not_affect_other_files(spark):
    long_field = 'x",\r\n' * 50_000
    contents = [
        'a,b\n"never closed,1\n2,3',
        'a,b\n"' + long_field.replace('"', '""') + '",1',
        'a,b\n""\n \nlone\rreturn,5" disk\n',
    ]
    records = files.scan_feed_files(raw(spark, FEED_FILES, "content", *zip(contents)))
    assert [
        fields
        for file_id, fields in collect_tuples(records, "file_id", "fields")
        if file_id
    ] == [
        [long_field, "1"],
        [None, None],
        [" ", None],
        ["lone\rreturn", '5" disk'],
    ]


def test_reads_feed_files_from_directory(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        "Region,Type,Product,Net New ACV Target\nAMER,Direct,Keel,1"
    )
    (tmp_path / "bad.csv").write_text("Region,Type,Product\n")
    files_df = files.read_delivered_files(spark, str(tmp_path), "targets")
    assert dict(files_df.dtypes) == FEED_FILES.types
    assert_same_rows(
        files.validate_feed_files(files_df).drop("file_id", "feed"),
        [("", 1, 0, True), ("net_new_acv_target", 0, 0, False)],
    )


def test_splitting_large_file_preserves_records(spark, tmp_path):
    records = "".join(f'AMER,"two\r\nlines",Keel,{i}\n' for i in range(250))
    for name, text in {"big one": records, "small": records[:25]}.items():
        (tmp_path / f"{name}.csv").write_bytes(
            f"Region,Type,Product,Target\n{text}".encode()
        )
    unsplit_df = files.read_delivered_files(spark, str(tmp_path), "targets")
    split_df = files.read_delivered_files(
        spark, str(tmp_path), "targets", 1000, part_records=100
    )
    assert dict(split_df.dtypes) == FEED_FILES.types
    names = sorted(dict(collect_tuples(split_df, "file_id", "file_name")).values())
    assert names == ["big one.csv#0", "big one.csv#1", "big one.csv#2", "small.csv"]
    assert_same_rows(
        *(
            collect_tuples(files.scan_feed_files(df), "fields")
            for df in (split_df, unsplit_df)
        )
    )
