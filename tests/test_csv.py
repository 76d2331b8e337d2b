"""Tests for reading CSV feeds and writing CSV extracts. The malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from dealtally.runtime import session_settings
from dealtally.sources import csv_extracts
from dealtally.sources.csv_feeds import read_feed
from dealtally.sources.layouts import BOOKINGS, TARGETS, FeedError
from tests.support import assert_same_rows, counting_rows, collect_tuples

HEADER = "Region,Type,Product,Net New ACV Target\n"


def write_files(tmp_path, **files):
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_reads_spreadsheet_export(spark, tmp_path):
    content = (
        '\N{BOM}Opp Name,Type,Type,Deal Type,PRODUCT-FLAG,Reporting Region,CRM Region,"Reporting\n'
        'Manager", Net New ACV (USD) ,Close Date,Received At,,Notes,notes,###\r\n'
        '" a, ""b""\nc\\",Upsell,Event,Direct,Keel,AMER,NA,Ada,"$1,200",4/5/25,2025-04-06 01:02:03,'
        "w,x,y,z\r\n\r\n#short,Churn"
    )
    bookings = read_feed(spark, write_files(tmp_path, export=content), BOOKINGS)
    assert bookings.columns[:4] == ["row_index", "opp_name", "opp_type", "type"]
    assert bookings.columns[-4:] == ["unnamed_11", "notes", "notes_13", "unnamed_14"]
    assert_same_rows(
        bookings.select(
            *bookings.columns[:4], "net_new_acv_usd", "received_at", "unnamed_14"
        ),
        [
            (
                0,
                ' a, "b"\nc\\',
                "Upsell",
                "Event",
                "$1,200",
                datetime(2025, 4, 6, 1, 2, 3),
                "z",
            ),
            (1, "#short", "Churn", None, None, None, None),
        ],
    )


@pytest.mark.parametrize("split_bytes", [1 << 20, 700])
def test_arbitrary_text_round_trips_regardless_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng, buffer = random.Random(0), io.StringIO()
    alphabet = '",\r\n \t\\#\0é🙂'
    rows = [
        ["".join(rng.choices(alphabet, k=size)) for size in (1, 2, 3, 9)]
        for _ in range(500)
    ]
    rows[250][1] = "AMER,Direct,Keel,1\r\n\n" * 100
    for row in rows:
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, lineterminator=line_ending, quoting=csv.QUOTE_ALL).writerow(
            row
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        targets = read_feed(
            spark, write_files(tmp_path, sheet=HEADER + buffer.getvalue()), TARGETS
        )
    assert_same_rows(targets, [(row_index, *row) for row_index, row in enumerate(rows)])
    assert len(targets.inputFiles()) > len(buffer.getvalue()) // split_bytes // 2


def test_handles_mixed_line_endings_and_literal_quote_in_unquoted_field(
    spark, tmp_path
):
    content = (
        HEADER
        + 'AMER,5" disk,Keel,1\r\n\r\nEMEA,lone\rreturn,"a\r\nb",2,,\nAPAC,,,3\r\n'
    )
    assert_same_rows(
        read_feed(spark, write_files(tmp_path, sheet=content), TARGETS),
        [
            (0, "AMER", '5" disk', "Keel", "1"),
            (1, "EMEA", "lone\rreturn", "a\r\nb", "2"),
            (2, "APAC", None, None, "3"),
        ],
    )


def test_row_index_is_contiguous_across_files_and_splits(
    spark, tmp_path, no_broadcasts
):
    def make_csv(amounts):
        return HEADER + "".join(
            f"AMER,Direct,Keel,{n}\n" + "\n" * (n % 7 == 0) for n in amounts
        )

    files = {
        "a": make_csv(range(2500)),
        "b": HEADER,
        "c": "",
        "d": make_csv(range(2500, 3000)),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        targets = read_feed(spark, write_files(tmp_path, **files), TARGETS)
    indexed_rows = collect_tuples(targets, "row_index", "net_new_acv_target")
    filtered_rows = collect_tuples(
        targets.where("net_new_acv_target LIKE '29%9'"), "row_index"
    )
    assert sorted(indexed_rows) == [(n, str(n)) for n in range(3000)]
    assert sorted(filtered_rows) == [(299,), *((n,) for n in range(2909, 3000, 10))]


@pytest.mark.parametrize(("product", "passes"), [("Keel", 3), ('"two\nlines"', 4)])
def test_header_detection_and_validation_add_no_extra_scans(
    spark, tmp_path, product, passes
):
    content = HEADER + "AMER,Direct,Keel,1\n" * 999 + f"AMER,Direct,{product},1\n"
    feed_dir = write_files(tmp_path, a=content, b=content)
    small_page_conf = {"parquet.page.row.count.limit": 100}
    with session_settings(spark, small_page_conf), counting_rows(spark) as row_counts:
        targets = read_feed(spark, feed_dir, TARGETS)
    assert targets.count() == 2000
    assert round(row_counts["read"] / 2000) == passes


def test_header_can_follow_empty_files_and_blank_lines_and_span_splits(spark, tmp_path):
    header = 'Region,Type,Product,"Net New ACV Target' + " \n" * 150 + '"\n'
    content = "\r\n" * 80 + header + "AMER,Direct,Keel,1\n" * 2 + ",,,\n"
    feed_dir = write_files(tmp_path, a="", b="\n\r\n", c=content, d=content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 128}):
        targets = read_feed(spark, feed_dir, TARGETS)
    assert targets.columns == [
        "row_index",
        "region",
        "type",
        "product",
        "net_new_acv_target",
    ]
    rows = [("AMER", "Direct", "Keel", "1")] * 2 + [(None,) * 4]
    assert_same_rows(
        targets, [(row_index, *row) for row_index, row in enumerate(rows * 2)]
    )


def test_feed_preserves_existing_row_index_and_declared_types(spark, tmp_path):
    content = f"Row Index,Division ID,{HEADER}40,N/A,AMER,Direct,Keel,1\n7,2,AMER,Direct,Keel,1\n"
    targets = read_feed(spark, write_files(tmp_path, sheet=content), TARGETS)
    assert collect_tuples(targets, "row_index", "division_id") == [(40, None), (7, 2)]
    assert targets.dtypes[:2] == [("row_index", "bigint"), ("division_id", "bigint")]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"a": "Region,Product\nAMER,Keel\n"}, "net_new_acv_target, type"),
        ({"a": ""}, "lacks the required columns"),
        ({"a": "\n\r\n"}, "lacks the required columns"),
        (
            {"a": HEADER, "b": "Type,Region,Product,Net New ACV Target\n"},
            "another header",
        ),
        ({"a": HEADER + "AMER,Direct,Keel,$1,000\n"}, "more fields"),
        (
            {"a": HEADER + "AMER,Direct,Keel,5,,LOST\n"},
            "more fields than its header in record 1",
        ),
        (
            {"a": HEADER + 'AMER,"Direct,Keel,5\nEMEA,Direct,Keel,5\n'},
            "ends inside a quoted field",
        ),
        (
            {"a": f"Division ID,{HEADER}TBD,AMER,Direct,Keel,5\n"},
            "division_id that is not a",
        ),
    ],
)
def test_malformed_feed_is_rejected(spark, tmp_path, files, complaint):
    with pytest.raises(FeedError, match=complaint):
        read_feed(spark, write_files(tmp_path, **files), TARGETS)


def test_extract_uses_minimal_quoting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_extracts, "RECORDS_PER_FILE", 2)
    cases = {
        (None, ""): "NULL,",
        ("#1", " padded; "): "#1, padded; ",
        ("a,b", 'say "hi"'): '"a,b","say ""hi"""',
        ("two\r\nlines", "é\\🙂"): '"two\r\nlines",é\\🙂',
        ("", "a\nb"): ',"a\nb"',
    }
    extract_dir = tmp_path / "extract"
    for df in (
        spark.range(3),
        spark.createDataFrame(list(cases), "x string, y string"),
    ):
        csv_extracts.write_csv_extract(df, str(tmp_path), extract_dir.name)

    actual = csv_extracts.read_extract_lines(spark, str(extract_dir))
    assert_same_rows(actual, [(line,) for line in cases.values()])
    assert all(
        file.read_bytes().startswith(b"x,y\n") for file in extract_dir.glob("*.csv")
    )


def test_extract_does_not_overwrite_non_extract_directory(spark, tmp_path):
    (tmp_path / "targets").mkdir()
    write_files(tmp_path / "targets", sheet=HEADER)
    with pytest.raises(ValueError, match="not an extract"):
        csv_extracts.write_csv_extract(spark.range(3), str(tmp_path), "targets")
    assert (tmp_path / "targets" / "sheet.csv").exists()
