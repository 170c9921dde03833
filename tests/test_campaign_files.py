"""Tests for parsing, cleaning and loading campaign files. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.ingest.campaign_rules import (
    CAMPAIGN_COLUMNS,
    clean_campaigns,
    get_rejected_records,
)
from lakemart.ingest.campaigns import (
    CAMPAIGN_TABLE,
    CampaignLoadReport,
    load_campaign_files,
)
from lakemart.sources.csv_files import (
    parse_file_contents,
    list_files,
    scan_folder,
    parse_scanned_lines,
    unpack_files,
)
from lakemart.sources.tables import read_table
from lakemart.storage.marks import parse_file_date_mark
from tests.compare import to_sorted_rows, physical_plan, settings
from tests.folders import CAMPAIGN_HEADER, at, make_dataframe

RUN_AT = at("2027-01-05 00:00")
VALID_CAMPAIGN = dict(
    zip(
        CAMPAIGN_COLUMNS,
        "1 Sale TV Niš 2026-11-01 2026-11-05 100 50".split(),
        strict=True,
    )
)


def content(*overrides: dict[str, str]) -> str:
    return "\n".join(
        [
            CAMPAIGN_HEADER,
            *(",".join((VALID_CAMPAIGN | override).values()) for override in overrides),
        ]
    )


def parse_campaign_records(spark, **files: str):
    files_df = make_dataframe(
        spark, "campaign_files", [(name, RUN_AT, text) for name, text in files.items()]
    )
    return parse_file_contents(files_df, CAMPAIGN_COLUMNS)


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes files to the test's drop folder and returns the folder path."""

    def write_files(files: dict[str, str]) -> str:
        folder = tmp_path / "drop"
        folder.mkdir(exist_ok=True)
        for name, text in files.items():
            (folder / name).write_text(text, encoding="utf-8", newline="")
        return str(folder)

    return write_files


def test_columns_are_resolved_by_header_per_file(spark, drop):
    files = {
        "a.csv": '\ufeffx,y\r\n1,"two, ""2"""\r\n\r\n 3 ,\\\r\n',
        "b.csv": "\n\nextra,y,x\n0,b,a,surplus\n0\n",
        "c.csv": 'y\n""\nonly',
        "d.csv": "x,y",
    }
    expected = [
        ("a.csv", 1, "1", 'two, "2"'),
        ("a.csv", 2, " 3 ", "\\"),
        ("b.csv", 1, "a", "b"),
        ("b.csv", 2, None, None),
        ("c.csv", 1, None, None),
        ("c.csv", 2, None, "only"),
    ]
    files_df = make_dataframe(
        spark, "campaign_files", [(name, RUN_AT, text) for name, text in files.items()]
    )
    assert to_sorted_rows(parse_file_contents(files_df, ["x", "y"])) == expected
    assert (
        to_sorted_rows(parse_scanned_lines(scan_folder(spark, drop(files)), ["x", "y"]))
        == expected
    )


def test_parser_matches_csv_module_on_random_lines(spark):
    choices = random.Random(1).choices
    lines = [
        "".join(choices('""",,a \\', k=length))
        for length in range(1, 12)
        for _ in range(40)
    ]
    files_df = make_dataframe(
        spark, "campaign_files", [("a.csv", RUN_AT, "\n".join(["x,y,z", *lines]))]
    )
    parsed_rows = ([*next(csv.reader([line])), "", ""][:3] for line in lines)
    expected = [
        ("a.csv", record_no, *(field or None for field in row))
        for record_no, row in enumerate(parsed_rows, 1)
    ]
    assert to_sorted_rows(parse_file_contents(files_df, ["x", "y", "z"])) == expected


def test_very_wide_file_does_not_affect_plan_or_other_files(spark, drop):
    def get_projections_and_rows(
        files: dict[str, str],
    ) -> tuple[list[str], list[tuple]]:
        records = parse_scanned_lines(scan_folder(spark, drop(files)), CAMPAIGN_COLUMNS)
        projections = re.findall(r"(?:In|Out)put \[\d+\]", physical_plan(records))
        return projections, to_sorted_rows(records.filter("file_name = 'a.csv'"))

    wide_line = ",".join(f'"key {i}":{i}' for i in range(50_000))
    assert get_projections_and_rows(
        {"a.csv": content({"campaign_name": '"Sale, big"'})}
    ) == get_projections_and_rows({"junk.json": f"{wide_line}\n{wide_line}"})
    assert to_sorted_rows(
        parse_campaign_records(spark, junk=f"{wide_line}\n{wide_line}")
    ) == [("junk", 1, *[None] * 8)]


def test_header_and_record_numbers_are_preserved_across_input_splits(spark, drop):
    choice = random.Random(0).choice
    rows = [
        (str(number), choice(["a", 'b,"c"', "é" * 700])) for number in range(1, 401)
    ]
    buffer = io.StringIO("\n" * 3000)
    buffer.seek(0, io.SEEK_END)
    csv.writer(buffer).writerows([("number", "text"), *rows])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        scanned = scan_folder(spark, drop({"big.csv": buffer.getvalue()}))
        assert scanned.select("split_start").distinct().count() > 50
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        records = parse_scanned_lines(scanned, ["number", "text"])
    assert to_sorted_rows(records) == [
        ("big.csv", int(number), number, value) for number, value in rows
    ]


def test_filtered_out_files_are_never_opened(spark, drop):
    folder = drop({"new.csv": "x\n1", "old.csv.gz": "this is no gzip stream"})
    assert to_sorted_rows(
        parse_scanned_lines(
            scan_folder(spark, folder, F.col("file_name") == "new.csv"), ["x"]
        )
    ) == [("new.csv", 1, "1")]


def test_unpack_preserves_special_characters_in_file_names(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "campaign_files")
    assert to_sorted_rows(
        list_files(spark, unpack_files(files_df)).select("file_name")
    ) == to_sorted_rows(files_df.select("file_name"))


def test_unpack_preserves_names_exceeding_file_system_limit(spark):
    names = ["ж" * 120 + "_20261204.csv", "_" * 450, "100%/%.csv", ""]
    folder = unpack_files(
        make_dataframe(
            spark, "campaign_files", [(name, RUN_AT, "x\n1") for name in names]
        )
    )
    assert to_sorted_rows(parse_scanned_lines(scan_folder(spark, folder), ["x"])) == [
        (name, 1, "1") for name in sorted(names)
    ]


def test_same_file_name_in_different_subfolders_does_not_collide(spark, tmp_path):
    for subfolder, text in (("north", "x,y\n1,2"), ("south desk", "y,x\n3,4")):
        (tmp_path / subfolder).mkdir()
        (tmp_path / subfolder / "a.csv").write_text(text)
    records = parse_scanned_lines(scan_folder(spark, f"{tmp_path}/"), ["x"])
    assert to_sorted_rows(records) == [
        ("north/a.csv", 1, "1"),
        ("south desk/a.csv", 1, "4"),
    ]


def test_validation_reports_rejection_reasons_and_accepts_boundary_values(spark):
    cases = [
        (
            {
                "spend": "0",
                "end_date": "2026-11-01",
                "budget": "-1.005",
                "city": "Belgrad",
            },
            None,
        ),
        ({"campaign_id": "1.0"}, "duplicate"),
        ({"campaign_id": "1.5"}, "bad_id"),
        ({"campaign_id": "2", "spend": ""}, "no_spend"),
        ({"campaign_id": "2"}, "duplicate"),
        (
            {"campaign_id": "3", "spend": "-0.01", "start_date": "soon"},
            "negative_spend",
        ),
        ({"campaign_id": "4", "start_date": "2026-02-30"}, "bad_dates"),
        ({"campaign_id": "5", "end_date": "2026-10-31"}, "bad_dates"),
        ({"campaign_id": "6", "channel": ""}, "missing_value"),
    ]
    records = parse_campaign_records(
        spark, a=content(*(override for override, _ in cases))
    )
    expected_reasons = [
        (record_no, reason) for record_no, (_, reason) in enumerate(cases, 1) if reason
    ]
    assert (
        to_sorted_rows(get_rejected_records(records).select("record_no", "reason"))
        == expected_reasons
    )
    day = date(2026, 11, 1)
    assert to_sorted_rows(clean_campaigns(records).select(*CAMPAIGN_COLUMNS)) == [
        (1, "Sale", "TV", "Belgrade", day, day, Decimal("-1.01"), Decimal("0.00"))
    ]


def test_deduplication_keeps_record_from_first_file_name_in_byte_order(spark):
    records = parse_campaign_records(
        spark,
        a=content({"campaign_name": "lower"}),
        Z=content({"campaign_name": "upper"}),
    )
    assert to_sorted_rows(clean_campaigns(records).select("campaign_name")) == [
        ("upper",)
    ]


class TestLoad:
    @pytest.fixture(autouse=True)
    def stored_mark(self, warehouse):
        warehouse.marks.advance(
            CAMPAIGN_TABLE, parse_file_date_mark, "20261101", RUN_AT
        )

    @staticmethod
    def state(warehouse) -> tuple:
        campaigns = (
            warehouse.raw("marketing_campaigns")
            .read()
            .select("campaign_id", "campaign_name")
        )
        return warehouse.marks.entry(CAMPAIGN_TABLE).text, to_sorted_rows(campaigns)

    def test_upserts_files_dated_on_or_after_watermark(self, warehouse, drop):
        files = {
            "a_20261031.csv": content({"campaign_id": "9", "budget": "broken"}),
            "b_20261101.csv": content({"campaign_id": "1"}),
            "a_20261102.csv": content({"campaign_id": "2"}),
            "a_final.csv": content({"campaign_id": "8"}),
        }
        report = load_campaign_files(warehouse, drop(files), RUN_AT)
        assert report == CampaignLoadReport(
            files_read=2, files_misnamed=1, campaigns_merged=2, advanced=True
        )
        load_campaign_files(
            warehouse,
            drop({"a_20261103.csv": content({"campaign_name": "Revised"})}),
            RUN_AT,
        )
        assert self.state(warehouse) == ("20261103", [(1, "Revised"), (2, "Sale")])

    def test_invalid_budget_rejects_entire_batch(self, warehouse, drop):
        files = {
            "a_20261102.csv": content({}),
            "b_20261102.csv": content({"campaign_id": "2", "budget": "1e3"}),
        }
        assert load_campaign_files(warehouse, drop(files), RUN_AT).bad_budgets == 1
        assert self.state(warehouse) == ("20261101", [])

    @pytest.mark.parametrize(
        "files",
        [
            {},
            {"a_20261031.csv": content({})},
            {"a_20261105.csv": content({"spend": "-1"})},
        ],
    )
    def test_writes_nothing_without_new_valid_records(self, warehouse, drop, files):
        assert not load_campaign_files(warehouse, drop(files), RUN_AT).advanced
        assert self.state(warehouse) == ("20261101", [])
        assert warehouse.raw("marketing_campaigns").current().number == 0
