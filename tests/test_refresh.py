"""End-to-end tests of the pipeline from CSV files to tables, views, extracts and a database."""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from dealtally import cli
from dealtally.runtime import get_scratch_root
from dealtally.sources.layouts import FORECAST, OPEN_DEALS, TARGETS
from dealtally.sources.warehouse import Warehouse
from tests.support import Stop

FILES = {
    "bookings": """\
Opp Name,Type,Type,Deal Type,Product Flag,Reporting Region,CRM Region,Reporting Manager,\
Net New ACV (USD),Close Date
A,Net New,Event,Direct,Keel,AMER,AMER,Ada,"$1,000",4/1/2025
B,Upsell,Event,Channel,Keel,,EMEA,Bo,-$200,4/2/2025
""",
    "forecast": """\
Region,Level,Manager,Product,Forecast Value
AMER,Manager,Ada,Total,"$9,000"
AMER,Manager,Ada,Keel,"$3,000"
EMEA,Region,,Keel,$-
""",
    "open_deals": """\
Product Flag,Reporting Region,Reporting Manager,Net New ACV (USD),Close Date
Keel,,Cy,$10,6/30/2025
Keel,AMER,Ada,$500,6/30/2025
""",
    "targets": """\
Region,Type,Product,Net New ACV Target
AMER,Direct,Keel,"$2,000"
AMER,Total,Keel,"$2,000"
AMER,Channel,Keel,$0
""",
}
DERBY_CLASS = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
EXPECTED_LOAD_SUMMARY = [
    ("bookings", 2, 1, 800),
    ("forecast", 2, 0, 3000),
    ("open_deals", 2, 0, 510),
    ("targets", 2, 1, 2000),
    ("dq_issues_log", 5, None, None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))


def stop(*args):
    raise Stop


@pytest.mark.parametrize("schema", ["default", "", "a.b", "x; DROP SCHEMA y"])
def test_warehouse_rejects_default_and_invalid_schema_names(spark, schema):
    with pytest.raises(ValueError, match="schema"):
        Warehouse(spark, schema)


def test_list_and_run_commands(spark, awkward, tmp_path, capsys):
    cli.main(["list"])
    assert "bookings_control_totals" in capsys.readouterr().out
    cli.main(
        ["run", "bookings_control_totals", awkward.path, f"--output={tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6
