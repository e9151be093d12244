"""Tests that validation and deduplication route each holding to exactly one output table."""

import pytest

from stakemap.plans.curated import dedupe_holdings, validate_holdings
from stakemap.schemas import SUMMARY_COLUMN, MissingColumnsError
from tests.support import assert_same_rows, make_holdings, make_raw_holdings

VALID_HOLDING = {
    "symbol": "A",
    "sector": "Tech",
    "country": "USA",
    "marketcap": " 1e9",
    "weight": "1",
}


def test_valid_rows_are_cleaned_and_invalid_rows_are_quarantined_raw(spark, folder):
    rows = [
        {**VALID_HOLDING, "state": "NA"},
        {**VALID_HOLDING, "weight": "5%"},
        {**VALID_HOLDING, "symbol": "N/A"},
    ]
    version = validate_holdings(make_raw_holdings(spark, rows), folder)
    assert_same_rows(
        version.read("sound").select("row_id", "state", "marketcap"), [(1, None, 1e9)]
    )
    assert_same_rows(
        version.read("quarantine").select(
            "row_id", "symbol", "weight", "problems.problem"
        ),
        [(2, "A", "5%", ["repeated", "unreadable"]), (3, "N/A", "1", ["missing"])],
    )


def test_validation_reports_missing_columns(spark, folder):
    with pytest.raises(MissingColumnsError, match="city"):
        validate_holdings(
            make_raw_holdings(spark, [VALID_HOLDING]).drop("city"), folder
        )


def test_deduplication_keeps_first_row_per_symbol_and_stores_rejected_rows(
    spark, folder
):
    rows = [
        {"symbol": "A", "weight": "0", SUMMARY_COLUMN: "First"},
        {
            "symbol": "A",
            "weight": "-0.0",
            SUMMARY_COLUMN: "Differs only in its summary",
        },
        {"symbol": "B"},
        {"symbol": "B", "sector": "Tech"},
        {"symbol": "C"},
        {},
    ]
    version = dedupe_holdings(make_holdings(spark, rows), folder)
    assert_same_rows(
        version.read("kept").select(
            "row_id", "sector", SUMMARY_COLUMN, "num_rows", "is_conflicting"
        ),
        [
            (1, None, "First", 2, False),
            (3, None, None, 2, True),
            (5, None, None, 1, False),
        ],
    )
    rejected_df = version.read("set_aside").select("row_id", "first_row_id")
    assert_same_rows(rejected_df, [(2, 1), (4, 3), (6, None)])
