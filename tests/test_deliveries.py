"""Tests for CSV ingestion, checked against a character-by-character reference parser."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from stakemap.functions.values import NULL_MARKERS
from stakemap.operators import deliveries
from stakemap.plans.deliveries import ingest_files, transform_files
from stakemap.queries.files import ingest_holding_files, transform_holding_files
from stakemap.queries.streams import stream_holding_files
from stakemap.schemas import (
    CSV_HEADERS,
    HOLDING_COLUMNS,
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
)
from stakemap.sources.growing import read_appended
from stakemap.sources.tables import load
from tests.support import (
    assert_same_rows,
    make_timestamp,
    column,
    collect_rows,
    make_table,
)

REQUIRED_HEADERS = [CSV_HEADERS[name] for name in REQUIRED_COLUMNS]
HEADER = ",".join(REQUIRED_HEADERS)


def make_holding_files(spark, csv_texts):
    return make_table(
        spark,
        "holding_files",
        [(n, "f", make_timestamp(1), text) for n, text in enumerate(csv_texts, 1)],
    )


def _records(text: str) -> list[list[str] | None]:
    """Parse CSV text into a list of fields per record, or ``None`` for one with an unclosed quote."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    state = "fresh"
    record_start = 0
    for offset, character in enumerate([*text, "\n"]):
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == '"' and state in ("fresh", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            fields.append("")
            state = "fresh"
        elif character == "\n":
            if text[record_start : offset + 1].removesuffix("\r\n").strip(" \t\n"):
                records.append(fields)
            fields = [""]
            state = "fresh"
            record_start = offset + 1
        elif text[offset : offset + 2] != "\r\n":
            fields[-1] += character
            state = "plain"
    return [*records, None] if state == "quoted" else records


def _parse_value(column_name: str, text: str) -> str | float | None:
    if column_name not in MEASURE_COLUMNS:
        return None if text in NULL_MARKERS else text
    try:
        return float(text) if text.isascii() and not set(text) & set("_aA") else None
    except ValueError:
        return None


def _compute_expected_results(files: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Return the expected valid records and one audit row per file."""
    valid_records, audits = [], []
    for file in files:
        header, *records = _records(file["csv_text"]) or [None]
        header, malformed_count, short_count = header or [], 0, 0
        for record_no, fields in enumerate(records, 1):
            if fields is None or len(fields) > len(header):
                malformed_count += 1
                continue
            short_count += len(fields) < len(header)
            fields_by_header = dict(
                reversed(list(zip(header, fields + [""] * len(header))))
            )
            row = {
                name: _parse_value(name, fields_by_header.get(CSV_HEADERS[name], ""))
                for name in HOLDING_COLUMNS
            }
            valid_records.append(
                {"file_id": file["file_id"], "record_no": record_no, **row}
            )
        missing_headers = ",".join(
            name for name in REQUIRED_HEADERS if name not in header
        )
        status_conditions = {
            "empty": not records,
            "refused": missing_headers,
            "damaged": malformed_count,
            "ok": True,
        }
        status = next(
            name for name, condition in status_conditions.items() if condition
        )
        audits.append(
            (
                file["file_id"],
                len(records),
                malformed_count,
                short_count,
                missing_headers,
                status,
            )
        )
    return valid_records, audits


@pytest.fixture
def garbled(spark):
    # Generate files from random fragments to cover every kind of malformed input.
    rng = random.Random(5)
    headers = [
        HEADER,
        'City,"Sym"bol,Sector,City',
        "\ufeffSymbol",
        ' \n"Sector",x',
        '"Symbol',
        "",
    ]
    fragments = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "a",
        "NA",
        "🌿",
        "\ufeff",
    ]
    csv_texts = [
        rng.choice(headers)
        + rng.choice(["\n", "\r\n"])
        + "".join(rng.choices(fragments, k=size % 25))
        for size in range(3000)
    ]
    large_csv = 'Symbol,Sector\n"' + 'a""\n,' * 100_000 + '",b\n' + "," * 50_000
    return make_holding_files(spark, [*csv_texts, "", "\ufeff", HEADER, large_csv])


@pytest.fixture
def delivered(spark, sample_dir):
    return load(spark, sample_dir, "holding_files")


@pytest.mark.parametrize("source", ["garbled", "delivered"])
def test_parsed_files_match_reference_parser(request, source):
    files_df = request.getfixturevalue(source)
    valid_records, audits = _compute_expected_results(collect_rows(files_df))
    parsed_df = deliveries.parse_holding_files(files_df)
    assert_same_rows(deliveries.audit_files(parsed_df), audits)
    assert_same_rows(deliveries.get_valid_records(parsed_df), valid_records)


def test_file_queries_match_reference_aggregations(spark, delivered, sample_dir):
    valid_records, audits = _compute_expected_results(collect_rows(delivered))
    assert_same_rows(ingest_holding_files(spark, sample_dir), valid_records)

    accepted_file_ids = {
        file_id for file_id, *_, missing_headers, _ in audits if not missing_headers
    }
    cache_key_counts = Counter(
        load(spark, sample_dir, "location_cache").select(*LOCATION_COLUMNS).collect()
    )
    rows_by_country = defaultdict(list)
    rows_by_sector = defaultdict(list)
    for row in (row for row in valid_records if row["file_id"] in accepted_file_ids):
        rows_by_country[row["file_id"], row["country"]].append(row)
        join_fanout = (
            cache_key_counts[tuple(row[name] for name in LOCATION_COLUMNS)] or 1
        )
        rows_by_sector[row["file_id"], row["sector"]] += [row] * join_fanout

    def get_non_null_values(rows, name):
        return [row[name] for row in rows if row[name] is not None]

    def mean(rows, name, unit=1):
        return (
            fmean(get_non_null_values(rows, name)) / unit
            if get_non_null_values(rows, name)
            else None
        )

    def compute_aggregates(rows, *means):
        return (
            sum(get_non_null_values(rows, "weight"), 0.0),
            *means,
            len(get_non_null_values(rows, "symbol")),
        )

    assert_same_rows(
        stream_holding_files(spark, sample_dir),
        [
            (*group_key, *compute_aggregates(rows))
            for group_key, rows in rows_by_country.items()
        ],
    )
    assert_same_rows(
        transform_holding_files(spark, sample_dir),
        [
            (
                *group_key,
                *compute_aggregates(
                    rows, mean(rows, "revenuegrowth"), mean(rows, "marketcap", 1e9)
                ),
            )
            for group_key, rows in rows_by_sector.items()
        ],
    )


def test_reingestion_appends_only_new_files(spark, folder):
    csv_texts = ["Weight,Symbol\n0.5,A\n1,B,extra\n5%,C", "", 'Symbol\nD\n"E']
    ingest_files(make_holding_files(spark, csv_texts[:2]), folder)
    store = ingest_files(make_holding_files(spark, csv_texts), folder)
    assert_same_rows(
        read_appended(store, "records").select(
            "file_id", "record_no", "symbol", "weight"
        ),
        [(1, 1, "A", 0.5), (1, 3, "C", None), (3, 1, "D", None)],
    )
    assert_same_rows(
        read_appended(store, "quarantine"),
        [(1, 2, "too_many_fields", "1,B,extra"), (3, 2, "unclosed_quote", '"E')],
    )


def test_each_file_is_transformed_as_a_separate_portfolio(spark, folder):
    records = "\nA,Tech,Twice,,X,1,2e9,1,0.5,1,0.25\n,Tech,Else,,X,1,5e9,1,,1,0.5"
    renamed_header = HEADER.replace("Symbol", "Ticker")
    csv_texts = [
        HEADER + records,
        HEADER + "\nB\n" + "," * 20,
        renamed_header + records,
    ]
    cache_df = make_table(spark, "location_cache", [("Twice", None, "X")] * 2)
    version = transform_files(make_holding_files(spark, csv_texts), cache_df, folder)
    assert_same_rows(
        version.read("sector_summary"),
        [(1, "Tech", 1.0, 0.5, 3.0, 2), (2, None, 0.0, None, None, 1)],
    )
    assert_same_rows(
        version.read("country_summary"), [(1, "X", 1.0, 2), (2, None, 0.0, 1)]
    )
    assert_same_rows(version.read("refused"), [(3, "Symbol")])
    assert column(version.read("quarantine"), "record_no") == [2]


def test_infers_first_column_type_compatible_with_valid_records(spark):
    csv_text = (
        'n,n,gap,huge,flag,"a,b",void\n'
        " 1,1.,2,9223372036854775808,TRUE,x,NA\n"
        "-3,2,,1,false,5\n"
        "x,x,x,x,x,x,x,too many\n"
    )
    files = [
        (1, "a", make_timestamp(1), csv_text),
        (2, "b", make_timestamp(1), "alone"),
        (3, "c", make_timestamp(1), '"open'),
    ]
    assert_same_rows(
        deliveries.infer_file_column_types(make_table(spark, "holding_files", files)),
        [
            (1, 1, "n", "bigint", 2, -3.0, 1.0),
            (1, 2, "n", "double", 2, 1.0, 2.0),
            (1, 3, "gap", "double", 1, 2.0, 2.0),
            (1, 4, "huge", "double", 2, 1.0, 2.0**63),
            (1, 5, "flag", "boolean", 2, None, None),
            (1, 6, "a,b", "string", 2, None, None),
            (1, 7, "void", "double", 0, None, None),
            (2, 1, "alone", "string", 0, None, None),
        ],
    )
