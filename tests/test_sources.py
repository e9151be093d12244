"""Tests for CSV and GeoJSON I/O, the versioned store and scratch storage."""

import csv
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stakemap.sources import csv_files, geojson, scratch
from stakemap.sources.folders import Folder
from stakemap.sources.growing import (
    IncrementalTable,
    append_and_commit,
    append,
    read_appended,
)
from stakemap.sources.store import MissingTableError, VersionedStore
from tests.support import assert_same_rows, column, make_table


def _generate_edge_case_texts(count: int, fragments: list[str]) -> list[str]:
    """Generate random strings with a high density of CSV special characters."""
    rng = random.Random(2)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(count)]


CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\\",
    " ",
    "\t",
    "a",
    "#",
    "🌿",
    "'",
    "\ufeff",
    "\0",
]


def test_csv_round_trip_preserves_all_characters(spark, folder):
    texts = [
        *_generate_edge_case_texts(3000, [*CSV_FRAGMENTS, "\r", "\r\n"]),
        "long " * 50_000,
        None,
        None,
    ]
    rows = list(zip(texts, texts[1:]))
    csv_files.write_csv(make_table(spark, "symbol string, a.b string", rows), folder)
    assert_same_rows(csv_files.read_csv(spark, folder), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_written_by_other_tools(spark, tmp_path, line_end):
    texts = _generate_edge_case_texts(1000, [*CSV_FRAGMENTS, "\r\n"])
    rows = list(zip(texts, texts[1:]))
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("Longname", "My column"), *rows]
        )
    holdings = csv_files.read_holdings_csv(spark, str(tmp_path / "in.csv"))
    assert holdings.columns == ["row_id", "longname", "My column"]
    assert_same_rows(holdings, [(n, *row) for n, row in enumerate(rows, 1)])


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_mixed_line_endings(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_bytes(
        b"Symbol,City\r\nA,X\r\nB,Y\nC,Z \r\n\r\nD\r\nE,\r\nF,NA\r\n"
    )
    (tmp_path / "b.csv").write_bytes(b'Symbol,City\nG,"V, W"\r\n\n"H, I"\r\nJ,U')
    expected = [
        ("A", "X"),
        ("B", "Y"),
        ("C", "Z "),
        *[(symbol, None) for symbol in "DEF"],
    ]
    expected += [("G", "V, W"), ("H, I", None), ("J", "U")]
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), multi_line=multi_line), expected
    )


def test_preserves_quoted_newlines_with_mixed_line_endings(spark, tmp_path):
    texts = _generate_edge_case_texts(500, ["\r", "\n", "\r\n", " ", "a", '"', ","])
    rows = list(zip(texts, texts[1:]))
    with open(tmp_path / "in.csv", "w", newline="") as file:
        for index, row in enumerate([("a", "b"), *rows]):
            line = io.StringIO()
            csv.writer(line).writerow(row)
            file.write(line.getvalue()[:-2] + ["\n", "\r\n", "\r\n\r\n"][index % 3])
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path)), rows)


def test_non_numeric_row_id_is_preserved_as_source_row_id(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Symbol,row_id\nA,r-2\nB,7\n")
    holdings = csv_files.read_holdings_csv(spark, str(tmp_path))
    assert holdings.columns == ["row_id", "symbol", "source_row_id"]
    assert_same_rows(holdings, [(1, "A", "r-2"), (2, "B", "7")])


def test_rejects_record_with_too_many_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text('Symbol,City\nA,"X, Y"\nB,X,,Y\n')
    with pytest.raises(csv_files.MalformedCsvError, match="B,X,,Y"):
        csv_files.read_csv(spark, str(tmp_path))


def test_reads_blank_duplicate_and_padded_column_names(spark, tmp_path):
    for name, line_end in (("a.csv", b"\n"), ("b.csv", b"\r\n")):
        (tmp_path / name).write_bytes(b',x,x,"y ",' + line_end + b"1,2,3,4," + line_end)
    df = csv_files.read_csv(spark, str(tmp_path))
    assert df.columns == ["_c0", "x1", "x2", "y ", "_c4"]
    assert_same_rows(df, [("1", "2", "3", "4", None)] * 2)
    (tmp_path / "c.csv").write_text(",x,x,z,\n")
    with pytest.raises(csv_files.MalformedCsvError, match="one header"):
        csv_files.read_csv(spark, str(tmp_path))


def test_infers_types_of_unknown_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Symbol,lots,p.e,listed,note\n1, 2,1.5,TRUE,3\n2,-3,N/A,,x\n"
    )
    holdings = csv_files.read_holdings_csv(spark, str(tmp_path), infer_types=True)
    assert_same_rows(
        holdings, [(1, "1", 2, 1.5, True, "3"), (2, "2", -3, None, None, "x")]
    )


def test_single_column_round_trip_preserves_nulls(spark, folder):
    rows = [("a",), (None,), (" ",)]
    csv_files.write_csv(make_table(spark, "symbol string", rows), folder)
    assert_same_rows(csv_files.read_csv(spark, folder), rows)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Symbol,Weight\nAAA,1\n")
    (tmp_path / "b.csv").write_text("Weight,Symbol\n2,BBB\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_export_supersedes_previous_version(spark, folder):
    for sector in "AB":
        path = csv_files.export_csv(
            make_table(spark, "sector string", [(sector,)]), folder
        )
    assert VersionedStore(spark, folder).latest().path == path
    assert_same_rows(csv_files.read_csv(spark, path), [("B",)])


def test_export_splits_large_partition_into_multiple_files(spark, folder):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "string(id)", r"'a\n' || id AS text"
    )
    path = csv_files.export_csv(df, folder)
    files = [io.StringIO(file.read_text()) for file in Path(path).glob("*.csv")]
    assert sorted(len(list(csv.DictReader(file))) for file in files) == [
        10_000,
        20_000,
        20_000,
    ]
    assert_same_rows(csv_files.read_csv(spark, path), df)


def test_geojson_has_one_valid_feature_per_line(spark, folder):
    schema = "city string, state string, lat double, lon double"
    points = make_table(spark, schema, [("A\n", None, 1, 2)])
    path = Path(geojson.export_points(points, folder))
    lines = [
        line for file in path.glob("*.json") for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [2.0, 1.0]},
            "properties": {"city": "A\n", "state": None},
        }
    ]


def test_readers_see_only_committed_versions(spark, folder):
    store = VersionedStore(spark, folder)
    with pytest.raises(MissingTableError):
        store.read("numbers")
    append(store, {"numbers": spark.range(1)}, tag="first")
    store.draft(tag="second").write({"numbers": spark.range(7)})
    assert column(store.read("numbers"), "id") == [0]
    assert store.has_tag("first") and not store.has_tag("second")

    append(
        store,
        {"numbers": store.read("numbers").selectExpr("id + 5 AS id")},
        tag="second",
    )
    assert column(store.read("numbers"), "id") == [5]
    assert sorted(column(read_appended(store, "numbers"), "id")) == [0, 5]


def test_failed_write_publishes_nothing(spark, folder):
    store = VersionedStore(spark, folder)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.publish(
            {"fine": spark.range(1), "broken": spark.range(1).selectExpr("1 / id AS x")}
        )
    assert store.is_empty()


def test_incremental_table_compacts_only_partitions_with_new_rows(spark, folder):
    store = VersionedStore(spark, folder)
    counts = IncrementalTable(
        store,
        "counts",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        col("id"),
        2,
    )
    for size in (3, 2, 1, 1, 0, 1):
        append_and_commit(
            store.draft(), {counts: spark.range(size).selectExpr("id", "1L AS n")}
        )
    assert_same_rows(counts.read(), [(0, 5), (1, 2), (2, 1)])

    def get_source_versions(partition):
        return {
            Path(file).parents[2].name
            for file in counts.pieces(parts=[partition]).inputFiles()
        }

    expected = [{"v00000004", "v00000006"}, {"v00000002"}, {"v00000001"}]
    assert [get_source_versions(partition) for partition in range(3)] == expected


def test_long_version_history_is_listed_only_if_index_is_corrupt(
    spark, folder, monkeypatch
):
    store = VersionedStore(spark, folder)
    for batch_id in range(70):
        store.draft(f"batch{batch_id}").commit()
    append(store, {"numbers": spark.range(1)})
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "last_to_first")
        append(store, {"numbers": spark.range(2)}, "last")
        assert store.has_tag("batch69") and read_appended(store, "numbers").count() == 3
    assert store.latest("batch0").number == 1
    Path(folder, "_RECENT").write_text('["v000')
    assert store.draft().number == 73


def test_iteration_materializer_keeps_only_latest_state_on_disk(spark):
    materializer = scratch.IterationMaterializer(spark)
    first_df = materializer.advance(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert materializer.advance(first_df.where("id > 0")).count() == 2
    assert not any(file.exists() for file in files)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
