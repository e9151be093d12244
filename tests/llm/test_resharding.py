"""Test that transfer plans meet their lower bounds and that resharding preserves rows."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stakemap.llm.min_cost_flow import FlowNetwork
from stakemap.llm.resharding import even_capacities, plan_transfers, reshard
from stakemap.llm.shards import Shards
from tests.support import collect_rows, settings

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def make_shards(spark, folder, rows_by_file, extra_columns=()):
    folder.mkdir()
    for file_index, rows in enumerate(rows_by_file):
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
        )
        for name in extra_columns:
            table = table.append_column(name, pa.repeat(name, len(table)))
        pq.write_table(
            table, folder / f"part [{file_index}].parquet", row_group_size=25
        )
    return Shards.of_files(spark, str(folder))


def read_shard_rows(shards):
    """Return each shard's rows ordered by slot, asserting that slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in sorted(collect_rows(shards.read()), key=lambda row: row["slot"]):
        assert row["slot"] == len(rows_by_shard[row["shard"]])
        rows_by_shard[row["shard"]].append((row["doc_id"], row["text"]))
    return rows_by_shard


def test_min_cost_flow_reroutes_cheapest_path_to_minimize_total_cost():
    network = FlowNetwork()
    for node in "ab":
        network.connect("source", node, 1)
        network.connect(node.upper(), "sink", 1)
    costs = {"aA": 1, "aB": 2, "bA": 2, "bB": 9}
    arcs = {pair: network.connect(*pair, 1, cost) for pair, cost in costs.items()}
    network.send("source", "sink")
    assert [pair for pair, arc in arcs.items() if arc.flow] == ["aB", "bA"]


@pytest.mark.parametrize("seed", range(20))
def test_plan_minimizes_moved_and_cross_zone_bytes(seed):
    rng = random.Random(seed)
    sizes = {shard: rng.randrange(100) for shard in rng.sample(range(12), 7)}
    capacities = {shard: rng.randrange(100) for shard in rng.sample(range(12), 8)}
    capacities[12] = max(0, sum(sizes.values()) - sum(capacities.values()))
    zones = {shard: rng.choice("xyz") for shard in range(13)}
    sent = Counter()
    received = Counter()
    surplus = Counter()
    plan = plan_transfers(sizes, capacities, zones)
    for source, target, size in plan:
        sent[source] += size
        received[target] += size
    for shard, zone in zones.items():
        surplus[zone] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert sent == Counter(sizes) and received <= Counter(capacities)
    moved_bytes = sum(size for source, target, size in plan if source != target)
    assert moved_bytes == (Counter(sizes) - Counter(capacities)).total()
    cross_zone_bytes = sum(
        size for source, target, size in plan if zones[source] != zones[target]
    )
    assert cross_zone_bytes == (+surplus).total()


def test_plan_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="10 bytes"):
        plan_transfers({0: 10}, {0: 4, 1: 5})


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    rows = [(doc_id, "123456789") for doc_id in range(100)]
    old = make_shards(spark, tmp_path / "old", [rows[:70], rows[70:90], rows[90:]])
    new = reshard(old, {0: 400, 1: 300, 5: 300}, str(tmp_path / "new"))
    assert [file for file in old.files if file in new.files] == [old.files[1]]
    assert new.sizes() == {0: 400, 1: 300, 5: 300}
    expected = {0: rows[:40], 1: rows[70:90] + rows[40:50], 5: rows[50:70] + rows[90:]}
    assert read_shard_rows(Shards.load(spark, str(tmp_path / "new"))) == expected
    assert reshard(new, new.sizes(), str(tmp_path / "same")).files == new.files


@pytest.mark.parametrize("cuts_per_file", [2**16, 100])
def test_reshard_balances_shards_and_keeps_edge_case_rows_in_order(
    spark, tmp_path, cuts_per_file
):
    rng = random.Random(0)
    rows = [(n, rng.randbytes(rng.randrange(40)).hex() + "é") for n in range(200)]
    rows += [(None, None), (1, ""), *[(2, "copy" * 10)] * 98]
    extra_columns = [
        "shard",
        "slot",
        "block",
        "split",
        "file",
        "row",
        "_metadata",
        "a.b",
    ]
    old = make_shards(spark, tmp_path / "old", [rows], extra_columns)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        new = reshard(
            old, even_capacities(old, 4), str(tmp_path / "new"), None, cuts_per_file
        )
    rows_by_shard = read_shard_rows(new)
    assert [row for shard in range(4) for row in rows_by_shard[shard]] == rows
    target_size = sum(old.sizes().values()) / 4
    rows_per_cut = -(-len(rows) // cuts_per_file)
    assert all(
        abs(size - target_size) <= 81 * rows_per_cut for size in new.sizes().values()
    )
    assert all(new.read().first()[name] == name for name in extra_columns[2:])


def test_text_exceeding_shard_capacity_is_not_split(spark, tmp_path):
    rows = [(1, "a"), (2, "b" * 2_000_000), (3, "c")]
    old = make_shards(spark, tmp_path / "old", [rows])
    rows_by_shard = read_shard_rows(
        reshard(old, even_capacities(old, 3), str(tmp_path / "new"))
    )
    assert rows_by_shard == {shard: [row] for shard, row in enumerate(rows)}


def test_reshard_handles_empty_table(spark, tmp_path):
    old = make_shards(spark, tmp_path / "old", [[]])
    reshard(old, even_capacities(old, 8), str(tmp_path / "new"))
    df = Shards.load(spark, str(tmp_path / "new")).read()
    assert df.columns == ["doc_id", "text", "shard", "slot"] and df.count() == 0
