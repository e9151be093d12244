"""Reshard a corpus with minimal data movement.

A minimum-cost flow from the old shard sizes to the new capacities determines the transfers. Each
transfer takes a block of consecutive rows from the end of its source shard, and only files that
lose rows are rewritten. The task that reads a row writes it directly to its new file.

Every row is preserved exactly once: nulls, duplicate rows and extra columns pass through.
Duplicate texts are not co-located, since a group of duplicates may exceed a shard's capacity.
"""

import re
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stakemap.llm.min_cost_flow import FlowNetwork
from stakemap.llm.shards import (
    ShardFile,
    Shards,
    collect_file_sizes,
    create_file_lookup,
    row_size,
)

CUTS_PER_FILE = 2**16


class ShardTransfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. They stay in place if the ids are equal."""

    source: int
    target: int
    bytes: int


class _FileBlock(NamedTuple):
    """A file's byte range from ``start`` to ``stop``, and its target shard."""

    file: ShardFile
    start: int
    stop: int
    target: int


def even_capacities(shards: Shards, num_shards: int) -> dict[int, int]:
    """Return capacities that divide all bytes evenly across shards 0 to ``num_shards - 1``."""
    base_capacity, remainder = divmod(sum(shards.sizes().values()), num_shards)
    return {shard: base_capacity + (shard < remainder) for shard in range(num_shards)}


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[ShardTransfer]:
    """Assign all bytes to target shards, minimising cross-shard and cross-zone data movement.

    ``zones`` optionally maps each shard to a rack or region. Flow is routed through one hub per
    zone and one between zones, so the network is linear in the number of shards, not quadratic.
    """
    total_bytes = sum(sizes.values())
    get_zone = (zones or {}).get
    if min(capacities.values(), default=0) < 0 or total_bytes > sum(
        capacities.values()
    ):
        raise ValueError(
            f"The capacities must not be negative, and must hold {total_bytes} bytes"
        )
    network = FlowNetwork()
    local_arcs = {}
    outbound_arcs = {}
    inbound_arcs = {}
    for shard, size in sorted(sizes.items()):
        network.connect("source", ("old", shard), size)
        local_arcs[shard] = network.connect(("old", shard), ("new", shard), size)
        outbound_arcs[shard] = network.connect(
            ("old", shard), ("zone", get_zone(shard)), size, cost=1
        )
    for shard, capacity in sorted(capacities.items()):
        inbound_arcs[shard] = network.connect(
            ("zone", get_zone(shard)), ("new", shard), capacity
        )
        network.connect(("new", shard), "sink", capacity)
    for zone in dict.fromkeys(map(get_zone, [*outbound_arcs, *inbound_arcs])):
        network.connect(("zone", zone), "backbone", total_bytes, cost=1)
        network.connect("backbone", ("zone", zone), total_bytes)
    network.send("source", "sink")

    senders = defaultdict(deque)
    receivers = defaultdict(deque)
    for arcs, queues in ((outbound_arcs, senders), (inbound_arcs, receivers)):
        for shard, arc in arcs.items():
            queues[get_zone(shard)].append((shard, arc.flow))
    transfers = [
        (shard, shard, arc.flow) for shard, arc in local_arcs.items() if arc.flow
    ]
    for zone, queue in senders.items():
        transfers.extend(_match_supply_to_demand(queue, receivers[zone]))
    transfers.extend(
        _match_supply_to_demand(
            _concat_queues(senders.values()), _concat_queues(receivers.values())
        )
    )
    return [ShardTransfer(*transfer) for transfer in transfers]


def reshard(
    shards: Shards,
    capacities: Mapping[int, int],
    folder: str,
    zones: Mapping[int, Hashable] | None = None,
    cuts_per_file: int = CUTS_PER_FILE,
) -> Shards:
    """Redistribute rows to fit ``capacities``, a mapping from shard id to bytes.

    Output goes to ``folder``, which must be new. The manifest is written last and references any
    existing files that lost no rows. Those files and all other inputs are never modified, so a
    failed run leaves the source intact.

    Files are split at the nearest of up to ``cuts_per_file`` evenly spaced row boundaries. Each
    split can therefore put a shard off its planned size by half the rows between two boundaries.
    """
    blocks = _plan_output_blocks(
        shards, plan_transfers(shards.sizes(), capacities, zones)
    )
    replaced_files = {block.file for block in blocks}
    files = [file for file in shards.files if file not in replaced_files]
    if blocks:
        _partition_rows_by_block(shards, blocks, cuts_per_file).write.parquet(
            f"{folder}/rows", partitionBy=_get_partition_column_names(shards)
        )
        output_sizes = collect_file_sizes(shards.scan_folder(f"{folder}/rows"))
        for (block_id, _), file in sorted(
            (_parse_block_and_split(file), file) for file in output_sizes
        ):
            files.append(ShardFile(blocks[block_id].target, file, *output_sizes[file]))
    new_shards = Shards(
        shards.spark, shards.schema, sorted(files, key=lambda file: file.shard)
    )
    new_shards.save(folder)
    return new_shards


def _concat_queues(queues: Iterable[deque]) -> deque:
    return deque(entry for queue in queues for entry in queue)


def _match_supply_to_demand(supplies: deque, demands: deque) -> Iterator[tuple]:
    """Match two queues of (owner, amount) in FIFO order until either is empty."""
    while supplies and demands:
        (source, supply), (target, demand) = supplies.popleft(), demands.popleft()
        if supply > demand:
            supplies.appendleft((source, supply - demand))
        if demand > supply:
            demands.appendleft((target, demand - supply))
        if amount := min(supply, demand):
            yield source, target, amount


def _plan_output_blocks(
    shards: Shards, transfers: list[ShardTransfer]
) -> list[_FileBlock]:
    """Return the blocks of all files that need rewriting.

    Blocks that stay in their shard are ordered first to preserve their slots.
    """
    files_by_shard = defaultdict(deque)
    targets_by_shard = defaultdict(deque)
    for file in shards.files:
        files_by_shard[file.shard].append((file, file.bytes))
    for transfer in transfers:
        targets_by_shard[transfer.source].append((transfer.target, transfer.bytes))
    blocks = []
    for shard, queue in files_by_shard.items():
        for file, matches in groupby(
            _match_supply_to_demand(queue, targets_by_shard[shard]),
            key=lambda match: match[0],
        ):
            start = 0
            for _, target, size in matches:
                if (target, size) != (shard, file.bytes):
                    blocks.append(_FileBlock(file, start, start + size, target))
                start += size
    return sorted(blocks, key=lambda block: block.target != block.file.shard)


def _compute_row_ranges(
    shards: Shards, blocks: list[_FileBlock], cuts_per_file: int
) -> list[tuple]:
    """Return (file, block id, first row, last row) per block, scanning only files being split."""
    row_ranges, partial_blocks, strides = [], [], {}
    for block_id, (file, start, stop, _) in enumerate(blocks):
        if stop - start == file.bytes:
            row_ranges.append((file.file, block_id, 0, file.rows - 1))
        else:
            partial_blocks.append((file.file, block_id, start, stop))
            strides[file.file] = -(-file.rows // cuts_per_file)
    if not partial_blocks:
        return row_ranges
    cumulative_window = Window.partitionBy("file").orderBy("first_row")
    partial_ranges = (
        shards.scan(strides)
        .join(
            create_file_lookup(
                shards.spark, list(strides.items()), "file string, stride bigint"
            ),
            "file",
        )
        .groupBy("file", expr("row_no DIV stride"))
        .agg(
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            F.sum(row_size("row.text")).alias("size"),
        )
        .withColumn("middle", F.sum("size").over(cumulative_window) - col("size") / 2)
        .join(
            create_file_lookup(
                shards.spark,
                partial_blocks,
                "file string, block int, start long, stop long",
            ),
            "file",
        )
        .where("start <= middle AND middle < stop")
        .groupBy("file", "block")
        .agg(F.min("first_row"), F.max("last_row"))
    )
    return row_ranges + partial_ranges.collect()


def _partition_rows_by_block(
    shards: Shards, blocks: list[_FileBlock], cuts_per_file: int
) -> DataFrame:
    """Arrange output rows so each task writes one file per block, preserving source row order."""
    row_ranges = _compute_row_ranges(shards, blocks, cuts_per_file)
    block_col, split_col = _get_partition_column_names(shards)
    return (
        shards.scan(dict.fromkeys(block.file.file for block in blocks))
        .join(
            create_file_lookup(
                shards.spark,
                row_ranges,
                "file string, block int, first long, last long",
            ),
            "file",
        )
        .where("row_no BETWEEN first AND last")
        .sortWithinPartitions("block", "split", "row_no")
        .select(col("block").alias(block_col), col("split").alias(split_col), "row.*")
    )


def _get_partition_column_names(shards: Shards) -> list[str]:
    """Return block and split partition column names that do not collide with data columns."""
    existing_cols, partition_cols = {name.lower() for name in shards.schema.names}, [
        "block",
        "split",
    ]
    while existing_cols.intersection(partition_cols):
        partition_cols = [f"{name}_" for name in partition_cols]
    return partition_cols


def _parse_block_and_split(path: str) -> tuple[int, ...]:
    return tuple(map(int, re.search(r"=(\d+)/[^/]+=(\d+)/[^/]+$", path).groups()))
