"""Tests for portfolio metrics whose distributed implementations are far from their definitions."""

import random
from datetime import date
from itertools import combinations

import pytest

from stakemap.operators import portfolios
from stakemap.operators.cleaning import clean
from stakemap.operators.overlap import find_candidate_pairs, find_overlapping_portfolios
from stakemap.plans.allocations import load_allocations, publish_allocations
from stakemap.sources.tables import load
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_holdings,
    collect_rows,
    make_table,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def make_positions(spark, statements: dict[int, dict], as_of: date = JANUARY):
    """Build positions from each portfolio's weights, keyed by symbol (str) or fund ID (int)."""
    rows = [
        (
            portfolio,
            as_of,
            *((asset, None) if isinstance(asset, str) else (None, asset)),
            repr(weight),
        )
        for portfolio, weights in statements.items()
        for asset, weight in weights.items()
    ]
    rows_with_ids = [
        (as_of.month * 10**6 + n, *row, make_timestamp(1)) for n, row in enumerate(rows)
    ]
    return clean(make_table(spark, "portfolio_positions", rows_with_ids))


def _normalize_weights(weights: dict) -> dict:
    return {
        symbol: weight / sum(weights.values()) for symbol, weight in weights.items()
    }


def _cap_and_redistribute(shares: dict, cap: float) -> dict:
    if len(shares) <= 1 / cap:
        return dict.fromkeys(shares, 1 / len(shares))
    capped = set()
    while over_cap := {symbol for symbol, share in shares.items() if share > cap}:
        capped |= over_cap
        uncapped = _normalize_weights(
            {symbol: shares[symbol] for symbol in shares.keys() - capped}
        )
        shares = {
            s: cap if s in capped else uncapped[s] * (1 - cap * len(capped))
            for s in shares
        }
    return shares


@pytest.mark.parametrize("cap", [0.1, 0.3])
def test_cap_weights_matches_iterative_redistribution(spark, sample_dir, cap):
    edge_cases = {
        -1: {f"S{n}": 3.0**n for n in range(40)},
        -2: {"GIANT": 1e30, **{f"S{n}": 1.0 + n for n in range(11)}},
        -3: {f"S{n}": 1.0 for n in range(11)},
        -4: {f"S{n}": 1.0 + n for n in range(10)},
        -5: {"ONLY": 2.0},
    }
    positions = load(spark, sample_dir, "portfolio_positions").union(
        make_positions(spark, edge_cases)
    )
    statements = {}
    for row in collect_rows(portfolios.statement_shares(positions)):
        statements.setdefault((row["portfolio_id"], row["as_of"]), {})[
            row["symbol"]
        ] = row["share"]
    expected = [
        (*statement, symbol, shares[symbol], capped)
        for statement, shares in statements.items()
        for symbol, capped in _cap_and_redistribute(shares, cap).items()
    ]
    assert_same_rows(portfolios.cap_weights(positions, cap), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_overlapping_pairs_match_brute_force(spark, like_a_cluster, threshold):
    rng = random.Random(8)
    symbols = [f"S{n}" for n in range(40)]
    popularity = [1 / (n + 1) ** 1.5 for n in range(40)]
    statements = {}
    for portfolio in range(250):
        held_symbols = rng.choices(symbols, popularity, k=rng.randint(1, 14))
        statements[portfolio] = {symbol: rng.randint(1, 4) for symbol in held_symbols}
    shares = {
        portfolio: _normalize_weights(weights)
        for portfolio, weights in statements.items()
    }
    expected = []
    for a, b in combinations(shares, 2):
        overlaps = [
            min(shares[a][s], shares[b][s]) for s in shares[a].keys() & shares[b].keys()
        ]
        if round(sum(overlaps), 9) >= threshold:
            expected.append((a, b, sum(overlaps), len(overlaps)))
    actual = find_overlapping_portfolios(
        make_positions(spark, statements), threshold, block_size=20
    )
    assert_same_rows(actual, expected)


def test_unrelated_index_portfolios_yield_few_candidate_pairs(spark):
    rng = random.Random(3)
    symbols = [f"S{n}" for n in range(500)]
    statements = {
        n: {s: rng.uniform(0.5, 2) for s in rng.sample(symbols, 40)} for n in range(500)
    }
    shares = portfolios.statement_shares(make_positions(spark, statements)).drop(
        "as_of"
    )
    assert find_candidate_pairs(shares).count() < 0.01 * 500 * 499 / 2


def test_active_share_is_half_without_valid_benchmark_weights(spark):
    benchmark = make_holdings(spark, [{"symbol": "A", "weight": -1}])
    active_share = portfolios.compute_active_share(
        make_positions(spark, {1: {"A": 2.0}}), benchmark
    )
    assert_same_rows(active_share, [(1, JANUARY, 1, 0.5, 0.5)])


def test_infinite_fund_weight_with_mixed_sign_lots_yields_null_weight(spark):
    lots = [(1, None, 2, "inf"), (2, "A", None, "2"), (2, "A", None, "-1")]
    rows = [
        (n, portfolio, JANUARY, *lot, make_timestamp(1))
        for n, (portfolio, *lot) in enumerate(lots)
    ]
    exposures = portfolios.compute_look_through(
        clean(make_table(spark, "portfolio_positions", rows)), 2
    )
    assert_same_rows(exposures.drop("as_of"), [(1, "A", None, 1), (2, "A", 1.0, 0)])


def test_look_through_follows_cycles_and_stops_at_depth_eight(spark):
    chain = {n: {n + 1: 0.5} for n in range(1, 10)} | {10: {"DEEP": 1.0}}
    cycle = {20: {20: 0.5, "OWN": 1.0, 99: 1.0}}
    exposures = portfolios.compute_look_through(
        make_positions(spark, chain | cycle)
    ).drop("as_of")
    expected_chain = [(10 - depth, "DEEP", 0.5**depth, depth) for depth in range(9)]
    assert_same_rows(exposures, [(20, "OWN", 2 - 0.5**8, 0), *expected_chain])


def test_rerun_overwrites_only_requested_date(spark, folder):
    def publish(weights: dict, as_of: date | None = None) -> None:
        positions = [
            make_positions(spark, weights, month) for month in (JANUARY, FEBRUARY)
        ]
        publish_allocations(
            positions[0].union(positions[1]), make_holdings(spark, []), folder, as_of
        )

    def read_sector_allocations():
        df = load_allocations(spark, folder).where("dimension = 'sector'")
        return df.select("portfolio_id", "as_of", "total_weight")

    publish({1: {"A": 1.0}, 2: {"A": 1.0}})
    publish({1: {"A": 2.0}}, FEBRUARY)
    publish({1: {"A": 3.0}}, FEBRUARY)
    assert_same_rows(
        read_sector_allocations(),
        [(1, JANUARY, 1.0), (2, JANUARY, 1.0), (1, FEBRUARY, 3.0)],
    )
    publish({}, JANUARY)
    assert_same_rows(read_sector_allocations(), [(1, FEBRUARY, 3.0)])
    publish({5: {"A": 1.0}})
    assert_same_rows(read_sector_allocations(), [(5, JANUARY, 1.0), (5, FEBRUARY, 1.0)])
