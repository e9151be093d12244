"""Tests for running sums with retractions and the incremental reports built on them."""

import math
import random

from stakemap.operators import live_reports
from stakemap.operators.running_sums import (
    aggregate_sum_terms,
    merge_terms,
    to_sum_terms,
)
from stakemap.operators.summaries import sector_summary
from stakemap.plans.current_holdings import CurrentHoldings
from stakemap.sources.tables import load_all
from tests.support import assert_same_rows, make_table


def test_retracted_values_leave_no_rounding_error(spark):
    rng = random.Random(9)
    retracted = [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 307) for _ in range(2000)
    ]
    retracted += [
        math.inf,
        -math.inf,
        0.0,
        5e-324,
        1.7e308,
        math.nextafter(256, 0),
        256.0,
    ]
    retained = {
        "tiny": [1e-20, 3e-21],
        "zero": [0.1, -0.1],
        "endless": [math.inf, 1],
        "gone": [],
    }
    rows = [(kind, sign, x) for kind in retained for x in retracted for sign in (1, -1)]
    rows += [(kind, 1, x) for kind, values in retained.items() for x in [*values, None]]
    rng.shuffle(rows)

    terms = to_sum_terms(
        make_table(spark, "kind string, sign int, x double", rows), ["kind"], {"x": "x"}
    )
    sums = aggregate_sum_terms(merge_terms(terms, ["kind"]), ["kind"], ["x"])
    assert set(sums.collect()) == {
        ("tiny", 1e-20 + 3e-21, 2),
        ("zero", 0.0, 2),
        ("endless", math.inf, 2),
    }


def test_single_value_round_trips_exactly(spark):
    rng = random.Random(10)
    values = [rng.uniform(-1, 1) * 2.0 ** rng.randint(-1074, 1023) for _ in range(3000)]
    values += [
        math.nextafter(2.0**power, direction)
        for power in range(-64, 64)
        for direction in (0, 2**64)
    ]
    df = make_table(
        spark,
        "id bigint, sign int, x double",
        [(n, 1, x) for n, x in enumerate(values)],
    )
    sums = aggregate_sum_terms(to_sum_terms(df, ["id"], {"x": "x"}), ["id"], ["x"])
    assert [row.x_sum for row in sorted(sums.collect())] == values


def test_report_catches_up_on_missed_merges(spark, awkward_dir, folder):
    holdings, updates = load_all(spark, awkward_dir, "holdings", "holding_updates")
    current = CurrentHoldings.start_from(holdings, folder)
    report = live_reports.sector_summary()
    current.merge(updates.where("update_id < 200"), reports=[report])
    current.merge(updates.where("update_id < 400"))
    current.merge(updates, reports=[report])
    assert_same_rows(current.store.read(report.name), sector_summary(current.read()))
