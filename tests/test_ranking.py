"""Tests that sliced groups match standard window functions regardless of slice boundaries."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, row_number, zeroifnull

from stakemap.functions.ordering import descending_with_tiebreakers
from stakemap.operators.ranking import SortedGroups, compute_exact_medians, top_n
from tests.support import assert_same_rows, column, collect_rows, settings, make_table


@pytest.fixture
def rows(spark, like_a_cluster):
    rng = random.Random(3)
    groups = ["hot"] * 12 + [None] * 6 + list("abcxyz")
    records = [
        (n, rng.choice(groups), rng.choice([None, -0.0, *range(9)]))
        for n in range(3000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield make_table(
            spark, "id bigint, kind string, x double", [*records, (-1, "alone", 1)]
        )


def test_skewed_group_is_split_into_balanced_slices(rows):
    sliced = SortedGroups.sort(
        rows, descending_with_tiebreakers("x", "id"), ["kind"]
    ).sliced
    assert max(column(sliced.groupBy("_slice").count(), "count")) < 3000 / 6


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_sums_lag_and_lead_span_slice_boundaries(rows, by):
    order = descending_with_tiebreakers("x", "id")
    window = Window.partitionBy(*by).orderBy(*order)
    # The filter empties whole slices in the middle of a group.
    predicate = "x IS NULL OR x NOT BETWEEN 2 AND 6"
    actual = (
        SortedGroups.sort(rows, order, by)
        .where(predicate)
        .with_sums(x=col("x"))
        .with_previous("previous", col("x"))
        .with_next("next", col("id"))
    )
    expected = rows.where(predicate).withColumns(
        {
            "x_before": zeroifnull(F.sum("x").over(window.rowsBetween(-(2**63), -1))),
            "x_total": F.sum("x").over(Window.partitionBy(*by)),
            "previous": lag("x").over(window),
            "next": lead("id").over(window),
        }
    )
    assert_same_rows(actual.rows(), expected)


@pytest.mark.parametrize("by", [[], ["kind"]])
@pytest.mark.parametrize("n", [0, 3, 1200, None])
def test_top_n_matches_row_number_window(rows, n, by):
    order = descending_with_tiebreakers("x", "id")
    ranked = rows.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    expected = ranked if n is None else ranked.where(col("rank_no") <= n)
    assert_same_rows(top_n(rows, order, n, by), expected)


@pytest.mark.parametrize("value", ["x", "double(id)"])
def test_medians_are_exact(rows, value):
    groups = {}
    for row in collect_rows(
        rows.selectExpr("kind", f"{value} AS v").dropna(subset="v")
    ):
        groups.setdefault(row["kind"], []).append(row["v"])
    expected = [(kind, statistics.median(values)) for kind, values in groups.items()]
    assert_same_rows(
        compute_exact_medians(rows, ["kind"], expr(value), "median"), expected
    )


def test_chained_steps_do_not_run_all_slices_in_one_task(rows, capsys):
    chained = (
        SortedGroups.sort(rows, descending_with_tiebreakers("x", "id"), ["kind"])
        .with_previous("previous", col("x"))
        .where("NOT x <=> previous")
        .with_sums(turns=lit(1))
    )
    assert chained.num_slices > 1
    chained.rows().explain()
    plan = capsys.readouterr().out
    assert "Exchange SinglePartition" in plan and "Coalesce" not in plan
