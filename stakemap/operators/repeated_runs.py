"""Compute which daily run caches each location when a budgeted refresh repeats until it stalls.

A long queue can take millions of runs, so they are not simulated sequentially. Location labels
with an ``ok`` response are numbered in queue order. Runs cache them in that order, so a run is
fully determined by its *start*, the first uncached label. The rows a run adds and the start of the
next run are computed for every possible start at once. The actual starts form a linked list from
label 1, which is traversed by pointer doubling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stakemap.operators.cities import marketcap_sort_order
from stakemap.operators.geocoding import LOOKUP_BUDGET
from stakemap.operators.joins import null_safe_join
from stakemap.operators.ranking import SortedGroups, number_rows, top_n
from stakemap.schemas import CACHE_COLUMNS
from stakemap.sources.scratch import IterationMaterializer, materialize


def schedule_runs(lookups_df: DataFrame, budget: int = LOOKUP_BUDGET) -> DataFrame:
    """Return the cache rows added by repeated runs, each with its ``run_no``.

    ``lookups_df`` holds the resolved cache misses with their ``total_marketcap``. Empty responses
    count against the budget in every run, so lookups queued after ``budget`` of them are never
    reached. If two locations share a label, the later is added only if the same run reaches both.
    """
    additions_df = materialize(
        _get_additions_by_start(_get_reachable_lookups(lookups_df, budget), budget)
    )
    next_starts_df = additions_df.groupBy("start").agg(
        (F.max("label_no") + 1).alias("following")
    )
    return additions_df.join(_find_run_starts(next_starts_df), "start").select(
        *CACHE_COLUMNS, "run_no"
    )


def _get_reachable_lookups(lookups_df: DataFrame, budget: int) -> DataFrame:
    """Return the ``ok`` lookups that are reachable within the budget.

    ``place`` is the position among them; ``room`` is the budget left after earlier empty responses.
    """
    queue = SortedGroups.sort(
        lookups_df.where("status != 'error'"), marketcap_sort_order()
    ).with_sums(
        found=expr("int(status = 'ok')"), empty=expr("int(status = 'no_result')")
    )
    ranked_df = queue.rows().selectExpr(
        *CACHE_COLUMNS,
        "status",
        "found_before AS place",
        f"{budget} - empty_before AS room",
    )
    return materialize(ranked_df.where("status = 'ok' AND room > 0"))


def _get_additions_by_start(reachable_df: DataFrame, budget: int) -> DataFrame:
    """Return the locations a run would add for every possible ``start``."""
    first_positions_df = reachable_df.groupBy("full_location").agg(
        F.min("place").alias("opening")
    )
    labels_df = number_rows(first_positions_df, [col("opening")], name="label_no")
    # A run starting ``budget`` or more labels earlier exhausts its budget before this label.
    candidate_starts = expr(
        f"explode(sequence(greatest(label_no - {budget} + 1, 1), label_no))"
    )
    candidates_df = null_safe_join(
        reachable_df, labels_df, ["full_location"]
    ).withColumn("start", candidate_starts)
    return top_n(candidates_df, [col("place")], budget, ["start"]).where(
        "rank_no <= room"
    )


def _find_run_starts(next_starts_df: DataFrame) -> DataFrame:
    """Find the starts reachable from label 1 by pointer doubling, numbered in ``run_no``."""
    materializer = IterationMaterializer(next_starts_df.sparkSession)
    pointers_df = materializer.advance(
        next_starts_df.withColumn("run_no", expr("IF(start = 1, 1L, NULL)"))
    )
    stride = 1
    while not pointers_df.where("start = 1 AND following IS NOT NULL").isEmpty():
        successors_df = pointers_df.selectExpr(
            "start AS following", "following AS further"
        )
        reached_df = pointers_df.where("run_no IS NOT NULL").selectExpr(
            "following AS start", f"run_no + {stride} AS reached_in"
        )
        pointers_df = materializer.advance(
            null_safe_join(pointers_df, successors_df, ["following"], "left")
            .join(reached_df, "start", "left")
            .selectExpr(
                "start", "further AS following", "nvl(run_no, reached_in) AS run_no"
            )
        )
        stride *= 2
    return pointers_df.where("run_no IS NOT NULL").select("start", "run_no")
