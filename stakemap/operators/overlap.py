"""Exact similarity join that finds overlapping portfolios without comparing all pairs.

Uses a weighted form of prefix filtering (Bayardo, Ma and Srikant, 2007). Each portfolio's symbols
are sorted from least to most widely held. A pair can only reach the threshold if both portfolios
have that much weight remaining at their first common symbol. Prefixes are extended by extra weight,
so one common symbol is not enough: the prefixes must overlap by that extra weight (Wang, Li and
Feng, 2012). Universally held symbols fall outside the prefix unless they carry most of the weight.
Portfolios with identical shares, such as copies of a model portfolio, are deduplicated first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, expr, lit, xxhash64

from stakemap.functions.ordering import ascending
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.operators.portfolios import get_latest_statements, statement_shares
from stakemap.operators.ranking import SortedGroups
from stakemap.sources.scratch import materialize

OVERLAP_THRESHOLD = 0.5

# Overlaps are compared at this precision; the filters tolerate rounding and summation error.
_DECIMALS = 9
_TOLERANCE = 1e-7
# A prefix ends when the remaining weight drops below this fraction of the threshold.
_UNREAD = 0.6


def find_overlapping_portfolios(
    positions: DataFrame, threshold: float = OVERLAP_THRESHOLD, block_size: int = 1000
) -> DataFrame:
    """Return all portfolio pairs whose latest statements overlap by at least ``threshold``.

    ``block_size`` only affects parallelism: it is roughly the number of portfolios per join key.
    """
    shares = statement_shares(get_latest_statements(positions)).drop("as_of")
    portfolios = materialize(_with_representative(shares))
    representatives = portfolios.where("portfolio_id = model")
    deduplicated_shares = materialize(
        shares.join(representatives, "portfolio_id", "left_semi")
    )
    self_pairs = representatives.selectExpr(
        "model AS small",
        "model AS large",
        "total AS overlap",
        "num_companies AS common_companies",
    )
    verified = _verify_candidates(
        find_candidate_pairs(deduplicated_shares, threshold, block_size),
        deduplicated_shares,
    )
    pairs = union_by_name([verified, self_pairs]).where(
        F.round("overlap", _DECIMALS) >= threshold
    )
    for side in ("small", "large"):
        members = portfolios.selectExpr(
            f"model AS {side}", f"portfolio_id AS {side}_id"
        )
        pairs = null_safe_join(pairs, members, [side])
    return pairs.where("small != large OR small_id < large_id").selectExpr(
        "least(small_id, large_id) AS portfolio_a",
        "greatest(small_id, large_id) AS portfolio_b",
        "overlap",
        "common_companies",
    )


def find_candidate_pairs(
    shares: DataFrame, threshold: float = OVERLAP_THRESHOLD, block_size: int = 1000
) -> DataFrame:
    """Return the (``small``, ``large``) portfolio pairs that pass prefix filtering."""
    prefixes = materialize(_get_prefix_symbols(shares, threshold * _UNREAD))
    return _generate_candidates(prefixes, threshold, block_size)


def _with_representative(shares: DataFrame) -> DataFrame:
    """Assign each portfolio a ``model``: the lowest ID with the same 128-bit hash of its shares."""
    hash_parts = [bit_xor(xxhash64(lit(seed), "symbol", "share")) for seed in (1, 2)]
    fingerprints = materialize(
        shares.groupBy("portfolio_id", "num_companies").agg(
            array(hash_parts).alias("content"), F.sum("share").alias("total")
        )
    )
    representatives = fingerprints.groupBy("content").agg(
        F.min("portfolio_id").alias("model")
    )
    return null_safe_join(fingerprints, representatives, ["content"]).drop("content")


def _verify_candidates(candidates: DataFrame, shares: DataFrame) -> DataFrame:
    # Expand only the smaller portfolio of each pair and look up its symbols in the larger one.
    small = shares.selectExpr("portfolio_id AS small", "symbol", "share AS small_share")
    large = shares.selectExpr("portfolio_id AS large", "symbol", "share AS large_share")
    return (
        null_safe_join(
            null_safe_join(candidates, small, ["small"]), large, ["large", "symbol"]
        )
        .groupBy("small", "large")
        .agg(
            expr("sum(least(small_share, large_share)) AS overlap"),
            expr("count(1) AS common_companies"),
        )
    )


def _get_prefix_symbols(shares: DataFrame, min_remaining_weight: float) -> DataFrame:
    """Return symbols with ``min_remaining_weight`` or more remaining, and the weight ``left_after``."""
    holder_counts = shares.groupBy("symbol").agg(count("*").alias("holders"))
    sorted_by_frequency = SortedGroups.sort(
        null_safe_join(shares, holder_counts, ["symbol"]),
        ascending("holders", "symbol"),
        ["portfolio_id"],
    )
    return (
        sorted_by_frequency.with_sums(share=col("share"))
        .rows()
        .where(1 - col("share_before") >= min_remaining_weight)
        .selectExpr(
            "symbol",
            "struct(num_companies, portfolio_id, share, 1 - share_before - share AS left_after)"
            " AS holder",
        )
    )


def _generate_candidates(
    prefixes: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return pairs whose prefix overlap plus maximum suffix overlap reaches the threshold.

    Any other common symbol sorts after the common prefix symbols and after the first prefix to end.
    """
    block_counts = (
        prefixes.groupBy("symbol")
        .count()
        .where("count > 1")
        .selectExpr("symbol", f"ceil(count / {block_size}) AS blocks")
    )
    shared_symbols = null_safe_join(prefixes, block_counts, ["symbol"])
    block_id_sql = "pmod(xxhash64(holder.portfolio_id), blocks)"
    all_blocks_sql = "explode(sequence(0, blocks - 1))"
    small = shared_symbols.selectExpr(
        "symbol", "holder AS a", f"{block_id_sql} AS i", f"{all_blocks_sql} AS j"
    )
    large = shared_symbols.selectExpr(
        "symbol", "holder AS b", f"{all_blocks_sql} AS i", f"{block_id_sql} AS j"
    )
    suffix_bound_sql = (
        f"least(min(least(a.left_after, b.left_after)), {threshold * _UNREAD}D)"
    )
    upper_bound_sql = f"sum(least(a.share, b.share)) + {suffix_bound_sql}"
    # Force a sort-merge join to spread blocks across tasks; a broadcast would skip that shuffle.
    return (
        small.join(large.hint("merge"), ["symbol", "i", "j"])
        .where("a < b")
        .groupBy(
            col("a.portfolio_id").alias("small"), col("b.portfolio_id").alias("large")
        )
        .agg(expr(upper_bound_sql).alias("at_most"))
        .where(col("at_most") >= threshold - _TOLERANCE)
        .select("small", "large")
    )
