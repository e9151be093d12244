"""Dictionary matching of known names, such as countries, in business summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
)

from stakemap.functions.text import joined_words, tokens
from stakemap.functions.values import total
from stakemap.operators.joins import null_safe_join
from stakemap.schemas import SUMMARY_COLUMN
from stakemap.sources.scratch import materialize, ensure_parallelism

_FIRST_WORD_BUCKET_SQL = "pmod(xxhash64(head), 65536)"


def count_name_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``name``, given as lower-case words, in each ``text``.

    Matches are leftmost-longest and non-overlapping. Names are joined rather than compiled into a
    regex, so there is no limit on their number. Texts are identified by ``row_id``, and their
    other columns are passed through.
    """
    passthrough_columns = [
        column for column in texts.columns if column not in ("row_id", "text")
    ]
    names = materialize(
        names.where("name IS NOT NULL")
        .selectExpr(
            "name", "split(name, ' ')[0] AS head", "size(split(name, ' ')) AS span"
        )
        .distinct()
    )
    max_span = coalesce(names.agg(F.max("span")).scalar(), lit(0))
    # Filter out tokens that cannot start a name, especially common words, before the shuffle.
    first_word_buckets = names.agg(collect_set(expr(_FIRST_WORD_BUCKET_SQL))).first()[0]
    candidate_starts = (
        texts.withColumn("text", tokens("text"))
        .selectExpr("*", "posexplode_outer(text) AS (place, token)")
        .withColumn("head", lower("token"))
        .where(
            f"{_FIRST_WORD_BUCKET_SQL} IN ({', '.join(map(str, [-1, *first_word_buckets]))})"
        )
        .withColumn("ahead", F.slice("text", col("place") + 1, max_span))
    )
    matches = (
        null_safe_join(
            candidate_starts, names.select("head", "span").distinct(), ["head"]
        )
        .withColumn("name", expr("lower(array_join(slice(ahead, 1, span), ' '))"))
        .join(names, ["name", "span"], "left_semi")
    )
    non_overlapping_sql = """aggregate(
        sort_array(collect_list(struct(place, -span AS shortness, name))),
        struct(0 AS free, cast(array() AS array<string>) AS names),
        (read, match) -> IF(match.place < read.free, read, struct(
            match.place - match.shortness AS free, array_append(read.names, match.name) AS names)),
        read -> read.names)"""
    return (
        matches.groupBy("row_id", *passthrough_columns)
        .agg(expr(non_overlapping_sql).alias("names"))
        .withColumn("name", explode("names"))
        .groupBy("row_id", *passthrough_columns, "name")
        .agg(count("*").alias("occurrences"))
    )


def country_mentions(holdings: DataFrame) -> DataFrame:
    """Count mentions per country, with the total and foreign weight of holdings that mention it."""
    names = (
        holdings.select("country")
        .distinct()
        .select(joined_words("country").alias("name"))
    )
    texts = select_summary_texts(holdings, "weight", "country")
    return (
        count_name_mentions(texts, names)
        .withColumn("is_home", joined_words("country").eqNullSafe(col("name")))
        .groupBy(col("name").alias("country_name"))
        .agg(
            F.sum("occurrences").alias("num_mentions"),
            count("*").alias("num_holdings"),
            total("weight").alias("total_weight"),
            total("IF(is_home, NULL, weight)").alias("foreign_weight"),
        )
    )


def select_summary_texts(holdings: DataFrame, *columns: str) -> DataFrame:
    """Select non-null business summaries as ``text``, with ``row_id`` and the given columns."""
    texts = holdings.select("row_id", *columns, col(SUMMARY_COLUMN).alias("text"))
    return ensure_parallelism(texts.where("text IS NOT NULL"))
