"""TF-IDF key phrase extraction from business summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, log, sort_array

from stakemap.functions.ordering import descending_with_tiebreakers
from stakemap.functions.text import phrases
from stakemap.operators.ranking import top_n
from stakemap.schemas import SUMMARY_COLUMN
from stakemap.sources.scratch import materialize, ensure_parallelism


def extract_key_phrases(
    holdings: DataFrame, n: int = 3, min_doc_freq: int = 5
) -> DataFrame:
    """Return the top ``n`` bigrams of each summary by TF-IDF score.

    Phrases found in fewer than ``min_doc_freq`` summaries are excluded, as they are mostly names.
    Scores are compared to nine decimal places, with ties broken by phrase.
    """
    summaries = holdings.where(col(SUMMARY_COLUMN).isNotNull()).select(
        "row_id", SUMMARY_COLUMN
    )
    phrase_counts = materialize(
        _count_phrase_occurrences(
            ensure_parallelism(summaries).withColumn("phrases", phrases(SUMMARY_COLUMN))
        )
    )
    num_docs = phrase_counts.where("is_last").agg(count("*")).scalar()
    idf = materialize(
        phrase_counts.groupBy("phrase")
        .count()
        .where(col("count") >= min_doc_freq)
        .select("phrase", log(num_docs / col("count")).alias("rarity"))
    )
    counts_with_idf = phrase_counts.join(idf, "phrase")
    top_phrases = top_n(
        counts_with_idf.selectExpr(
            "row_id", "phrase", "occurrences", "occurrences * rarity AS score"
        ),
        descending_with_tiebreakers("rint(score * 1e9)", "phrase"),
        n,
        ["row_id"],
    )
    return top_phrases.select("row_id", "rank_no", "phrase", "occurrences", "score")


def _count_phrase_occurrences(docs: DataFrame) -> DataFrame:
    """Count phrases per document without a shuffle by run-length encoding the sorted phrase array.

    Exactly one row per document has ``is_last`` set. Its phrase is null if the document has none.
    """
    run_length_sql = "IF(phrase = get(phrases, place - 1), place + 2 - array_position(phrases, phrase), 1)"
    return (
        docs.withColumn("phrases", sort_array("phrases"))
        .selectExpr("*", "posexplode_outer(phrases) AS (place, phrase)")
        .selectExpr("*", "get(phrases, place + 1) AS next")
        .where("next IS NULL OR next != phrase")
        .selectExpr(
            "row_id",
            "phrase",
            f"{run_length_sql} AS occurrences",
            "next IS NULL AS is_last",
        )
    )
