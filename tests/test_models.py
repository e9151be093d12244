"""Tests for model holdout performance, data leakage, reproducibility and minimal training data."""

import math
import re
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stakemap.models import marketcap, peer_groups, text_classifier
from stakemap.plans import learning
from stakemap.schemas import SUMMARY_COLUMN
from stakemap.sources.tables import load
from tests.support import assert_same_rows, column, make_holdings, collect_rows


@pytest.fixture
def typed(spark, sample_dir):
    return load(spark, sample_dir, "holdings")


def _replace_holdout_values(table, col_name: str, value):
    """Replace a column's non-null values in the holdout rows and repartition the table."""
    is_holdout = (col("row_id") % learning.HOLDOUT_EVERY == 0) & col(
        col_name
    ).isNotNull()
    return table.withColumn(
        col_name, when(is_holdout, value).otherwise(col(col_name))
    ).repartition(3)


def _read_predictions(version, col_name: str) -> list:
    return column(
        version.read("predictions").orderBy(version.read("predictions").columns[0]),
        col_name,
    )


def test_sector_model_trains_without_holdout_leakage(typed, folder):
    version = learning.learn_sectors(typed, folder)
    holdout_rows = collect_rows(version.read("predictions").where("is_holdout"))
    accuracy = statistics.mean(
        row["sector"] == row["predicted_sector"] for row in holdout_rows
    )
    assert accuracy >= 0.8
    assert_same_rows(version.read("report"), [(len(holdout_rows), accuracy)])

    masked_version = learning.learn_sectors(
        _replace_holdout_values(typed, "sector", "Other"), folder
    )
    assert _read_predictions(masked_version, "predicted_sector") == _read_predictions(
        version, "predicted_sector"
    )


def test_reloaded_sentiment_model_reproduces_predictions(
    spark, typed, sample_dir, folder
):
    version = learning.learn_sentiment(
        typed, load(spark, sample_dir, "summary_labels"), folder
    )
    assert version.read("report").first().accuracy >= 0.8
    texts = typed.select("row_id", SUMMARY_COLUMN).dropna()
    predictions = text_classifier.predict(learning.load_model(version), texts, "tone")
    assert column(predictions.orderBy("row_id"), "tone") == _read_predictions(
        version, "predicted_sentiment"
    )


def test_marketcap_model_trains_without_weight_or_holdout_leakage(typed, folder):
    version = learning.learn_marketcaps(typed, folder)
    holdout_rows = collect_rows(version.read("predictions").where("is_holdout"))
    log_actual = np.log([row["known_marketcap"] for row in holdout_rows])
    log_predicted = np.log([row["predicted_marketcap"] for row in holdout_rows])
    rmse = math.sqrt(np.mean((log_predicted - log_actual) ** 2))
    assert rmse <= 0.35 * log_actual.std()
    assert_same_rows(version.read("report"), [(len(holdout_rows), rmse)])

    masked_df = _replace_holdout_values(typed, "marketcap", 1.0).drop("weight")
    masked_version = learning.learn_marketcaps(masked_df, folder)
    assert _read_predictions(
        masked_version, "predicted_marketcap"
    ) == _read_predictions(version, "predicted_marketcap")


def test_peer_groups_are_compact_and_reproducible(typed, folder):
    version = learning.learn_peer_groups(typed, folder)
    companies = version.read("predictions").toPandas()
    scores = companies[list(peer_groups.Z_SCORE_COLUMNS)]
    assert np.allclose(scores.mean(), 0) and np.allclose(scores.std(ddof=0), 1)
    assert set(companies.cluster_no) == set(
        column(version.read("centers"), "cluster_no")
    )
    assert set(companies.cluster_no) == set(range(1, 9))
    residuals = scores - scores.groupby(companies.cluster_no).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.24 * (scores**2).to_numpy().sum()

    rerun_version = learning.learn_peer_groups(typed.repartition(3), folder)
    assert _read_predictions(rerun_version, "cluster_no") == _read_predictions(
        version, "cluster_no"
    )


def test_large_vocabulary_is_not_truncated(spark):
    def make_summary(row_index):
        return " ".join(f"w{70 * row_index + offset}" for offset in range(70))

    df = make_holdings(
        spark,
        [{"sector": "AB"[n % 2], SUMMARY_COLUMN: make_summary(n)} for n in range(1000)],
    )
    for num_partitions in (2, 3):
        model = text_classifier.train(df.repartition(num_partitions), "sector")
        assert model.words.count() == 70_001
        assert (
            text_classifier.predict(model, df, "guess").where("guess = sector").count()
            == 1000
        )


def test_similar_companies_with_outlier_leave_no_empty_clusters(spark, folder):
    similar_companies = [
        (1e9 + n, 1000 + n % 7 / 1000, n % 11 / 1e6) for n in range(600)
    ]
    rows = [
        {
            "symbol": f"S{n}",
            "marketcap": cap,
            "fulltimeemployees": employees,
            "revenuegrowth": growth,
        }
        for n, (cap, employees, growth) in enumerate(
            [*similar_companies, (1e13, 1e6, 1)]
        )
    ]
    version = learning.learn_peer_groups(make_holdings(spark, rows), folder)
    assert set(_read_predictions(version, "cluster_no")) == set(range(1, 9))


def test_marketcap_model_fits_separate_effect_per_category(spark):
    df = make_holdings(
        spark, [{"industry": n, "marketcap": 10 ** (n % 5)} for n in range(400)]
    )
    predictions = marketcap.predict(marketcap.train(df, "marketcap"), df, "estimate")
    assert predictions.agg(marketcap.quality("marketcap", "estimate")).first()[0] < 0.01


def test_empty_training_set_yields_null_or_no_predictions(spark, folder):
    unlabeled_df = make_holdings(spark, [{SUMMARY_COLUMN: "Sells oats"}])
    assert _read_predictions(
        learning.learn_sectors(unlabeled_df, folder), "predicted_sector"
    ) == [None]
    assert _read_predictions(
        learning.learn_marketcaps(unlabeled_df, folder), "predicted_marketcap"
    ) == [None]
    assert (
        _read_predictions(
            learning.learn_peer_groups(unlabeled_df, folder), "cluster_no"
        )
        == []
    )


def test_models_train_on_single_example(spark, folder):
    labeled_row = {
        "sector": "Fuels",
        "marketcap": 5,
        "fulltimeemployees": 1,
        "revenuegrowth": 0,
    }
    outlier_row = {
        "ebitda": "-inf",
        "currentprice": 1e308,
        "revenuegrowth": "inf",
        SUMMARY_COLUMN: "Other words",
    }
    df = make_holdings(
        spark, [{**labeled_row, "symbol": "A", SUMMARY_COLUMN: "?"}, outlier_row]
    )
    assert (
        _read_predictions(learning.learn_sectors(df, folder), "predicted_sector")
        == ["Fuels"] * 2
    )
    caps = _read_predictions(
        learning.learn_marketcaps(df, folder), "predicted_marketcap"
    )
    assert caps == pytest.approx([5, 5], rel=0.01)
    groups = learning.learn_peer_groups(df, folder).read("predictions")
    assert_same_rows(groups, [("A", 0.0, 0.0, 0.0, 1)])


def _make_rare_word_holdings(spark):
    rows = [
        {"sector": "ABC"[n % 3], SUMMARY_COLUMN: f"the firm makes item{n}"}
        for n in range(90)
    ]
    return make_holdings(spark, rows).select("row_id", "sector", SUMMARY_COLUMN)


def test_frequent_words_are_filtered_before_shuffle(spark, like_a_cluster, capsys):
    df = _make_rare_word_holdings(spark)
    text_classifier.predict(text_classifier.train(df, "sector"), df, "guess").explain()
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(
        r"(?s)Exchange hashpartitioning\(word.*?(LeftAnti|Generate|FileScan)", plan
    )
    assert sorted(shuffle_inputs) == ["FileScan", "LeftAnti"]


@pytest.mark.parametrize("room", [0, 1000, 10**6])
def test_predictions_are_independent_of_broadcast_limit(spark, monkeypatch, room):
    monkeypatch.setattr(text_classifier, "_BROADCAST_BYTES", room)
    df = _make_rare_word_holdings(spark)
    predictions = text_classifier.predict(
        text_classifier.train(df, "sector"), df, "guess"
    )
    assert_same_rows(predictions, df.withColumn("guess", col("sector")))
