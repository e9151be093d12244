"""Tests for mention counts, named entity extraction and summary similarity."""

import re
import time
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from stakemap.operators import mentions
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.entities import extract_named_entities
from stakemap.schemas import SUMMARY_COLUMN
from stakemap.sources.tables import load
from tests.support import assert_same_rows, make_holdings, collect_rows, make_table


def _tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


def test_name_mentions_use_longest_non_overlapping_matches(spark):
    names = make_table(
        spark, "name string", zip(["a b", "b c", "c", "a b c d", "a a", None])
    )
    rows = [(1, "A b. C a-b c D"), (2, "a a a b c"), (3, "")]
    texts = make_table(spark, "row_id bigint, text string", rows)
    assert_same_rows(
        mentions.count_name_mentions(texts, names),
        [
            (1, "a b", 1),
            (1, "c", 1),
            (1, "a b c d", 1),
            (2, "a a", 1),
            (2, "a b", 1),
            (2, "c", 1),
        ],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_country_mentions_match_greedy_left_to_right_scan(request, spark, data):
    holdings = load(spark, request.getfixturevalue(data), "holdings")
    rows = collect_rows(holdings)
    names = sorted(
        {_tokenize(row["country"]) for row in rows} - {()}, key=len, reverse=True
    )
    totals = defaultdict(lambda: np.zeros(4))
    for row in rows:
        tokens, offset, counts = _tokenize(row[SUMMARY_COLUMN]), 0, Counter()
        while offset < len(tokens):
            name = next(
                (n for n in names if tokens[offset : offset + len(n)] == n), None
            )
            counts.update([name] if name else [])
            offset += len(name) if name else 1
        for name, count in counts.items():
            weight = row["weight"] or 0.0
            with np.errstate(invalid="ignore"):
                totals[name] += [
                    count,
                    1,
                    weight,
                    0 if name == _tokenize(row["country"]) else weight,
                ]
    expected = [
        (
            " ".join(name),
            int(count),
            int(num_texts),
            *[None if np.isnan(w) else float(w) for w in sums],
        )
        for name, (count, num_texts, *sums) in totals.items()
    ]
    assert_same_rows(mentions.country_mentions(holdings), expected)


def test_extracts_named_entities(spark):
    # The company is fictional.
    summary = (
        'Zanthe Mills & Sons, Inc. sells "Oat Gold" and Crispo® in North Zanthe. On 3 March 2019 '
        "it took over Belvo Frontier. The Quill Group has been based in Port Averlin since 1935, "
        "and ships 20190 tons of port averlin clay to PORT AVERLIN."
    )
    rows = [
        {"city": "Port Averlin", "country": "Zanthe", SUMMARY_COLUMN: summary},
        {"country": "North Zanthe "},
    ]
    assert_same_rows(
        extract_named_entities(make_holdings(spark, rows)).drop("row_id"),
        [
            ("organisation", "Zanthe Mills & Sons, Inc.", 1),
            ("organisation", "Belvo Frontier", 1),
            ("organisation", "Quill Group", 1),
            ("product", "Oat Gold", 1),
            ("product", "Crispo", 1),
            ("date", "3 March 2019", 1),
            ("date", "1935", 1),
            ("place", "North Zanthe", 1),
            ("place", "Port Averlin", 2),
        ],
    )


def test_entity_precision_and_recall_on_typical_summaries(spark):
    # Synthetic summaries with the expected entities annotated as [type:name].
    annotated = [
        "[organisation:Pear Inc.] designs, manufactures, and markets phones worldwide. The company "
        "offers [product:ePhone], a line of smartphones; [product:Slate], a line of computers; and "
        "wearables comprising [product:Pear Watch]. It runs 2000 stores in [place:Europe], "
        "[place:Japan] and the [place:United States]. It competes with [organisation:Macrohard] "
        "and [organisation:Sunsang]. [organisation:Pear] was founded in [date:1976] and is "
        "headquartered in [place:Cupertino], [place:California].",
        "[organisation:Bank of Arcadia Corporation], through its subsidiaries, provides loans to "
        "governments. Its Consumer Banking segment has savers in 1900 branches across "
        "[place:Canada]. Revenue fell in March. It merged with [organisation:Harrow & Finch] in "
        "[date:January 2009], and moved from [place:St. Louis] to [place:Charlotte].",
        "Since [date:1998], [organisation:Nordlys Pharma] has been researching vaccines. Products "
        "include [product:Vaxora] and [product:Relivia XR]. Customers include the "
        "[organisation:University of Oslo] and [organisation:Medico]'s labs near [place:Bergen].",
    ]
    pattern = re.compile(r"\[(\w+):(.+?)\]")
    expected = {
        (n, *entity)
        for n, text in enumerate(annotated, 1)
        for entity in pattern.findall(text)
    }
    holdings = make_holdings(
        spark, [{SUMMARY_COLUMN: pattern.sub(r"\2", text)} for text in annotated]
    )
    actual = {
        tuple(row.values())[:3]
        for row in collect_rows(extract_named_entities(holdings))
    }
    assert len(actual & expected) >= 0.9 * len(actual), actual - expected
    assert len(actual & expected) >= 0.85 * len(expected), expected - actual


def test_entities_match_annotations_on_held_out_summaries(spark, sample_dir):
    labels = load(spark, sample_dir, "summary_entities").where("entities IS NOT NULL")
    held_out = labels.where("row_id % 3 = 0")
    expected = set(held_out.selectExpr("row_id", "inline(entities)").dropna().collect())
    entities = extract_named_entities(
        load(spark, sample_dir, "holdings"), labels.where("row_id % 3 != 0")
    )
    actual = set(
        entities.join(held_out, "row_id", "left_semi").drop("occurrences").collect()
    )
    assert len(actual & expected) >= 0.85 * max(len(actual), len(expected)), (
        len(actual),
        len(expected),
    )


def test_entity_recall_on_mentioned_company_names_and_cities(spark, sample_dir):
    holdings = load(spark, sample_dir, "holdings")
    actual = {
        (row["row_id"], row["entity_type"], _tokenize(row["entity"]))
        for row in collect_rows(extract_named_entities(holdings))
    }
    for entity_type, col_name in (("organisation", "longname"), ("place", "city")):
        expected = {
            (row["row_id"], entity_type, _tokenize(row[col_name]))
            for row in collect_rows(holdings)
            if row[col_name] and row[col_name] in (row[SUMMARY_COLUMN] or "")
        }
        assert len(expected & actual) >= 0.95 * len(expected) > 0


SMALL_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


def _generate_companies(count: int, prefix: str = "S") -> list[dict]:
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 12)) for _ in range(count)]
    return [
        {"symbol": f"{prefix}{n}", SUMMARY_COLUMN: text} for n, text in enumerate(texts)
    ]
