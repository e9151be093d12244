"""Tests for geocoder response parsing, the lookup budget and cache maintenance."""

import random

import pytest

from stakemap.operators import geocoding
from stakemap.operators.cache_upkeep import fuzzy_match_locations
from stakemap.operators.repeated_runs import schedule_runs
from stakemap.plans import location_cache
from stakemap.queries.geocoding import RESOLVE_COORDINATES_SQL, geocode_repeated_runs
from tests.support import (
    assert_same_rows,
    make_timestamp,
    column,
    make_geocoder_response,
    make_holdings,
    run_sql,
    make_table,
)

CITIES_SCHEMA = "city string, state string, country string, total_marketcap double, full_location string"
RESPONSES_SCHEMA = "full_location string, outcome string, lat double, lon double"


def _make_cities(spark, labels):
    return make_table(
        spark,
        CITIES_SCHEMA,
        [(label, None, None, -n, label) for n, label in enumerate(labels)],
    )


def test_parse_responses_classifies_outcomes(spark):
    # Synthetic responses, most of them deliberately malformed.
    valid_body = make_geocoder_response(1.5, 2)
    ok = [
        valid_body,
        valid_body.replace("]", ", 7]"),
        f"\n {valid_body}\t",
        valid_body.replace("1.5", "15e-1"),
    ]
    empty = ["{}", '{"results": [ ]}', '{"results": null}', '{"Results": [1]}']
    malformed = [
        None,
        "",
        "oops",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'results': []}",
    ]
    invalid_results = [
        '{"results": [{}]}',
        '{"results": "[]"}',
        '{"results": {}}',
        '{"results": [null]}',
    ]
    invalid_results += [
        make_geocoder_response("1.5", 2),
        make_geocoder_response(1.5, None),
        make_geocoder_response(True, 2),
        make_geocoder_response(float("nan"), 2),
    ]
    duplicate_key_prefix = '{"status": 1, "status": 2, '
    ok += [
        duplicate_key_prefix + valid_body[1:],
        valid_body.replace('"lat"', '"lat": 9, "lat"'),
    ]
    empty += [duplicate_key_prefix + '"results": []}']
    malformed += [
        duplicate_key_prefix + '"results": 5}',
        duplicate_key_prefix + valid_body[1:] + "}",
        duplicate_key_prefix + make_geocoder_response("1.5", 2)[1:],
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    cases = [
        *[(200, body, "ok", 1.5, 2.0) for body in ok],
        *[(200, body, "no_result", None, None) for body in empty],
        *[
            (200, body, "error", None, None)
            for body in [
                *malformed,
                *invalid_results,
                make_geocoder_response(1.5, 2)[:-1],
            ]
        ],
        (400, make_geocoder_response(1.5, 2), "error", None, None),
    ]
    responses = [(n, "A", make_timestamp(1), *case[:2]) for n, case in enumerate(cases)]
    parsed_df = geocoding.parse_responses(
        make_table(spark, "geocode_responses", responses)
    )
    assert_same_rows(
        parsed_df.select("response_id", "outcome", "lat", "lon"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_cache_misses_trims_only_requested_labels_and_skips_blanks(spark):
    cities_df = _make_cities(spark, [" \xa0", None, "\tHit\t", "Padded", ", , "])
    cache_df = make_table(
        spark,
        "location_cache",
        [{"full_location": label} for label in ("Hit", "Padded ", None)],
    )
    misses_df = geocoding.cache_misses(cities_df, cache_df)
    assert sorted(column(misses_df, "full_location")) == [", ,", "Padded"]


def test_empty_results_consume_budget_but_errors_do_not(spark):
    outcomes = ["error", "no_result", "ok", "error", "ok"]
    responses_df = make_table(spark, RESPONSES_SCHEMA, zip("abcde", outcomes))
    cache_df = make_table(spark, "location_cache", [{"full_location": "z"}])
    queue_df = geocoding.build_lookup_queue(
        _make_cities(spark, "abcdez"), cache_df, responses_df
    )
    for budget, lookup_count in {0: 0, 1: 2, 2: 3, 3: 5, None: 5}.items():
        statuses = column(
            geocoding.apply_budget(queue_df, budget).orderBy("rank_no"), "status"
        )
        assert statuses == [
            *outcomes[:lookup_count],
            *["deferred"] * (5 - lookup_count),
            "cached",
        ]


def test_refresh_deduplicates_lookups_and_hits_cache_on_rerun(spark, folder):
    responses_df = make_table(
        spark, RESPONSES_SCHEMA, [("a", "ok", 1, 2), ("b", "ok", 3, 4)]
    )
    cities_df = _make_cities(spark, "aab")
    for expected_report in [(0, 2, 0, 0, 0, 2), (2, 0, 0, 0, 0, 2)]:
        version = location_cache.refresh_cache(
            cities_df, responses_df, folder, budget=2
        )
        assert_same_rows(version.read("report"), [expected_report])
        assert sorted(column(version.read("locations"), "lat")) == [1.0, 3.0]


def _simulate_runs(queue: list[tuple[str, str]], budget: int) -> list[tuple[str, int]]:
    cached_labels, schedule = set(), []
    for run_no in range(1, len(queue) + 1):
        billable_lookups = [
            (index, label, status)
            for index, (label, status) in enumerate(queue)
            if label not in cached_labels and status != "error"
        ]
        new_entries = [
            (index, label)
            for index, label, status in billable_lookups[:budget]
            if status == "ok"
        ]
        schedule += [(str(index), run_no) for index, _ in new_entries]
        cached_labels |= {label for _, label in new_entries}
    return schedule


@pytest.mark.parametrize(
    "budget, empty_share, length",
    [(1, 0, 17), (4, 0, 200), (12, 0.1, 300), (3, 1, 9), (0, 0, 5)],
)
def test_scheduled_runs_match_sequential_simulation(spark, budget, empty_share, length):
    rng = random.Random(budget)
    weights = [1 - empty_share, empty_share, 0.2]
    outcomes = rng.choices(["ok", "no_result", "error"], weights, k=length)
    # Create duplicates by giving many locations the label of a recent queue entry.
    labels = [max(index - rng.choice([0, 0, 1, 2, 7]), 0) for index in range(length)]
    queue = [(f"label {label}", outcomes[label]) for label in labels]
    lookups_df = make_table(
        spark,
        f"{CITIES_SCHEMA}, status string, lat double, lon double",
        [
            (str(index), None, None, -index, *lookup, 1, 2)
            for index, lookup in enumerate(queue)
        ],
    )
    scheduled_df = schedule_runs(lookups_df, budget).select("city", "run_no")
    assert_same_rows(scheduled_df, _simulate_runs(queue, budget))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_repeated_runs_query_matches_sequential_simulation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    misses = run_sql(f"{RESOLVE_COORDINATES_SQL} ORDER BY rank_no", data_dir)
    schedule = _simulate_runs(
        [(miss["full_location"], miss.pop("status")) for miss in misses], 50
    )
    expected = [{**misses[int(index)], "run_no": run_no} for index, run_no in schedule]
    assert_same_rows(geocode_repeated_runs(spark, data_dir), expected)


def test_cache_compaction_preserves_appended_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(location_cache, "MAX_APPENDS", 1)
    location_cache.save_cache(
        make_table(spark, "location_cache", [{"city": "A"}]), folder
    )
    for city in "BCD":
        location_cache.append_to_cache(
            make_table(spark, "location_cache", [{"city": city}]), folder
        )
    assert sorted(column(location_cache.load_cache(spark, folder), "city")) == list(
        "ABCD"
    )
    assert len(location_cache.cache_store(spark, folder).since("locations")) == 2


def _edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = _edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        _edit_distance(left[1:], right) + 1,
        _edit_distance(left, right[1:]) + 1,
    )


def test_fuzzy_matching_agrees_with_reference_edit_distance(spark):
    rng = random.Random(4)

    def make_random_location():
        city = "".join(rng.choices("abB🌿c \xa0", k=rng.randint(1, 4)))
        return (
            city,
            rng.choice([None, "kv", " KV", " "]),
            rng.choice([None, "Veldoria"]),
        )

    def normalize(location):
        return [part and part.strip().lower() for part in location]

    cached = {make_random_location() for _ in range(60)}
    requested = {make_random_location() for _ in range(200)}
    expected = []
    for location in requested - cached:
        candidates = [
            (_edit_distance(normalize(location)[0], normalize(candidate)[0]), candidate)
            for candidate in cached
            if normalize(location)[1:] == normalize(candidate)[1:]
        ]
        distance, best_match = min(
            candidates, key=lambda c: (c[0], [part or "" for part in c[1]])
        )
        if distance <= 1:
            expected.append((*location, *best_match, distance, 1.0, 2.0))

    cache_rows = [
        (*location, None, lat, 2) for location in cached for lat in (1, 3, -91)
    ]
    holding_rows = [
        dict(zip(("city", "state", "country"), location)) for location in requested
    ]
    matches_df = fuzzy_match_locations(
        make_holdings(spark, [*holding_rows, {}]),
        make_table(spark, "location_cache", cache_rows),
    )
    assert {row[6] for row in expected} == {0, 1}
    assert_same_rows(matches_df, expected)
