"""Tests for streaming jobs: duplicates and late data across batches, and crash recovery."""

from datetime import date
from functools import partial, partialmethod
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stakemap.operators import live_reports
from stakemap.plans.current_holdings import CurrentHoldings, merge_by_month
from stakemap.plans.location_cache import load_cache, save_cache
from stakemap.schemas import CSV_HEADERS, REQUIRED_COLUMNS, TABLE_SCHEMAS
from stakemap.sources.growing import read_appended
from stakemap.sources.store import Version
from stakemap.streaming import deliveries, geocoder, updates
from stakemap.streaming.runner import read_inbox
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    column,
    make_geocoder_response,
    make_holdings,
    settings,
    make_table,
)


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run two batches, injecting a failure just after the first commit and before the second."""
    inbox = tmp_path / "inbox"
    file_ids = count()
    original_commit = Version.commit
    inbox.mkdir()

    def fail_on_commit(version, after_commit):
        is_test_batch = version.tag and version.path.startswith(str(tmp_path))
        if after_commit or not is_test_batch:
            original_commit(version)
        if is_test_batch:
            raise InterruptedError("stopped for the test")
        return version

    def run(table_name, job, *batches):
        for rows, after_commit in zip(batches, (True, False), strict=True):
            batch_path = inbox / f"{next(file_ids)}.parquet"
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[table_name], rows), batch_path
            )
            with monkeypatch.context() as patch:
                patch.setattr(
                    Version, "commit", partialmethod(fail_on_commit, after_commit)
                )
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    job(read_inbox(spark, str(inbox), table_name)).awaitTermination()
        job(read_inbox(spark, str(inbox), table_name)).awaitTermination()

    return run


def update(update_id, symbol, changed_at, op="upsert", delay=0, **values):
    timestamps = {
        "changed_at": make_timestamp(*changed_at),
        "received_at": make_timestamp(changed_at[0], changed_at[1] + delay),
    }
    string_values = {name: str(value) for name, value in values.items()}
    return {
        "update_id": update_id,
        "op": op,
        "symbol": symbol,
        **timestamps,
        **string_values,
    }


def test_each_file_is_processed_exactly_once(spark, folder, run_with_stops):
    header = ",".join(CSV_HEADERS[name] for name in REQUIRED_COLUMNS)
    valid_file = (
        1,
        "a",
        make_timestamp(1),
        f"{header}\nA,,,,X,,,,,,0.5\nA,,,,X,,,,,,0.25",
    )
    invalid_files = [
        (2, "b", make_timestamp(1), f'{header}\nB\n"cut'),
        (3, "c", make_timestamp(1), "Symbol\nC"),
    ]
    job = partial(deliveries.transform_files, folder=folder)
    run_with_stops(
        "holding_files", job, [valid_file, valid_file], [valid_file, *invalid_files]
    )
    store = deliveries.get_deliveries_store(spark, folder)
    summaries = read_appended(store, "country_summary")
    assert_same_rows(summaries, [(1, "X", 0.75, 2), (2, None, 0.0, 1)])
    assert column(read_appended(store, "quarantine"), "file_id") == [2]
    assert column(read_appended(store, "refused"), "file_id") == [3]


def test_each_upsert_is_enriched_exactly_once(spark, folder, run_with_stops):
    first_update = update(1, "A", (90, 0), city="Hub", weight=0.5)
    later_updates = [
        update(2, "B", (1, 0)),
        update(3, "NA", (1, 0)),
        update(4, "A", (1, 0), "delete"),
    ]
    cache = make_table(spark, "location_cache", [("Hub", None, None, "Hub, ,", 1, 2)])
    job = partial(updates.enrich_updates, cache=cache, folder=folder)
    run_with_stops(
        "holding_updates",
        job,
        [first_update, first_update],
        [first_update, *later_updates],
    )
    store = updates.get_enriched_store(spark, folder)
    enriched = read_appended(store, "enriched").select(
        "update_id", "weightpercent", "lat"
    )
    assert_same_rows(enriched, [(1, 50.0, 1.0), (2, None, None)])
    assert column(read_appended(store, "quarantine"), "update_id") == [3]


def test_late_update_does_not_overwrite_newer_upsert_or_delete(
    spark, folder, run_with_stops
):
    snapshot = make_holdings(
        spark, [{"symbol": symbol, "country": "X", "weight": 1} for symbol in "ABC"]
    )
    current = CurrentHoldings.start_from(snapshot, folder)
    newer_updates = [
        update(1, "A", (5, 0), "delete"),
        update(2, "B", (5, 0), country="Y", weight=2),
    ]
    late_updates = [
        update(3, "A", (4, 0)),
        update(4, "B", (4, 0)),
        update(5, "D", (1, 0), weight=4),
    ]
    job = partial(
        updates.merge_updates, table=current, reports=[live_reports.country_summary()]
    )
    run_with_stops("holding_updates", job, newer_updates, late_updates)
    latest_updates = current.read().select("symbol", "update_id")
    assert_same_rows(latest_updates, [("B", 2), ("C", None), ("D", 5)])
    summary = current.store.read("country_summary")
    assert_same_rows(summary, [("X", 1.0, 1), ("Y", 2.0, 1), (None, 4.0, 1)])


def test_month_is_remerged_only_if_it_has_new_updates(spark, folder):
    snapshot = make_holdings(spark, [{"symbol": "A", "country": "X", "weight": 1}])
    january = [
        update(1, "A", (31, 23.5), country="Y", weight=2),
        update(2, "B", (31, 23.9)),
    ]
    received_in_february = update(3, "A", (31, 23), "delete", delay=1)
    for rows in (january[:1], january, [*january, received_in_february]):
        summaries = merge_by_month(
            snapshot, make_table(spark, "holding_updates", rows), folder
        )
    countries = [("Y", 2.0, 1), (None, 0.0, 1)]
    assert_same_rows(
        summaries, [(date(2024, n, 1), *row) for n in (1, 2) for row in countries]
    )
    assert len(list(CurrentHoldings(spark, f"{folder}/monthly").store.versions())) == 4


def test_changed_month_and_all_later_months_are_replayed(spark, folder):
    snapshot = make_holdings(spark, [{"symbol": "A", "country": "X", "weight": 1}])
    initial_updates = [
        update(1, "B", (5, 0), country="X"),
        update(2, "A", (40, 0), country="Y", weight=1),
    ]
    for rows in (
        initial_updates,
        [*initial_updates, update(3, "C", (6, 0), country="Z")],
    ):
        summaries = merge_by_month(
            snapshot, make_table(spark, "holding_updates", rows), folder
        )
    months = {
        1: [("X", 1.0, 2), ("Z", 0.0, 1)],
        2: [("X", 0.0, 1), ("Y", 1.0, 1), ("Z", 0.0, 1)],
    }
    assert_same_rows(
        summaries, [(date(2024, n, 1), *row) for n in months for row in months[n]]
    )


def test_merge_reads_only_affected_buckets(spark, folder):
    rows = [{"symbol": f"S{n}", "city": f"C{n}", "marketcap": n} for n in range(80)]
    current = CurrentHoldings.start_from(
        make_holdings(spark, rows), folder, bucket_rows=10
    )
    reports = [live_reports.top_cities(make_table(spark, "location_cache", []), n=2)]
    current.merge(make_table(spark, "holding_updates", []), reports=reports)

    affected_buckets = spark.sql(
        "SELECT pmod(xxhash64('S79'), 8), pmod(xxhash64('C79'), 8)"
    ).first()
    unaffected_files = [
        file
        for name, bucket in zip(("start", "top_cities_terms"), affected_buckets)
        for file in Path(folder).glob(f"current/*/{name}/*/*.parquet")
        if not file.parent.name.endswith(f"={bucket}")
    ]
    assert len(unaffected_files) == 14
    for file in unaffected_files:
        file.write_text("made unreadable for the test")
    top_holding_delete = make_table(
        spark, "holding_updates", [update(1, "S79", (1, 0), "delete")]
    )
    version = CurrentHoldings(spark, folder).merge(top_holding_delete, reports=reports)
    assert_same_rows(
        version.read("top_cities").select("rank_no", "city"), [(1, "C78"), (2, "C77")]
    )


def test_streaming_join_splits_skewed_city_across_tasks(
    spark, tmp_path, folder, like_a_cluster
):
    rows = [
        update(n, f"S{n}", (1, 0), city="Hub" if n % 3 == 0 else n) for n in range(9000)
    ]
    (inbox := tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["holding_updates"], rows), inbox / "0.parquet"
    )
    cache = make_table(spark, "location_cache", [("Hub", None, None, "Hub, ,", 1, 2)])
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, skew_join_settings):
        stream = read_inbox(spark, str(inbox), "holding_updates")
        updates.enrich_updates(stream, cache, folder).awaitTermination()
    skewed_df = read_appended(
        updates.get_enriched_store(spark, folder), "enriched"
    ).where("lat = 1")
    rows_per_task = column(skewed_df.groupBy("_metadata.file_name").count(), "count")
    assert sum(rows_per_task) == 3000 and len(rows_per_task) > 1


def test_daily_prices_are_aggregated_across_batches(spark, folder, run_with_stops):
    noon_update = update(1, "A", (1, 12), currentprice=5)
    future_update = update(2, "A", (99, 0), currentprice=7)
    second_batch = [
        noon_update,
        update(3, "A", (1, 0), delay=24, currentprice=9),
        update(4, "A", (1, 23), delay=24.001, currentprice=1),
    ]
    job = partial(updates.daily_prices, folder=folder)
    run_with_stops("holding_updates", job, [noon_update, future_update], second_batch)
    assert_same_rows(
        updates.load_daily_prices(spark, folder),
        [
            ("A", make_timestamp(1).date(), 9.0, 9.0, 5.0, 5.0, 2),
            ("A", make_timestamp(99).date(), 7.0, 7.0, 7.0, 7.0, 1),
        ],
    )
    assert column(
        read_appended(updates.get_prices_store(spark, folder), "late"), "update_id"
    ) == [4]


def test_caches_first_valid_response_per_location(spark, folder, run_with_stops):
    save_cache(
        make_table(spark, "location_cache", [("Old", None, None, "Old, ,")]), folder
    )
    holdings = make_holdings(
        spark, [{"city": city} for city in ("A", " A", "B", "Old")]
    )
    responses = [
        ("A", make_geocoder_response(1, 1)),
        ("B", "oops"),
        ("A", make_geocoder_response(2, 2)),
        ("B", make_geocoder_response(3, 3)),
    ]
    responses += [
        ("Old", make_geocoder_response(4, 4)),
        ("Unasked", make_geocoder_response(5, 5)),
    ]
    rows = [
        (n, f"{city}, ,", make_timestamp(1), 200, body)
        for n, (city, body) in enumerate(responses, 1)
    ]
    job = partial(geocoder.grow_cache, holdings=holdings, folder=folder)
    run_with_stops("geocode_responses", job, rows[:2], rows[2:])
    assert_same_rows(
        load_cache(spark, folder, with_response_id=True).select(
            "city", "lat", "response_id"
        ),
        [("Old", None, None), ("A", 1.0, 1), (" A", 1.0, 1), ("B", 3.0, 4)],
    )


def test_usage_counts_late_responses_by_event_date(spark, folder, run_with_stops):
    first_batch = [
        (1, "A", make_timestamp(1), 200, make_geocoder_response(1, 1)),
        (2, "A", make_timestamp(50), 500, None),
    ]
    late_batch = [
        (3, "A", make_timestamp(1, 23), 200, "{}"),
        (4, "B", make_timestamp(1), 500, None),
    ]
    job = partial(geocoder.track_usage, folder=folder, budget=1)
    run_with_stops("geocode_responses", job, first_batch, late_batch)
    assert_same_rows(
        geocoder.get_usage_store(spark, folder).read("usage"),
        [
            (make_timestamp(1).date(), 1, 1, 1, 2, 2, True),
            (make_timestamp(50).date(), 0, 0, 1, 0, 1, False),
        ],
    )
