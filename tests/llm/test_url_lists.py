"""Tests for point-in-time URL filtering against a changelog replay. All hosts are synthetic."""

import random

from stakemap.llm.url_lists import (
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import (
    collect_by_key,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_timestamp, column

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Bad.example", "block", make_timestamp(1), None),
        ("a", "https://bad.example/", "remove", make_timestamp(1, 5), None),
        ("a", "*.bad.example", "allow", make_timestamp(3), None),
        ("a", "bad.example", "block", make_timestamp(3), make_timestamp(4)),
        ("a", "bad.example", "block", make_timestamp(3), make_timestamp(5)),
        ("a", "bad.example", "allow", make_timestamp(9), None),
        ("a", "bad.example", "allow", make_timestamp(9), None),
        (None, "bad.example//Ads/", "block", make_timestamp(2), None),
        ("a", "never.example", "block", make_timestamp(2), make_timestamp(2)),
        ("a", None, "block", make_timestamp(1), None),
        ("a", "bad.example", "typo", make_timestamp(20), None),
        ("a", "bad.example", None, make_timestamp(20), None),
        ("a", "bad.example", "block", None, None),
    ]
    expected = [
        ("a", "bad.example", "block", make_timestamp(1), make_timestamp(1, 5)),
        ("a", "bad.example", "block", make_timestamp(3), make_timestamp(5)),
        ("a", "bad.example", "allow", make_timestamp(9), None),
        (None, "bad.example/Ads", "block", make_timestamp(2), None),
    ]
    assert_same_rows(
        build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries)), expected
    )


def test_blocked_flags_match_changelog_replay(spark, like_a_cluster):
    rng = random.Random(0)
    hosts = ["a.example", "www.a.example", "ba.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    actions = ["remove", "allow", "block"]

    def generate_timestamp():
        return make_timestamp(
            rng.randrange(1, 5), rng.choice([0, 0.01, 0.02, 0.5, 23.99])
        )

    changelog = [
        (rng.choice("pq"), rng.choice(hosts), rng.choice(paths), rng.choice(actions))
        + (generate_timestamp(), rng.choice([make_timestamp(99), generate_timestamp()]))
        for _ in range(250)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), generate_timestamp()) for _ in range(300)
    ]

    def get_active_rules(host, path, fetched_at):
        latest_entries = {}
        for entry in sorted(
            changelog, key=lambda entry: (entry[4], actions.index(entry[3]), entry[5])
        ):
            matches_url = f".{host}".endswith(f".{entry[1]}") and f"{path}/".startswith(
                f"{entry[2]}/"
            )
            if matches_url and entry[4] <= fetched_at:
                latest_entries[entry[:3]] = entry
        active_rules = [
            entry
            for entry in latest_entries.values()
            if entry[3] != "remove" and fetched_at < entry[5]
        ]
        return sorted(
            active_rules, key=lambda e: (-len(e[1]), -len(e[2]), e[3] == "allow", e[0])
        )

    entries_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [(name, host + path, *rest) for name, host, path, *rest in changelog],
    )
    captures = [
        (n, f"http://{host}{path}?q", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    flagged_df = flag_blocked_captures(
        make_df(spark, CAPTURES_SCHEMA, captures), entries_df
    )
    assert not any(
        node in get_physical_plan(flagged_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )
    rows = collect_by_key(flagged_df, "page_id")
    for page_id, fetch in enumerate(fetches):
        row, active_rules = rows[page_id], get_active_rules(*fetch)
        assert row["n_active"] == len(active_rules)
        assert row["blocked"] == any(entry[3] == "block" for entry in active_rules[:1])
        for name, host, path, _, valid_from, _ in active_rules[:1]:
            assert (row["list_name"], row["rule"], row["valid_from"]) == (
                name,
                host + path,
                valid_from,
            )


def test_handles_edge_case_captures_and_conflicting_columns(spark):
    blocked_urls = ["HTTPS://me@Sub.BAD.example.:8080/a#b", "bad.example"]
    blocked_urls += ["//bad.example" + "/a" * 50_000]
    allowed_urls = [
        None,
        "",
        "http://bad.example.org",
        "http://ok.example/?bad.example",
        "http://[::1]/",
    ]
    rows = [
        (n, url, make_timestamp(2)) for n, url in enumerate(blocked_urls + allowed_urls)
    ]
    rows += [(9, "bad.example", None)] * 2
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, rows), "blocked", "rule", "row", "_right_url"
    )
    entries_df = make_df(
        spark, ENTRIES_SCHEMA, [("a", "bad.example", "block", make_timestamp(1), None)]
    ).drop("expires_at")
    allowed_df = drop_blocked(captures_df, entries_df)
    assert_same_rows(allowed_df, captures_df.where("page_id >= 3"))
    assert flag_blocked_captures(captures_df, entries_df).columns.count("blocked") == 1


def test_urls_are_normalized_before_rule_matching(spark):
    patterns = [
        "bad.example",
        "a.example/ads",
        "a.example/caf%C3%A9",
        "a.example/c++/x%2Fy",
    ]
    blocked_urls = [
        "b%61d%2Eexample",
        "http://bad.example\\@a.example/",
        "a.example/%41/../%61ds",
    ]
    blocked_urls += [
        "a.example/./x/%2e%2E/../ads/",
        "a.example/café",
        "a.example/c++/x%2Fy/100%",
    ]
    allowed_urls = [
        "a.example/ads/..",
        "a.example/%2561ds",
        "a.example/c++/x/y",
        "a.example/%zz%ff%",
        None,
    ]
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(0, url, make_timestamp(2)) for url in blocked_urls + allowed_urls],
    )
    entries_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [("a", pattern, "block", make_timestamp(1)) for pattern in patterns],
    )
    expected = [(url, url in blocked_urls) for url in blocked_urls + allowed_urls]
    assert_same_rows(
        flag_blocked_captures(captures_df, entries_df).select("url", "blocked"),
        expected,
    )


def test_handles_empty_inputs(spark):
    captures_df = make_df(spark, CAPTURES_SCHEMA, [(1, "a.example", make_timestamp(1))])
    entries_df = make_df(spark, ENTRIES_SCHEMA, [])
    assert column(flag_blocked_captures(captures_df, entries_df), "blocked") == [False]
    assert flag_blocked_captures(captures_df.limit(0), entries_df).count() == 0
