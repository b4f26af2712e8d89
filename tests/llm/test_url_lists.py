"""Tests for point-in-time URL list lookups against a replay of entries. All hosts are fictional."""

from callsift.functions.times import EPOCH
from callsift.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from callsift.operators import lookup
from tests.builders import at, to_multiset, collect_sorted
from tests.llm.corpora import with_conflicting_columns

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_at timestamp_ntz, "
    "expires_at timestamp_ntz"
)
SECONDS_PER_DAY = 86400


def test_builds_validity_intervals_from_entries(table):
    entries = [
        ("a", "HTTP://Bad.test./", "block", at(0), None),
        ("a", "bad.test", "remove", at(10), None),
        ("a", "bad.test", "remove", at(SECONDS_PER_DAY), None),
        ("a", "bad.test", "block", at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY)),
        ("a", "bad.test", "block", at(SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY)),
        ("a", "bad.test", "allow", at(3 * SECONDS_PER_DAY), at(4 * SECONDS_PER_DAY)),
        (None, "bad.test/x/", "block", at(5), None),
        (None, "bad.test/x/", "block", at(5), None),
        ("b", "expired.test", "block", at(5), at(5)),
        *[("c", pattern, "block", at(0), None) for pattern in (None, "", "/path")],
        *[("c", "c.test", action, at(0), None) for action in (None, "ban")],
        ("c", "c.test", "block", None, None),
    ]
    assert to_multiset(
        build_validity_intervals(
            with_conflicting_columns(table(entries, ENTRIES_SCHEMA))
        )
    ) == to_multiset(
        [
            ("a", "bad.test", "block", at(0), at(10)),
            ("a", "bad.test", "block", at(SECONDS_PER_DAY), at(3 * SECONDS_PER_DAY)),
            (
                "a",
                "bad.test",
                "allow",
                at(3 * SECONDS_PER_DAY),
                at(4 * SECONDS_PER_DAY),
            ),
            (None, "bad.test/x", "block", at(5), None),
        ]
    )


def test_url_parsing_matches_browser_behaviour(table):
    expected_blocked = {
        "https://bad.test": True,
        " HTTP://user:pw@WWW.Bad.Test.:8080/a?b#c": True,
        "bad.test:80/a": True,
        "//" + "a." * 20_000 + "bad.test" + "/b" * 20_000: True,
        "https://notbad.test/": False,
        "https://bad.test.good.test/": False,
        "https://bad.test@good.test/?u=bad.test": False,
        "https://bad.test\\@good.test/": True,
        "http://[::1]:80/": True,
        "https://good.test/ads": True,
        "https://good.test//./x/../%61ds/1?x": True,
        "https://good.test/ads/100%": True,
        "https://good.test/adsl": False,
        "https://good.test/Ads": False,
        "": False,
        None: False,
    }
    entries = [
        ("l", pattern, "block", at(0), None)
        for pattern in ("bad.test", "good.test/ads", "[::1]")
    ]
    captures = table(
        [(n, url, at(0)) for n, url in enumerate(expected_blocked)], CAPTURES_SCHEMA
    )
    result_df = apply_url_lists(
        with_conflicting_columns(captures), table(entries, ENTRIES_SCHEMA)
    )
    assert collect_sorted(result_df, "page_id", "blocked") == list(
        expected_blocked.values()
    )


def lookup_entry_as_of(entries, url, timestamp):
    latest_entries = {}
    for list_name, pattern, action, listed_at, expires_at in sorted(
        entries, key=lambda entry: entry[3]
    ):
        if timestamp is not None and listed_at <= timestamp:
            latest_entries[list_name, pattern] = action, expires_at
    active_entries = []
    for (list_name, pattern), (action, expires_at) in latest_entries.items():
        (host, _, path), (url_host, _, url_path) = pattern.partition(
            "/"
        ), url.partition("/")
        matches_url = f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        if (
            matches_url
            and action != "remove"
            and (expires_at is None or timestamp < expires_at)
        ):
            active_entries.append(
                (-len(host), -len(path), action != "block", list_name, pattern, action)
            )
    return min(active_entries)[3:] if active_entries else (None, None, None)


def test_captures_match_entries_active_at_fetch_time(table, rng, monkeypatch):
    patterns = ["s.test", "w.s.test", "s.test/a", "s.test/a/b", "o.test"]
    timestamps = sorted(
        {at(rng.choice([-1, 1]) * int(1.5**n) // 10, n) for n in range(62)}
        | {EPOCH, at(0, -1)}
    )
    entries = [
        (
            list_name,
            pattern,
            rng.choice(ACTIONS),
            listed_at,
            rng.choice([None, rng.choice(timestamps)]),
        )
        for list_name in "xy"
        for pattern in patterns
        for listed_at in rng.sample(timestamps, 15)
    ]
    urls = [
        "s.test/",
        "w.s.test/a/b",
        "s.test/a/c",
        "v.s.test/a/b/c",
        "o.test/a",
        "free.test/",
    ]
    rows = [
        (None, url, timestamp) for url in urls for timestamp in [*timestamps, None]
    ] * 2
    expected = to_multiset(
        (url, timestamp, *lookup_entry_as_of(entries, url, timestamp))
        for _, url, timestamp in rows
    )
    for limit in lookup.BROADCAST_LIMIT_BYTES, -1:
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
        result_df = apply_url_lists(
            table(rows, CAPTURES_SCHEMA), table(entries, ENTRIES_SCHEMA)
        )
        assert (
            to_multiset(
                result_df.select("url", "fetched_at", "list_name", "target", "action")
            )
            == expected
        )


def test_empty_tables(table):
    captures = table([(1, "https://a.test/", at(0))], CAPTURES_SCHEMA)
    assert to_multiset(
        apply_url_lists(captures, table([], ENTRIES_SCHEMA)).select("blocked")
    ) == {(False,): 1}
    entries = table([("l", "a.test", "block", at(0), None)], ENTRIES_SCHEMA)
    assert apply_url_lists(table([], CAPTURES_SCHEMA), entries).isEmpty()
