"""Tests for classifying captures by the list entries valid at fetch time. All sites are fake."""

import random
from datetime import UTC, datetime, timedelta

from farecraft.llm import url_lists
from tests.llm import corpus
from tests.support import assert_same_rows

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"


def at(minutes: int | None) -> datetime | None:
    return (
        None
        if minutes is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)
    )


def create_entries_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row[:3], *map(at, row[3:])) for row in rows], ENTRY_SCHEMA
    )


def create_captures_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(url, at(fetched_at)) for url, fetched_at, *_ in rows],
        "url string, fetched_at timestamp",
    )


def compute_expected_verdict(
    history: list[tuple], host: str, path: str, fetched_at: int
) -> str:
    """Return the verdict for a URL by replaying every list's history up to the fetch time."""
    state, matches = {}, []
    for list_name, pattern, action, listed_at, expires_at in sorted(
        history, key=lambda entry: entry[3]
    ):
        if listed_at <= fetched_at:
            state[list_name, pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    for (_, pattern), action in state.items():
        domain, _, prefix = f"{pattern}/".partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"/{prefix}")
        ):
            matches.append((domain.count("."), prefix.count("/"), action))
    return max(matches, default=["unlisted"])[-1]


def test_verdicts_match_list_history_replay(spark):
    rng = random.Random(0)
    paths = ["", "/a", "/a/b", "/ab", "/c"]
    hosts = [
        "hot.example",
        "www.hot.example",
        "a.www.hot.example",
        "shot.example",
        "example",
    ]
    history = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(url_lists.ACTIONS),
        )
        + (listed_at, rng.choice([None, listed_at + rng.randint(0, 30)]))
        for listed_at in rng.sample(range(200), 90)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(-5, 220)) for _ in range(900)
    ]
    captures_df = create_captures_df(
        spark,
        [
            (f"https://{host}{path}?q=/a", fetched_at)
            for host, path, fetched_at in captures
        ],
    )
    classified_df = url_lists.classify_captures(
        captures_df, create_entries_df(spark, history)
    )
    expected = [
        (f"https://{h}{p}?q=/a", at(t), compute_expected_verdict(history, h, p, t))
        for h, p, t in captures
    ]
    assert {verdict for *_, verdict in expected} == {"allow", "block", "unlisted"}
    assert_same_rows(classified_df.select("url", "fetched_at", "verdict"), expected)
    assert corpus.is_jvm_only_plan(classified_df)


def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    history = [
        ("x", "Bad.example.", "block", 0, None),
        ("x", "bad.example", "block", 0, 3),
        ("x", "bad.example", "allow", 0, None),
        ("x", "http://bad.example/", "remove", 50, None),
        ("x", "bad.example", "ALLOW", 90, 95),
        (None, "bad.example/a%20b", "block", 1, None),
        *[("x", None, "block", 1, None), ("x", "a.example", None, 1, None)],
        *[
            ("x", "a.example", "ponder", 1, None),
            ("x", "a.example", "block", None, None),
        ],
    ]
    assert_same_rows(
        url_lists.build_validity_intervals(create_entries_df(spark, history * 2)),
        [
            ("x", "bad.example", "block", at(0), at(50)),
            ("x", "bad.example", "allow", at(90), at(95)),
            ("", "bad.example/a b", "block", at(1), None),
        ],
    )


def test_classifies_malformed_and_obfuscated_urls(spark):
    cases = [
        ("HTTP://user:word@WWW.Bad.Example.:8080/%61//x#y", 5, "block"),
        ("bad.example\\a", 5, "block"),
        (f"https://{'sub.' * 3000}bad.example/a{'/deep' * 3000}", 5, "block"),
        *[("https://bad.example/a/100%", 0, "block")] * 2,
        ("http://[::1]:80/", 5, "block"),
        ("https://bad.example/a", 10, "unlisted"),
        ("https://bad.example@good.example/a", 5, "unlisted"),
        ("https://bad.example/a", None, "undated"),
        *((url, 5, "invalid_url") for url in (None, "", "not a url", "https:///a")),
    ]
    entries_df = create_entries_df(
        spark,
        [("x", "bad.example/a", "block", 0, 10), ("x", "[::1]", "block", 0, None)],
    )
    captures_df = corpus.with_conflicting_columns(
        create_captures_df(spark, cases), "verdict", "pattern"
    )
    classified_rows = corpus.collect_rows(
        url_lists.classify_captures(captures_df, entries_df)
    )
    assert corpus.preserves_conflicting_columns(classified_rows)
    expected = [(url, at(fetched_at), verdict) for url, fetched_at, verdict in cases]
    assert_same_rows(
        [(row["url"], row["fetched_at"], row["verdict"]) for row in classified_rows],
        expected,
    )
    filtered_df = url_lists.drop_blocked_captures(captures_df, entries_df)
    assert filtered_df.columns == captures_df.columns and filtered_df.count() == 7


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = create_captures_df(spark, [("a.example", 0)])
    entries_df = create_entries_df(spark, []).drop("expires_at")
    assert (
        url_lists.classify_captures(captures_df, entries_df).first().verdict
        == "unlisted"
    )
    assert url_lists.classify_captures(captures_df.limit(0), entries_df).count() == 0
