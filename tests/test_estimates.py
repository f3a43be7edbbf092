"""Compare approximate aggregates with exact results, using enough synthetic rows to make the sketches lossy."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from issuemill.analytics import queries
from tests.builders import comment, issue, loaded, user, write_dataset
from tests.comparison import tuples

MALFORMED_ROWS = [None, "[]", comment(None, 1, user=None, issue_url=None), issue(None)]


def test_distinct_commenters_are_within_five_percent_after_merging_two_loads(
    spark, warehouse, tmp_path
):
    rng = Random(1)
    events = [
        (rng.choice("aab"), rng.choice([2023, 2024]), rng.randrange(30_000))
        for _ in range(40_000)
    ]
    events.append(("quiet", 2009, 1))
    for load_no, batch in enumerate([events[:25_000], events[15_000:]], start=1):
        rows = loaded(load_no, *MALFORMED_ROWS[:3]) + loaded(
            load_no, comment(1, 1), file="no-repository.json"
        )
        for repository, year, author in batch:
            payload = comment(
                1, 1, user=user(author), created_at=f"{year}-06-01T00:00:00Z"
            )
            rows += loaded(load_no, payload, file=f"raw/comments/{repository}/f.json")
        data_dir = write_dataset(tmp_path / str(load_no), bronze_comments=rows)
        estimates_df = queries.approx_distinct_commenters(
            spark, data_dir, warehouse.path
        )

    authors_by_group = defaultdict(set)
    for repository, year, author in events:
        group_keys = {
            "repository_year": (repository, year),
            "repository": (repository, None),
            "year": (None, year),
        }
        for grain, key in (group_keys | {"total": (None, None)}).items():
            authors_by_group[grain, *key].add(author)
    actual = {row[:3]: row.commenters for row in estimates_df.collect()}
    assert actual == pytest.approx(
        {key: len(authors) for key, authors in authors_by_group.items()}, rel=0.05
    )


def test_resolution_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(2)
    durations = {
        2023: sorted(int(rng.expovariate(1e-6)) - 50_000 for _ in range(60_000)),
        2024: [-5, 0, 0, 9],
    }
    intervals = [
        (datetime(year, 6, 1), timedelta(seconds=seconds))
        for year, values in durations.items()
        for seconds in values
    ]
    issues = [
        issue(
            issue_id,
            created_at=f"{start.isoformat()}Z",
            closed_at=f"{(start + duration).isoformat()}.9Z",
        )
        for issue_id, (start, duration) in enumerate(intervals)
    ]
    data_dir = write_dataset(
        tmp_path,
        bronze_issues=loaded(1, *issues, *issues[:9], issue(-1), *MALFORMED_ROWS),
    )
    rows = tuples(queries.approx_resolution_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [(2023, 60_000), (2024, 4)]
    for year, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(durations[year], estimate) + 1,
                bisect_right(durations[year], estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_heavy_hitters_have_no_false_negatives_or_false_positives(spark, tmp_path):
    total = 100_000
    skewed_keys = [1] * (total // 3) + [2] * 500 + [3] * 399
    keys = skewed_keys + list(range(10, 10 + total - len(skewed_keys) - 3))
    Random(3).shuffle(keys)
    rows = loaded(
        1, *(comment(None, key, user=user(key)) for key in keys), *MALFORMED_ROWS[:3]
    )
    actual = tuples(
        queries.approx_heavy_authors_threads(
            spark, write_dataset(tmp_path, bronze_comments=rows)
        )
    )
    assert [row[:2] for row in actual] == [
        ("author", "1"),
        ("author", "2"),
        ("thread", "u/1"),
        ("thread", "u/2"),
    ]
    exact_counts = Counter(keys)
    for _, key, estimate, total_rows in actual:
        assert total_rows == total
        assert estimate == pytest.approx(
            exact_counts[int(key.removeprefix("u/"))], abs=0.001 * total
        )


def test_estimates_on_empty_input(spark, empty_dir):
    assert tuples(queries.approx_distinct_commenters(spark, empty_dir)) == [
        ("total", None, None, 0)
    ]
    assert tuples(queries.approx_resolution_quantiles(spark, empty_dir)) == []
    assert tuples(queries.approx_heavy_authors_threads(spark, empty_dir)) == []
