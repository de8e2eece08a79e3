"""Common event sequences against all that there are."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from issuelens.plans import activity
from issuelens.sources import schemas

from .builders import ts


def test_common_sequences_equal_brute_force(spark):
    rng = random.Random(12)
    rows, histories = [], []
    for issue in range(60):
        own = rng.choices(["closed", "reopened", "labeled", "Closed"], weights=[5, 3, 2, 1], k=rng.randrange(1, 9))
        histories.append(own)
        ids = rng.sample(range(1000 * issue, 1000 * issue + 999), len(own))
        # Events at the same time go by id.
        times = sorted(rng.randrange(1, 5) for _ in own)
        for kind, (day, event) in zip(own, sorted(zip(times, ids))):
            rows.append((event, issue, kind, None, None, ts(1, day)))
    rng.shuffle(rows)
    counts = collections.Counter()
    for own in histories:
        counts.update({s for k in range(1, len(own) + 1) for s in itertools.combinations(own, k)})
    events = spark.createDataFrame(rows, schemas.ISSUE_EVENTS)
    for percent in (5, 1):
        found = activity.common_sequences(events, percent).collect()
        least = max(2, 60 * percent / 100)
        assert {tuple(r.sequence): r.issues for r in found} == {s: n for s, n in counts.items() if n >= least}
        assert all(r.length == len(r.sequence) and r.share == pytest.approx(r.issues / 60) for r in found)


def test_a_single_issue_or_none_shares_nothing(spark):
    one = spark.createDataFrame([(1, 1, "closed", None, None, ts(1, 1))], schemas.ISSUE_EVENTS)
    assert activity.common_sequences(one).count() == activity.common_sequences(one.limit(0)).count() == 0


def _contains(history, sequence) -> bool:
    rest = iter(history)
    return all(kind in rest for kind in sequence)


def test_a_shortened_history_contains_the_same_sequences():
    rng = random.Random(5)
    for longest in (0, 1, 2, 3, 4):
        for _ in range(40):
            own = rng.choices("abcd", weights=[20, 5, 2, 1], k=rng.randrange(60))
            short = activity.shortened(own, longest)
            for k in range(1, longest + 1):
                for sequence in itertools.product("abcd", repeat=k):
                    assert _contains(own, sequence) == _contains(short, sequence)
    assert len(activity.shortened(rng.choices("abcd", k=50_000), 4)) < 100


def test_a_busy_issue_is_shortened_and_counts_like_others(spark):
    rng = random.Random(8)
    kinds = ["closed", "reopened", "labeled", "locked"]
    histories = [rng.choices(kinds, k=rng.randrange(1, 6)) for _ in range(30)]
    # Two busy issues; one of them is locked only at the very end.
    histories += [rng.choices(kinds, k=900), [*rng.choices(kinds[:3], k=900), "locked"]]
    rows = [
        (1000 * issue + n, issue, kind, None, None, ts(1, 1 + n // 40))
        for issue, own in enumerate(histories) for n, kind in enumerate(own)]
    rng.shuffle(rows)
    events = spark.createDataFrame(rows, schemas.ISSUE_EVENTS)
    expected = {}
    for k in range(1, 6):
        for sequence in itertools.product(kinds, repeat=k):
            issues = sum(_contains(own, sequence) for own in histories)
            if issues >= 4:
                expected[sequence] = issues
    found = activity.common_sequences(events, percent=10, busy=100).collect()
    assert {tuple(r.sequence): r.issues for r in found} == expected
    sizes = events.groupBy("issue_number").count()
    kept = activity.issue_histories(events, sizes, longest=5, busy=100).collect()
    assert len(kept) == 32 and max(len(r.types) for r in kept if r.issue_number >= 30) < 200
    assert sorted(r.types for r in kept if r.issue_number < 30) == sorted(histories[:30])
    assert activity.common_sequences(events.where("issue_number = 31"), busy=100).count() == 0
