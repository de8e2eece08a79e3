"""Weights of labels and assignees against a direct solution."""

from __future__ import annotations

import math

import numpy as np
import pytest

from issuelens.operators import ridge
from issuelens.plans import planning
from issuelens.sources import tables


def solved(rows, penalty=1.0):
    """Base, weights and counts by solving the dense equations."""
    names = sorted({f for own, _ in rows for f in own})
    x = np.array([[1.0, *(f in own for f in names)] for own, _ in rows])
    y = np.array([v for _, v in rows])
    cost = penalty * np.eye(x.shape[1])
    cost[0, 0] = 0
    found = np.linalg.solve(x.T @ x + cost, x.T @ y)
    return found[0], dict(zip(names, found[1:])), dict(zip(names, x[:, 1:].sum(0)))


def test_weights_of_archived_issues_equal_a_direct_solution(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = []
        for r in {r.number: r for r in tables.issue_archive(spark, f"{data_root}/{folder}").collect()}.values():
            if r.state == "closed" and r.closed_at is not None and r.closed_at >= r.created_at:
                own = {("label", x.name) for x in r.labels or [] if x.name is not None}
                if r.assignee and r.assignee.login is not None:
                    own.add(("assignee", r.assignee.login))
                rows.append((own, math.log(1 + (r.closed_at - r.created_at).total_seconds() / 86400)))
        base, weights, counts = solved(rows)
        found = {(r.kind, r.name): r for r in planning.close_time_factors(spark, f"{data_root}/{folder}").collect()}
        assert len(found) == len(weights) + 1
        assert found["base", None].times == pytest.approx(math.exp(base), rel=1e-7) and found["base", None].issues == len(rows)
        for f, w in weights.items():
            assert found[f].times == pytest.approx(math.exp(w), rel=1e-7) and found[f].issues == counts[f]


def test_rows_without_factors_and_no_rows(spark):
    kind = "f array<string>, v double"
    plain = ridge.fit(spark.createDataFrame([([], 1.0), ([], 3.0)], kind), "f", "v")
    assert (plain.base, plain.rows, plain.weights.count()) == (2.0, 2, 0)
    everywhere = ridge.fit(spark.createDataFrame([(["a"], 1.0), (["a"], 3.0)], kind), "f", "v")  # as good as the base itself
    assert everywhere.base == pytest.approx(2) and everywhere.weights.first().weight == pytest.approx(0)
    nothing = ridge.fit(spark.createDataFrame([], kind), "f", "v")
    assert nothing.base is None and nothing.weights.count() == 0
