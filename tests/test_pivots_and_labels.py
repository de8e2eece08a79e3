"""Label folding, the part-type pivot and the label-by-state pivot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelens.functions.columns import fold_labels, normalize_label
from issuelens.operators.pivot import PivotNameCollision, dynamic_pivot
from issuelens.plans.boards import part_type_pivot
from issuelens.sources import schemas

SAMPLE = [(1, "A", 1), (2, "B", 1), (3, "A", 2), (4, "B", 2), (5, "A", 3), (6, "B", 3)]


def parts(spark, extra=()):
    return spark.createDataFrame(SAMPLE + list(extra), schemas.PRODUCT_PARTS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "names, expected",
    [(None, None), ([], None), (["bug"], " bug"), (["bug", "needs review"], " bug needs review"),
     ([None, "ui"], "  ui")],
)
def test_fold_labels(spark, names, expected):
    schema = T.StructType([T.StructField("labels", schemas.LABELS)])
    value = None if names is None else [{"name": n} for n in names]
    df = spark.createDataFrame([(value,)], schema)
    assert df.select(fold_labels("labels")).first()[0] == expected


def test_sample_pivot(spark):
    got = part_type_pivot(parts(spark))
    assert got.columns == ["product_id", "part_A_id", "part_B_id"]
    assert rows(got) == [(1, 1, 2), (2, 3, 4), (3, 5, 6)]


def test_larger_id_wins(spark):
    assert rows(part_type_pivot(parts(spark, [(7, "A", 1)])))[0] == (1, 7, 2)


def test_new_type_adds_column(spark):
    got = part_type_pivot(parts(spark, [(8, "C", 2)]))
    assert got.columns[-1] == "part_C_id"
    assert rows(got) == [(1, 1, 2, None), (2, 3, 4, 8), (3, 5, 6, None)]


def test_null_type_keeps_product_without_column(spark):
    got = part_type_pivot(parts(spark, [(9, None, 4)]))
    assert got.columns == ["product_id", "part_A_id", "part_B_id"]
    assert rows(got)[-1] == (4, None, None)


def test_colliding_names_rejected(spark):
    with pytest.raises(PivotNameCollision):
        part_type_pivot(parts(spark, [(10, "a", 1)]))


def test_repeated_rows_change_nothing(spark):
    assert rows(part_type_pivot(parts(spark, SAMPLE))) == rows(part_type_pivot(parts(spark)))


def test_no_values_gives_keys_only(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, 6)], schemas.PRODUCT_PARTS)
    got = dynamic_pivot(df, ["product_id"], "part_type", "part_id")
    assert got.columns == ["product_id"] and rows(got) == [(5,), (6,)]


def test_normalize_label(spark):
    df = spark.createDataFrame([(" Needs \t Review ",), ("bug ",), ("BUG",)], "name string")
    assert [r[0] for r in df.select(normalize_label("name")).collect()] == ["needs review", "bug", "bug"]


def test_label_state_pivot_counts(spark, medium_dir):
    from issuelens.plans.boards import current_labels, label_state_pivot

    got = label_state_pivot(spark, medium_dir)
    labelled = current_labels(spark.read.parquet(f"{medium_dir}/issue_dump.parquet")).select(
        "number", "state", normalize_label("label").alias("label")
    ).where(F.col("label") != "").distinct()
    expected = {(r[0], r[1]): r[2] for r in labelled.groupBy("state", "label").count().collect()}
    cols = [c for c in got.columns if c != "state"]
    assert cols == sorted(cols)
    for row in got.collect():
        for c in cols:
            assert row[c] == expected.get((row["state"], c[len("label_"):]), 0)
