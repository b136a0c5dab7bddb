import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from capturelake.llm.hard_negatives import exact_products, hard_negatives, moduli

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string"


def by_hand(rows, anchor):
    """Every score of every anchor, sorted."""
    clean = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in clean:
        if anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in clean if j != i)
            for p, positive, _ in [x for x in scored if x[2] == label][:5]:
                fits = [(n, j) for n, j, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
                found += [(i, positive, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(fits[:5])]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 3000.0])
def test_negatives_equal_a_search_by_hand(spark, spread):
    pick = random.Random(3)
    rows = [(i - 40, pick.randrange(3), [float(np.float32(pick.uniform(-0.2, 1) * spread)) for _ in range(pick.choice([5, 6, 6]))], "x")
            for i in range(300)]
    rows += [(1000 + i, i % 3, rows[50][2], None) for i in range(12)]
    rows += [(2000, None, rows[0][2], "x"), (2010, 1, None, "x"), (2020, 1, [1.0, None], "x"), (2030, 1, [math.nan], "x"),
             (2040, 2, [math.inf, 0.0], "x"), (2050, 1, [], "x"), (None, 1, rows[0][2], "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    expected = by_hand(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_anchors_do_not_pass_through_the_driver(spark):
    rows = spark.createDataFrame([(i, i % 2, [1.0, i / 40]) for i in range(40)], "vec_id bigint, label int, embedding array<double>")
    plan = hard_negatives(rows, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan
    broadcast = [part.split("MapInArrow")[0] for part in plan.split("BroadcastExchange")[1:]]
    assert not any("components" in part for part in broadcast)


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_beyond_whole_numbers_are_refused(spark):
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(0, 1, [1e9], "")], SCHEMA), F.col("vec_id") == 0)


@pytest.mark.parametrize("width, largest", [(1, 5), (64, 256), (700, 20_000_000)])
def test_products_from_remainders_are_exact(width, largest):
    pick = np.random.default_rng(width)
    left, right = (pick.integers(-largest, largest + 1, (9, width)) for _ in range(2))
    left[0] = right[0] = largest
    left[1] = -largest
    longest = float(max((left.astype(float) ** 2).sum(1).max(), (right.astype(float) ** 2).sum(1).max()))
    found = exact_products(left.astype(float), right.astype(float), moduli(width, longest))
    assert (found == left.astype(np.int64) @ right.astype(np.int64).T).all()
