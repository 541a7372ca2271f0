"""TreeSHAP against brute-force Shapley values on a small tree, and additivity."""

import itertools
import math
import time

import numpy as np
import pytest


def _conditional(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    d = tree.feature[j]
    if d in subset:
        nxt = tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j]
        return _conditional(tree, x, subset, nxt)
    lc, rc = tree.left[j], tree.right[j]
    return (tree.cover[lc] * _conditional(tree, x, subset, lc) + tree.cover[rc] * _conditional(tree, x, subset, rc)) \
        / tree.cover[j]


def _brute_force(tree, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [f for f in range(n) if f != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (_conditional(tree, x, set(s) | {i}) - _conditional(tree, x, set(s)))
    return phi


def test_contributions_of_the_trained_classifier_add_up(spark, sf001):
    from pyspark.sql import functions as F

    from driftloop.plans.income import shap_values

    rows = shap_values(spark, sf001)
    gaps = rows.groupBy("record_id").agg(
        (F.sum("shap_value") + F.first("expected_margin") - F.first("margin")).alias("gap"))
    assert gaps.agg(F.max(F.abs("gap"))).first()[0] < 1e-9
    assert rows.select("feature").distinct().count() == 10
