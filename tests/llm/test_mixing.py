"""Budgets and prefixes of source mixes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bourse.llm.mixing import leaf_budgets, mix_sources


def budgets(spark, leaves, weights, total, epochs=1):
    table = spark.createDataFrame(leaves, "domain string, source string, tokens long")
    found = leaf_budgets(table, ["domain", "source"], weights, total, epochs).collect()
    return {(r.domain, r.source): round(r.budget, 6) for r in found}


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("a", "x", 10), ("a", "y", 100), ("b", "z", 1000)]
    assert budgets(spark, leaves, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}


def test_what_a_subtree_cannot_take_goes_to_its_siblings(spark):
    leaves = [("a", "x", 10), ("a", "y", 10), ("b", "z", 1000)]
    assert budgets(spark, leaves, {}, 100) == {("a", "x"): 10, ("a", "y"): 10, ("b", "z"): 80}
    assert budgets(spark, leaves, {}, 100, epochs=3) == {("a", "x"): 25, ("a", "y"): 25, ("b", "z"): 50}


def test_weights_and_null_values(spark):
    leaves = [("a", "x", 1000), ("a", None, 1000), (None, "z", 1000)]
    weights = {"domain": {"a": 3}, "source": {"x": 0}}
    assert budgets(spark, leaves, weights, 100) == {("a", "x"): 0, ("a", None): 75, (None, "z"): 25}


@pytest.mark.parametrize("share,epochs", [(0.3, 1), (1.0, 1), (1.5, 3)])
def test_mix_takes_prefixes_that_fit(spark, share, epochs):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"),
        F.expr("array_join(array_repeat('w', cast(id % 7 as int)), ' ')").alias("text"), F.lit("e").alias("epoch"))
    total = 3000 // 7 * 21 + sum(i % 7 for i in range(3000 - 3000 % 7, 3000))
    mix = mix_sources(docs, ["source"], {}, share, epochs).withColumn("n", F.col("doc_id") % 7)
    taken = mix.agg(F.sum("n")).first()[0]
    assert min(share, epochs) * total - 14 <= taken <= min(share, epochs) * total
    assert mix.count() == mix.select("doc_id", "epoch").distinct().count()
    again = mix_sources(docs.repartition(5), ["source"], {}, share, epochs)
    assert again.select("doc_id", "epoch").exceptAll(mix.select("doc_id", "epoch")).count() == 0


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "s"), (2, "a b", "s"), (2, "a b", "s")],
                                 "doc_id long, text string, source string")
    assert mix_sources(docs, ["source"], {}, 1.0, 1).count() == 4
    assert mix_sources(docs.where("false"), ["source"], {}).count() == 0
