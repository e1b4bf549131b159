from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from headway.llm.sharding import balanced_shards


@pytest.mark.parametrize("groups, shards, cut", [
    ([1] * 40, 7, 0),
    ([2] * 30 + [1] * 40, 5, 0),
    ([60] + [1] * 120, 6, 1),  # one group larger than a shard has to be cut once
    ([3] * 20, 4, 13),  # without single rows there is little room to move; placing by chance would cut 26 times
    ([1], 3, 0),
    ([], 3, 0),
])
def test_shards_are_even_and_keep_groups_together(spark, groups, shards, cut):
    rows = [(i * 7, f"g{g}", None) for i, g in enumerate(g for g, n in enumerate(groups) for _ in range(n))]
    found = balanced_shards(spark.createDataFrame(rows, "row long, group string, n string"), shards).collect()
    assert sorted((r["row"], r["group"], r["n"]) for r in found) == rows
    slots, held = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        held[r["group"]].add(r["shard"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) - 1 for s in held.values()) <= cut


def test_plan_has_no_python_step(spark):
    rows = spark.range(100).select(F.col("id").alias("row"), (F.col("id") % 30).cast("string").alias("group"))
    plan = balanced_shards(rows, 4)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and Counter(r["shard"] for r in balanced_shards(rows, 4).collect()) == {s: 25 for s in range(4)}
