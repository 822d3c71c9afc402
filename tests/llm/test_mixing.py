import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents
from tillcast.llm import queries
from tillcast.llm.mixing import Mixture, mix_sources, plan_mix


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while True:
        remaining, uncapped = 1.5 * sum(sizes.values()) - sum(capped.values()), [
            name for name in names if name not in capped
        ]
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_plan_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in collect_by_id(plan).values():
        rows_by_source[row.source].append(row)
    targets = compute_expected_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()}
    )
    for name, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert all(row.target == pytest.approx(targets[name]) for row in rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_source_mix_meets_all_targets(spark, data_dir):
    assert_plan_meets_targets(queries.source_mix(spark, data_dir))


def test_handles_skewed_null_and_empty_sources_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "é", "\U0001f600", "\uffee", "", None],
        [9, 1, 1, 1, 1, 1, 3],
        k=900,
    ) + ["blank"]
    texts = [
        rng.choice([None, "", "w\t" * rng.randint(1, 80), "w " * 30])
        for _ in range(900)
    ] + [" \n"]
    plan = plan_mix(documents(spark, texts, sources))
    assert_plan_meets_targets(plan)
    assert collect_by_id(plan) == collect_by_id(
        plan_mix(documents(spark, texts, sources, partitions=7))
    )
    assert {i: row.size for i, row in collect_by_id(plan).items()} == {
        i: len((t or "").split()) for i, t in enumerate(texts)
    }


def test_meets_targets_for_many_skewed_sources_across_partitions(spark):
    rng = random.Random(2)
    texts = ["w " * round(rng.lognormvariate(3, 1.5)) for _ in range(3000)]
    assert_plan_meets_targets(
        plan_mix(
            documents(spark, texts, [f"site-{rng.randrange(1000)}" for _ in texts])
        )
    )


def test_samples_proportionally_to_priority_with_fixed_sample_size(spark):
    docs = documents(spark, ["one two"] * 4000)
    plan = collect_by_id(
        plan_mix(docs, Mixture({"web": 1}, budget=0.3), priority=F.col("doc_id") % 4)
    )
    sample_counts = Counter(doc_id % 4 for doc_id, row in plan.items() if row.copies)
    assert sum(sample_counts.values()) == 1200
    assert [sample_counts[priority] for priority in range(4)] == pytest.approx(
        [0, 200, 400, 600], abs=45
    )


def test_mix_emits_one_row_per_copy_and_drops_unlisted_sources(spark):
    docs = documents(spark, ["a b"] * 6, ["books", "books", None, None, "spam", "spam"])
    mixed_df = mix_sources(
        docs, Mixture({"books": 3, None: 1}, budget=4 / 3, max_copies=3)
    )
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected = [(doc_id, copy_no) for doc_id in (0, 1) for copy_no in (1, 2, 3)] + [
        (2, 1),
        (3, 1),
    ]
    assert (
        sorted(map(tuple, mixed_df.select("doc_id", "copy_no").collect())) == expected
    )
