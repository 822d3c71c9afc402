import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_texts_by_id,
)
from tillcast.llm import prefix_tree, queries
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard_join import near_duplicates
from tillcast.llm.scratch import workspace
from tillcast.llm.shingles import SimilarityConfig


def brute_force(texts, shingle_size=5, threshold_pct=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in shingles
    }


def collect_tuples_by_id(df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(df).items()}


def drop_link_counts(expected):
    return {doc_id: row[:-1] for doc_id, row in expected.items()}


def assert_matches_brute_force(spark, texts, config):
    docs = documents(spark, texts)
    expected = brute_force(texts, config.words, config.percent)
    assert collect_tuples_by_id(near_duplicates(docs, config)) == expected
    assert collect_tuples_by_id(
        near_duplicates(docs, config, count_links=False)
    ) == drop_link_counts(expected)


def test_near_duplicate_report_matches_brute_force(spark, data_dir):
    expected = brute_force(read_texts_by_id(spark, data_dir))
    assert collect_tuples_by_id(queries.near_copies(spark, data_dir)) == expected
    assert any(
        doc_id != component_id for doc_id, _, component_id, _ in expected.values()
    )


def test_handles_skewed_buckets_transitive_chains_and_edge_case_texts(spark):
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    long_text = generate_text(3, 60_000)
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        None,
        "",
        " \t\n",
        None,
        "One",
        "oNE ",
        "a b",
        "A\x0bb",
        "a\u00a0b",
        "É",
        "é",
        "x " * 50,
        "x " * 5,
        "x x",
    ]
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6",
        long_text,
        replace_random_words(long_text, 4, 50),
    ]
    # Variants that share a prefix but fall below the threshold, with and without a document that links them all.
    texts += [
        f"{generate_text(group, 44)} {generate_text(1000 * group + n, 10)}"
        for group in (5, 6)
        for n in (0, 0, 1, 2)
    ]
    texts += [generate_text(5, 44)]
    random.Random(0).shuffle(texts)
    texts = {7 * i - 100: text for i, text in enumerate(texts)}
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(block_sets=8, block_tokens=50_000)
    )


@pytest.mark.parametrize("width, percent", [(1, 60), (2, 30)])
def test_dense_overlaps_with_custom_shingle_size_and_threshold(spark, width, percent):
    rng = random.Random(percent)
    texts = {
        i: " ".join(
            rng.choices("abcdefghijklmnop"[: 16 // width], k=rng.randint(0, 18))
        )
        for i in range(150)
    }
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(width, percent, block_sets=6)
    )


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(5).sample(range(1000), 120)
    paths = nodes[:80], nodes[80:]
    edges = spark.createDataFrame(
        [pair for path in paths for pair in zip(path, path[1:])], "a long, b long"
    )
    actual = defaultdict(set)
    with workspace(spark, "test") as materialize:
        for node, component_id in connected_components(edges, materialize).collect():
            actual[component_id].add(node)
    assert actual == {min(path): set(path) for path in paths}


def test_templated_pages_form_one_component(spark):
    template = generate_text(1, 60)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} page', id) AS text"
    )
    assert near_duplicates(docs).drop("doc_id").distinct().collect() == [
        (57, 0, 19_999)
    ]


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    n_trees = spark.sparkContext.accumulator(0)
    original_build = prefix_tree.build
    monkeypatch.setattr(
        prefix_tree, "build", lambda sets: n_trees.add(1) or original_build(sets)
    )
    base_text = generate_text(1, 300)
    docs = documents(
        spark,
        [base_text, *(replace_random_words(base_text, seed, 3) for seed in range(999))],
    )
    result_df = near_duplicates(
        docs, SimilarityConfig(block_sets=10), count_links=False
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert 100 < n_trees.value < 300
