import os
import random
import re
import subprocess
import sys
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, documents, generate_text, read_texts_by_id
from tillcast.llm import qgrams, queries
from tillcast.llm.decontamination import Matching, drop_contaminated, find_leaks
from tillcast.llm.qgrams import QGramIndex


def min_edit_distance(passage, text, whole_text=False):
    """Return the edit distance to the closest substring of ``text`` (all of it if ``whole_text``), by unbanded DP."""
    row = list(range(len(text) + 1)) if whole_text else [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1] if whole_text else min(row)


def apply_random_edits(rng, text, n_edits, alphabet):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return chars


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6))
def test_qgram_filter_and_banded_alignment_have_no_false_negatives(seed):
    rng, alphabet = random.Random(seed), [1, 2, 3, 4]
    passages = [rng.choices(alphabet, k=rng.randint(12, 30)) for _ in range(4)]
    edit_limits = [len(passage) // 3 - 1 - rng.randint(0, 2) for passage in passages]
    text = [
        code
        for p in passages[:3]
        for code in apply_random_edits(rng, p, rng.randint(0, 11), alphabet)
    ]
    index = QGramIndex([np.array(p, np.uint32) for p in passages], edit_limits, 3)
    matches = list(index.search(np.array(text, np.uint32)))
    for passage_id, (passage, max_edits) in enumerate(zip(passages, edit_limits)):
        min_edits = min(
            (edits for matched_id, _, _, edits in matches if matched_id == passage_id),
            default=None,
        )
        assert min_edits == (
            min_edit_distance(passage, text)
            if min_edit_distance(passage, text) <= max_edits
            else None
        )
    assert all(
        min_edit_distance(passages[matched_id], text[start:end], True) <= edits
        for matched_id, start, end, edits in matches
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6))
def test_sliding_window_search_matches_brute_force(seed):
    rng = random.Random(seed)
    alphabet = range(1, 3 + seed % 8)
    patterns = [rng.choices(alphabet, k=rng.randint(18, 40)) for _ in range(3)]
    lengths = [rng.randint(12, 18) for _ in patterns]
    edit_limits = [rng.randint(0, 3) for _ in patterns]
    texts = [
        apply_random_edits(rng, p[rng.randint(0, 9) :], rng.randint(0, 8), alphabet)
        for p in patterns
    ]
    texts += [patterns[0][:10], patterns[0][10:20]]
    joined = [code for text in texts for code in (*text, qgrams.GAP)]
    index = QGramIndex(
        [np.array(p, np.uint32) for p in patterns], edit_limits, 3, lengths
    )
    matches = list(index.search(np.array(joined, np.uint32)))
    passages = [
        (p[i : i + n], k)
        for p, n, k in zip(patterns, lengths, edit_limits)
        for i in range(len(p) - n + 1)
    ]
    for passage_id, (passage, max_edits) in enumerate(passages):
        expected_edits = min(min_edit_distance(passage, text) for text in texts)
        min_edits = min(
            (edits for matched_id, _, _, edits in matches if matched_id == passage_id),
            default=None,
        )
        assert min_edits == (expected_edits if expected_edits <= max_edits else None)
    assert all(
        min_edit_distance(passages[matched_id][0], joined[start:end], True) <= edits
        for matched_id, start, end, edits in matches
    )


def test_partial_and_whole_item_matches_allow_max_edits(spark):
    # The benchmark item and its corrupted excerpts are synthetic.
    def corrupt(text, positions):
        return "".join(
            "z" if pos in positions else char for pos, char in enumerate(text)
        )

    item = generate_text(1, 60).replace(" ", "")[:120]
    texts = {
        start: corrupt(item[start : start + 80], range(10, 70, 10))
        for start in range(41)
    }
    texts |= {
        100: corrupt(item, range(42, 78, 4)),
        101: corrupt(item, range(42, 79, 4)),
    }
    leaks = collect_by_id(find_leaks(documents(spark, texts), items(spark, [item])))
    expected = dict.fromkeys(range(41), (1 / 41, 6)) | {100: (1, 9)}
    assert {doc_id: (row.share, row.edits) for doc_id, row in leaks.items()} == expected


def test_finds_match_when_hits_exceed_batch_size(monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    passage = np.array([1] * 20 + [2, 3, 4, 5] * 5, np.uint32)
    text = np.concatenate([np.ones(1980, np.uint32), passage, np.ones(1980, np.uint32)])
    assert (0, 1980, 2020, 0) in QGramIndex([passage], [2], 4).search(text)


def test_benchmark_leaks_flags_exactly_the_contaminated_documents(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    item_texts = [
        normalize(row.text)
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    expected = {
        i: sum(map(normalize(text).__contains__, item_texts))
        for i, text in read_texts_by_id(spark, data_dir).items()
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    assert {doc_id: row.n_items for doc_id, row in actual.items()} == expected
    assert any(expected.values()) and all(
        row.contaminated == (row.n_items > 0) for row in actual.values()
    )


def test_finds_edited_partial_and_reformatted_leaks_across_shards(spark):
    item = generate_text(1, 60)
    short_item = generate_text(2, 8)
    filler = generate_text(3, 100_000)
    texts = {
        0: f"Q: {item}",
        1: item.upper().replace(" ", " ,\n "),
        2: "".join(apply_random_edits(random.Random(0), item, 14, "xyz")),
        3: f"{generate_text(4, 50)} {item[105:200]} {generate_text(5, 50)}",
        4: f"{filler[: (1 << 18) - 20]} {short_item} {filler}",
        5: short_item[:25],
        6: short_item[25:],
        7: f"{item[:60]} {generate_text(6, 50)} yes",
        8: None,
        9: "",
    }
    docs = documents(spark, texts, partitions=1).orderBy("doc_id")
    benchmark = items(spark, [item, short_item, "yes", None, ""])
    leaks = collect_by_id(
        find_leaks(docs, benchmark.union(benchmark), Matching(shard_chars=150))
    )
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 1,
    }
    assert (
        leaks[0].share,
        leaks[0].edits,
        texts[0][leaks[0].start : leaks[0].end],
    ) == (1, 0, item)
    assert (
        texts[4][leaks[4].start : leaks[4].end] == short_item and 0 < leaks[3].share < 1
    )
    assert set(collect_by_id(drop_contaminated(docs, benchmark))) == {5, 6, 7, 8, 9}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_short_items_require_exact_match_at_word_boundaries(spark, caplog):
    # The questions, matching texts and near misses are synthetic.
    question = "Who wrote the play Hamlet?"
    benchmark = items(
        spark, [question, "中国的首都是哪里？", "2 + 2", "photosynthesis", "yes", "?!"]
    )
    first_chunk = "x" * ((1 << 18) - len(question)) + f" {question[:-1]}"
    contaminated = [
        "So, WHO wrote the play 'Hamlet'",
        "请问中国的首都是哪里呢",
        "2+2",
        "on photosynthesis",
        f"{first_chunk} then",
    ]
    clean = [
        "who wrote the play hamlets",
        "who wrote the play hamlat",
        "12 + 2",
        "中国的首都是北京",
        f"{first_chunk}s",
    ]
    leaks = collect_by_id(find_leaks(documents(spark, contaminated + clean), benchmark))
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 0,
    }
    assert contaminated[1][leaks[1].start : leaks[1].end] == "中国的首都是哪里"
    assert "2 benchmark items are empty or one short word" in caplog.text


COUNT_LEAKS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tillcast.llm.queries import benchmark_leaks
from tillcast.session import build_session
print(benchmark_leaks(build_session(master="local[2]"), sys.argv[2]).where("contaminated").count())
"""


def test_runs_without_package_installed_on_workers(small_data_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        COUNT_LEAKS_SCRIPT,
        Path(__file__).parents[2],
        os.path.abspath(small_data_dir),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    stdout = subprocess.check_output(command, cwd=tmp_path, env=env, timeout=600)
    assert int(stdout.split()[-1]) > 0
