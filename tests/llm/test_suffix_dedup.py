import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_texts_by_id,
)
from tillcast.llm import queries
from tillcast.llm.deep_shallow import sort_suffixes
from tillcast.llm.suffix_dedup import SubstringDedupConfig, remove_duplicate_substrings


def brute_force(texts, length):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts.values()
        for i in range(len(text) - length + 1)
    )
    expected = {}
    for doc_id, text in encoded_texts.items():
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        expected[doc_id] = (
            len(text),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
        )
    return expected


def assert_matches_brute_force(spark, texts, config):
    actual = collect_by_id(remove_duplicate_substrings(documents(spark, texts), config))
    actual = {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in actual.items()
    }
    assert actual == brute_force(dict(enumerate(texts)), config.length)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.text("ab\0", max_size=6))),
    st.sampled_from([0, 16, 32]),
)
def test_deep_shallow_sorting_is_lexicographic(suffix_specs, shallow_depth):
    suffixes = [b"a" * run_length + tail.encode() for run_length, tail in suffix_specs]
    assert sort_suffixes(suffixes, shallow_depth) == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )


def test_report_matches_brute_force(spark, small_data_dir):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force(
            read_texts_by_id(spark, small_data_dir), 400
        ).items()
    }
    assert {
        i: tuple(row)
        for i, row in collect_by_id(
            queries.repeated_passages(spark, small_data_dir)
        ).items()
    } == expected
    assert any(0 < n_removed < size for _, size, n_removed, _, _ in expected.values())


@pytest.mark.parametrize("bucket_pieces", [3, 1024])
def test_shared_passages_periodic_text_and_edge_cases(spark, bucket_pieces):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    long_text = generate_text(3, 30_000)
    texts = [
        f"{generate_text(10 + i, i)} {passage} {generate_text(100 + i, 70)}"
        for i in range(25)
    ]
    texts += [
        replace_random_words(generate_text(4, 300), seed, 3) for seed in range(12)
    ]
    texts += [
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
        f"<{ascii_text[500:899]}>",
        f"[{ascii_text[500:899]}]",
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "b" * 400,
        "c" * 401,
        "ñandú " * 500,
        long_text,
        long_text[59_000:63_000],
    ]
    assert_matches_brute_force(
        spark, texts, SubstringDedupConfig(bucket_pieces=bucket_pieces)
    )


@pytest.mark.parametrize("length, bucket_pieces", [(1, 2), (14, 4), (16, 5000)])
def test_dense_duplicates_with_custom_config(spark, length, bucket_pieces):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)] + [
        "xyz"
    ]
    assert_matches_brute_force(
        spark, texts, SubstringDedupConfig(length, bucket_pieces)
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    actual = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, ["12345678é", "12345678ñ"]), SubstringDedupConfig(8)
        )
    )
    assert (bytes(actual[0].kept), actual[0].text) == ("é".encode()[1:], "\ufffd")
