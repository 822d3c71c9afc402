import hashlib
import re

import pytest

from tests.llm.support import collect_by_id, documents, generate_text
from tillcast.errors import InvalidInputError
from tillcast.llm.exact_dedup import verify_duplicates, exact_duplicates


@pytest.mark.parametrize("fan_in, levels", [(4, 2), (2, 3)])
def test_duplicate_groups_match_brute_force(spark, fan_in, levels):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        " ",
        "\n\t",
        "a b",
        "a  b",
        "a\x0b\rb",
        " a b",
        "A b",
        "a\u00a0b",
        long_text,
        long_text + "!",
        long_text,
    ]
    texts += ["hot text"] * 300 + [generate_text(seed % 200, 3) for seed in range(500)]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = {
        i: (
            i,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == i,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for i, text in enumerate(normalized)
    }
    actual = collect_by_id(
        exact_duplicates(documents(spark, texts, partitions=11), fan_in, levels)
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == expected


def test_verify_duplicates_raises_on_text_mismatch(spark):
    group_members = spark.createDataFrame(
        [(i, 0, 200, i == 0) for i in range(200)],
        "doc_id long, keep_id long, group_size long, kept boolean",
    )
    with pytest.raises(InvalidInputError, match="document 0"):
        verify_duplicates(
            group_members,
            documents(spark, ["same"] * 199 + ["other"]).select("doc_id", "text"),
        )
