"""Helpers for building small synthetic test corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, partitions=3):
    """Create a documents DataFrame from a list of texts or a dict mapping ``doc_id`` to text."""
    pairs = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    sources = sources or ["web"] * len(pairs)
    rows = [
        (i, text, "en", source, None if text is None else len(text))
        for (i, text), source in zip(pairs, sources)
    ]
    return (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .repartition(partitions)
        .checkpoint()
    )


def generate_text(seed, n_words):
    """Generate a text of random words. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuñé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def collect_by_id(df, id_column="doc_id"):
    """Collect rows into a dict keyed by ``id_column``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_texts_by_id(spark, data_dir):
    """Read the documents in ``data_dir`` into a dict mapping ``doc_id`` to text."""
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
