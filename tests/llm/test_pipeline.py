from collections import Counter

import corpus_pipeline
from tests.llm.support import documents, read_texts_by_id
from tests.llm.test_jaccard_join import brute_force
from tillcast.llm import queries


def test_pipeline_drops_injected_documents_and_mixes_clean_ones(
    spark, data_dir, tmp_path
):
    labels_df, benchmark_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("labels", "benchmark")
    )
    quality = dict(labels_df.select("doc_id", "quality").collect())
    items = [row.text for row in benchmark_df.collect()]
    texts = {
        doc_id: text
        for doc_id, text in read_texts_by_id(spark, data_dir).items()
        if doc_id in quality
    }
    components = brute_force(
        {doc_id: text for doc_id, text in texts.items() if quality[doc_id]}
    )
    clean_ids = {
        i
        for i, _, canonical_id, _ in components.values()
        if i == canonical_id and not any(item in texts[i] for item in items)
    }
    original = max((texts[doc_id] for doc_id in clean_ids), key=len)
    texts |= {
        1000: original.replace(" ", "  ", 3),
        1001: f"{original} The end.",
        1002: f"{original[:1500]} {items[0]}",
        1003: original.replace(" ", "$$$ "),
    }
    tables = {
        "documents": documents(spark, texts),
        "labels": labels_df,
        "benchmark": benchmark_df,
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        == original_batch_size
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(copy_counts) == clean_ids and set(copy_counts.values()) == {1, 2}
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    word_counts = {doc_id: len(texts[doc_id].split()) for doc_id in clean_ids}
    assert (
        abs(
            sum(word_counts[row.doc_id] for row in mixed_rows)
            - 1.5 * sum(word_counts.values())
        )
        <= max(word_counts.values()) / 2
    )
