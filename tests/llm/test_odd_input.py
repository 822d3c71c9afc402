"""Test every operator and pipeline stage with nulls, duplicate rows, conflicting column names and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, replace_random_words, generate_text
from tillcast.llm import queries
from tillcast.llm.corpus import deduplicate_by_id

TEXT = generate_text(1, 200)
ITEM = generate_text(2, 40)
ROWS = [
    (1, TEXT, "en", "web", 1),
    (1, TEXT, "en", "web", 1),
    (2, TEXT, None, None, None),
    (3, replace_random_words(TEXT, 0, 1), "en", "web", 1),
    (4, None, "en", "web", None),
    (5, "", "en", "books", 0),
    (6, "one id", "en", "web", 6),
    (6, "two texts", "en", "web", 9),
    (7, ITEM, "en", "books", 1),
    (8, generate_text(3, 200_000), "en", "web", 1),
    (None, "no id", "en", "web", 5),
]
CONFLICTING_COLUMNS = [
    "count",
    "score",
    "size",
    "digest",
    "keep_id",
    "component_id",
    "copies",
    "row",
    "given",
    "copy_no",
    "a.b",
]
EVERY_ROW = [row[0] for row in ROWS]
EVERY_ID = list(range(1, 9))
REPORTS = {
    queries.benchmark_leaks: EVERY_ID,
    queries.exact_copies: EVERY_ID,
    queries.near_copies: EVERY_ID,
    queries.source_mix: EVERY_ID,
    queries.archived_pages: EVERY_ID,
    queries.repeated_passages: EVERY_ID,
    queries.personal_data: EVERY_ROW,
    queries.quality_scores: EVERY_ROW,
    queries.toxicity_scores: EVERY_ROW,
    queries.page_texts: EVERY_ROW,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return two directories: one with edge-case tables and one with empty tables of the same schemas."""
    docs_df = spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)
    tables = {
        "documents": docs_df,
        "pages": docs_df.selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        ),
        "labels": docs_df.selectExpr(
            "doc_id", "if(doc_id > 2, 1, NULL) AS quality", "int(doc_id % 2) AS toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(None, ITEM), (1, None), (1, "")], "item_id long, text string"
        ),
    }
    edge_case_dir, empty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")
    )
    for name, df in tables.items():
        df = df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit("extra"), F.lit(1)))
        ).coalesce(2)
        df.write.parquet(f"{edge_case_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty_dir}/{name}.parquet")
    return edge_case_dir, empty_dir


def run_on_both_datasets(folders, run):
    with ThreadPoolExecutor() as pool:
        edge_case_result, empty_result = pool.map(
            lambda folder: run(folder).toArrow(), folders
        )
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    return edge_case_result


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports(spark, folders, report):
    result = run_on_both_datasets(folders, lambda folder: report(spark, folder))
    assert sorted(result[0].to_pylist(), key=str) == REPORTS[report]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", EVERY_ROW),
        ("exact_dedup", [1, 3, 4, 6, 7, 8]),
        ("ngram_jaccard_join", [1, 4, 5, 6, 7, 8]),
        ("benchmark_decontamination", [1, 2, 3, 4, 5, 6, 8]),
        ("source_mixing", None),
    ],
)
def test_stages(spark, folders, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    columns = queries.read_corpus_table(spark, folders[0], "documents").columns
    result = run_on_both_datasets(
        folders,
        lambda folder: stage(
            spark, queries.read_corpus_table(spark, folder, "documents"), folder
        ),
    )
    if kept:
        assert (
            sorted(result["doc_id"].to_pylist(), key=str) == kept
            and result.column_names == columns
        )
    else:
        assert set(result["doc_id"].to_pylist()) == set(EVERY_ID) and set(
            result["copy_no"].to_pylist()
        ) == {1, 2}


def test_deduplicates_by_id_and_logs_warning(spark, caplog):
    deduplicated_df = deduplicate_by_id(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA).select("text", "doc_id")
    )
    assert (
        deduplicated_df.filter("doc_id = 6").collect() == [("two texts", 6)]
        and deduplicated_df.count() == 8
    )
    assert "5 rows have a null or repeated doc_id" in caplog.text
