"""Nightly jobs that incrementally update stored tables with the rows that have arrived since their last run.

Each job applies the unprocessed rows that arrived before ``until`` (by default, all of them). A ledger in its
output tracks progress by source file (see :mod:`tillcast.sources.ledger`). Every row is therefore applied exactly
once across reruns and restarts, and late-arriving files are processed regardless of their arrival timestamps.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import MONEY_TYPE, SERIES_KEYS
from tillcast.operators.daily import daily_totals
from tillcast.operators.features import FeatureSet
from tillcast.operators.forecasts import explode_predictions, newest_predictions
from tillcast.operators.fragments import compare_catalogs, days_as_runs
from tillcast.plans.feature_table import FeatureTable
from tillcast.plans.maintained import DailySales, FragmentCatalog
from tillcast.plans.result import JobResult, finish
from tillcast.session import cached
from tillcast.sources import tables
from tillcast.sources.ledger import IncrementalParquetSource
from tillcast.sources.series_csv import read_daily
from tillcast.sources.stored_table import Load, StoredTable, month_partition


def merge_daily_sales(
    spark: SparkSession,
    source: str,
    output: str,
    history: str | None = None,
    until: datetime | None = None,
    n_loads: int = 1,
) -> JobResult:
    """Merge newly arrived raw sales into a stored daily table, with a one-time backfill from ``history``.

    ``action`` indicates whether a daily row was ``kept`` from the history, ``inserted`` from the sales, or ``updated``.
    """

    def with_action(daily: DataFrame, action: str) -> DataFrame:
        return daily.select(
            *SERIES_KEYS,
            "ds",
            F.col("y").cast(MONEY_TYPE),
            F.lit(action).alias("action"),
        )

    def merge_totals(daily: DataFrame) -> DataFrame:
        action = F.col("action")
        merged_action = F.when(F.bool_and(action == "kept"), "kept").when(
            F.bool_and(action == "inserted"), "inserted"
        )
        totals = F.sum("y").cast(MONEY_TYPE).alias("y")
        return daily.groupBy(*SERIES_KEYS, "ds").agg(
            totals, merged_action.otherwise("updated").alias("action")
        )

    table = StoredTable(spark, output, month_partition(), recipe="merged daily totals")
    table.require_same_recipe()
    sales_source = _arriving_sales(spark, source, output, until, n_loads)
    if history:
        history_df = with_action(read_daily(spark, history), "kept")
        load = Load("history")
        if table.exists():
            table.merge(history_df, merge_totals, load)
        else:
            table.replace(history_df, load=load)
    for sales, load in sales_source.pending(table):
        table.merge(with_action(daily_totals(sales), "inserted"), merge_totals, load)
    return finish("merge daily sales", table.read(), loads=sales_source.n_loads())


def refresh_fragments(
    spark: SparkSession, source: str, output: str, until: datetime | None = None
) -> JobResult:
    """Update ``<output>/daily`` and ``<output>/catalog`` from newly arrived sales, and return the catalog diff."""
    daily_sales = DailySales(spark, f"{output}/daily")
    catalog = FragmentCatalog(spark, f"{output}/catalog")
    sales_source = _arriving_sales(spark, source, output, until)
    old_catalog = catalog.table.read() if catalog.table.exists() else None
    for sales, load in sales_source.pending(catalog.state):
        with cached(daily_sales.summarize(sales)) as daily:
            daily_sales.add(daily, load)
            catalog.add(days_as_runs(daily), load)
    catalog.catch_up()
    new_catalog = catalog.table.read()
    changes = compare_catalogs(
        new_catalog.limit(0) if old_catalog is None else old_catalog, new_catalog
    )
    return finish("refresh fragments", changes, loads=sales_source.n_loads())


def refresh_features(
    spark: SparkSession,
    source: str,
    output: str,
    until: datetime | None = None,
    feature_set: FeatureSet = FeatureSet(),
) -> JobResult:
    """Update a stored feature table from newly arrived sales, and return the rows that changed."""
    feature_table = FeatureTable(spark, output, feature_set)
    sales_source = _arriving_sales(spark, source, output, until)
    if pending := list(sales_source.pending(feature_table.table)):
        batches, loads = zip(*pending)
        changes = feature_table.apply(reduce(DataFrame.union, batches), loads[-1])
    else:
        changes = feature_table.no_changes()
    return finish(
        "refresh features",
        changes,
        loads=sales_source.n_loads(),
        changed_rows=changes.count(),
    )


def upsert_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    until: datetime | None = None,
    n_loads: int = 1,
) -> JobResult:
    """Upsert the latest prediction per model, series and date, handling late, duplicate and reissued forecasts."""
    issued_forecasts = tables.read_table(spark, source, tables.ISSUED_FORECASTS)
    table = StoredTable(
        spark, output, month_partition(), recipe="the newest predictions"
    )
    table.require_same_recipe()
    forecast_source = IncrementalParquetSource(
        issued_forecasts, source, output, "issued_at", until, n_loads
    )
    for forecasts, load in forecast_source.pending(table):
        table.merge(
            newest_predictions(explode_predictions(forecasts)), newest_predictions, load
        )
    return finish("upsert forecasts", table.read(), loads=forecast_source.n_loads())


def _arriving_sales(
    spark: SparkSession,
    source: str,
    output: str,
    until: datetime | None,
    n_loads: int = 1,
) -> IncrementalParquetSource:
    sales = tables.read_table(spark, source, tables.ARRIVING_SALES)
    return IncrementalParquetSource(sales, source, output, "loaded_at", until, n_loads)
