"""Assign whole fragments to train, val and test splits, and divide the train split into folds and batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    FILE_KEYS,
    FRAGMENT_KEYS,
    SERIES_KEYS,
    SPLITS,
    TEST,
    TRAIN,
    VAL,
)
from tillcast.errors import NotEnoughDataError
from tillcast.operators import ordering
from tillcast.operators.daily import day_ordered_window
from tillcast.operators.ordering import RANGE_COLUMN, SHUFFLE_KEY


@dataclass(frozen=True)
class SplitRule:
    """Split fractions: of N items, ``floor(train * N)`` go to train, ``floor(val * N)`` to val and the rest to test."""

    train: float = 0.5
    val: float = 0.4
    seed: int = 42

    def __post_init__(self):
        if min(self.train, self.val) < 0 or self.train + self.val > 1:
            raise ValueError(
                f"Fractions must not be negative or add up to more than 1: {self}"
            )

    def cuts(self, n_items: int) -> list[int]:
        """Return the start positions of the val and test splits among ``n_items`` shuffled items."""
        n_train = int(n_items * self.train)
        return [n_train, n_train + int(n_items * self.val)]


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to the given splits. On a stored dataset this enables partition pruning."""
    return df.filter(F.col("split").isin(*splits))


def assign_splits(
    df: DataFrame, id_cols: Sequence[str], rule: SplitRule = SplitRule()
) -> DataFrame:
    """Add ``split`` in exactly the rule's proportions. ``df`` must be unique on ``id_cols``.

    The assignment is deterministic regardless of cluster or input row order.
    """
    shuffled = ordering.with_shuffle_ranges(df, id_cols, rule.seed)
    split_index = ordering.block_number(shuffled, [SHUFFLE_KEY, *id_cols], rule.cuts)
    return shuffled.withColumn("split", F.lit(list(SPLITS))[split_index]).drop(
        SHUFFLE_KEY, RANGE_COLUMN
    )


def attach_split(
    df: DataFrame, assignments: DataFrame, join_keys: Sequence[str] = FRAGMENT_KEYS
) -> DataFrame:
    """Join each row to its fragment's split assignment.

    ``assignments`` grows with the data, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    return df.join(assignments, list(join_keys))


def split_by_date(fragments: DataFrame, last_train_ds: Column) -> DataFrame:
    """Convert fragment rows to model input, with one file per fragment and dates after ``last_train_ds`` in val."""
    split = F.when(F.col("ds") <= last_train_ds, TRAIN).otherwise(VAL)
    file_name = F.to_json(F.struct(*FRAGMENT_KEYS))
    return fragments.select(
        split.alias("split"),
        file_name.alias("file_name"),
        *SERIES_KEYS,
        "ds",
        F.col("y").cast("double"),
    )


def current_placement(files: DataFrame) -> DataFrame:
    """Return one row per file name in the root folder or a split folder, with ``n_folders`` and ``old_split``.

    ``old_split`` is the first split containing the file name, or null if the file is unassigned.
    """
    in_split = {split: F.bool_or(F.col("folder") == split) for split in SPLITS}
    first_split = (
        F.when(in_split[TRAIN], TRAIN)
        .when(in_split[VAL], VAL)
        .when(in_split[TEST], TEST)
    )
    return (
        files.filter(F.col("folder").isin("", *SPLITS))
        .groupBy("file_name")
        .agg(
            sum(flag.cast("int") for flag in in_split.values()).alias("n_folders"),
            first_split.alias("old_split"),
        )
    )


def extend_placement(placement: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Assign splits to the unassigned files from :func:`current_placement`, preserving existing assignments."""
    files = placement.select(
        "file_name", F.isnull("old_split").alias("is_new"), "n_folders", "old_split"
    )
    assigned = files.filter(~F.col("is_new")).withColumn("split", F.col("old_split"))
    return assigned.unionByName(
        assign_splits(files.filter("is_new"), ["file_name"], rule)
    )


def fold_starts(n_rows: int, n_folds: int) -> list[int]:
    """Return the start position of each held-out block. Blocks are equal in size and the last ends at the final row."""
    fold_size = n_rows // (n_folds + 1)
    if fold_size == 0:
        raise NotEnoughDataError(
            f"{n_folds} folds need at least {n_folds + 1} train rows, found {n_rows}"
        )
    return [n_rows - (n_folds - fold) * fold_size for fold in range(n_folds)]


def fold_block_by_position(n_rows: int, n_folds: int) -> Column:
    """Return a row's time block from its pooled ``pos``. Fold i trains on blocks 0 to i and holds out block i + 1."""
    return sum(
        (F.col("pos") >= start).cast("int") for start in fold_starts(n_rows, n_folds)
    )


def fold_block_by_key(train_df: DataFrame, n_folds: int) -> Column:
    """Return the same blocks as :func:`fold_block_by_position`, using ``ds`` and ``file_name`` instead of ``pos``."""
    ranged_df = ordering.with_pooled_ranges(train_df)
    return ordering.block_number(
        ranged_df, ordering.POOLED_SORT_KEY, lambda n_rows: fold_starts(n_rows, n_folds)
    )


def expanding_folds(train_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return the rows used by each expanding-window fold, with ``role`` set to ``fit`` or ``held_out``."""
    block = fold_block_by_position(train_df.count(), n_folds)
    folds = F.sequence(F.greatest(F.col("block") - 1, F.lit(0)), F.lit(n_folds - 1))
    role = F.when(F.col("block") > F.col("fold"), "held_out").otherwise("fit")
    fold_rows = (
        ordering.pooled_order(train_df)
        .withColumn("block", block)
        .withColumn("fold", F.explode(folds))
    )
    return fold_rows.select("fold", "file_name", "ds", "pos", role.alias("role"))


def window_anchors(df: DataFrame, lookback: int, horizon: int) -> DataFrame:
    """Return the first target row of each complete sliding window, without materializing the window's values."""
    window = day_ordered_window(FILE_KEYS)
    start_ds = F.lag("ds", lookback).over(window)
    end_ds = F.lead("ds", horizon - 1).over(window)
    return (
        df.withColumn("whole", start_ds.isNotNull() & end_ds.isNotNull())
        .filter("whole")
        .drop("whole")
    )


def assign_batches(
    df: DataFrame,
    id_cols: Sequence[str],
    epochs: int,
    batch_size: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Reshuffle the rows for each epoch and assign each a ``batch_no`` and a ``slot_no`` within the batch."""
    replicated = df.select(
        F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), *id_cols
    )
    shuffled = ordering.with_shuffle_ranges(replicated, ["epoch", *id_cols], seed)
    return ordering.add_row_positions(
        shuffled, ["epoch"], [SHUFFLE_KEY, *id_cols]
    ).select(
        "epoch",
        *id_cols,
        F.expr(f"pos div {batch_size}").alias("batch_no"),
        (F.col("pos") % batch_size).cast("int").alias("slot_no"),
    )
