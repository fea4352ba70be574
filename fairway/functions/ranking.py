"""Ranks within groups that stay parallel when one group is very large.

Groups are mostly small, such as the field of one edition, and a window ranks
them with one shuffle, which later steps on the same groups share.  But a window
sorts a whole group in one task, and one event may hold a large share of all
rows.  Where a group has more than ``GROUP_ROWS`` rows, the ranks sort by group
*and* order keys over all tasks instead, so that it spreads over many of them:

1. rows are range-partitioned and sorted by group and order keys and stored,
   so that every consumer sees the same partitions;
2. each row's number within its partition, plus the rows that the group has in
   earlier partitions (a small table, one row per group and partition), gives
   the number of rows ordered strictly before it.

Ranks in which ties share a position sort the distinct values of each group
with their counts, so heavy ties collapse before they are shuffled.  Every rank
below is built from these counts:

* minimum rank (ties share the lowest position),
* average rank (ties share the mean of their positions),
* truncated average rank,
* SQL percent rank,
* ordinal positions for a multi-key order with a unique tie-break.

NULL values sort last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.session import cut_lineage

# Most rows of a group that one task sorts.
GROUP_ROWS = 200_000

# A row id holds the number of its partition above this many bits and its number within it below.
_ROW_BITS = 33


def _order(value: str, descending: bool) -> Column:
    return F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (sort keys may be NULL)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _small_groups(df: DataFrame, by: list[str]) -> bool:
    """Whether one task can sort any group; only the group keys are read for it."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > GROUP_ROWS).isEmpty()


def _sorted(df: DataFrame, by: list[str], order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by group and ``order`` over all partitions, with each row's ``_id`` and partition ``_part``.

    The sorted rows are stored, because a recomputation may draw the range limits elsewhere.
    """
    keys = [*map(F.col, by), *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    return cut_lineage(placed.withColumn("_part", F.shiftright("_id", _ROW_BITS)))


def _offsets(placed: DataFrame, by: list[str], weight: Column) -> DataFrame:
    """Per group and partition: the group's total ``weight`` in earlier partitions and its first row here."""
    parts = placed.groupBy(*by, "_part").agg(F.sum(weight).alias("_weight"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("_offset", F.coalesce(F.sum("_weight").over(earlier), F.lit(0))).drop("_weight")


def _values_before(df: DataFrame, by: list[str], values: Sequence[str], descending: bool) -> DataFrame:
    """Per group, place in ``values`` and distinct value: its rows (``_ties``) and those ordered before (``_before``).

    All ``values`` are of one type and share one sort.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("_spec"), F.col(v).alias("_value")) for i, v in enumerate(values)]))
    cells = df.select(*by, stacked.alias("_cell")).select(*by, "_cell.*")
    distinct = cells.groupBy(*by, "_spec", "_value").agg(F.count(F.lit(1)).alias("_ties"))
    group = [*by, "_spec"]
    placed = _sorted(distinct, group, [_order("_value", descending)])
    inside = Window.partitionBy(*group, "_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("_ties").over(inside), F.lit(0)))
    joined = _join(local, _offsets(placed, group, F.col("_ties")), [*group, "_part"])
    return joined.select(*group, "_value", "_ties", (F.col("_offset") + F.col("_local")).alias("_before"))


def _with_ranks(df: DataFrame, by: list[str], specs: Sequence[tuple[str, str, bool]], rank: Column,
                null_rank: bool) -> DataFrame:
    """Add every ``out`` of ``specs`` (value, out, descending) as ``rank`` of ``_ties`` and ``_before``.

    Values of one type and direction are sorted together.
    """
    if _small_groups(df, by):
        for value, out, descending in specs:
            order = Window.partitionBy(*by).orderBy(_order(value, descending))
            counted = df.withColumns({
                "_before": F.rank().over(order).cast("long") - F.lit(1),
                "_ties": F.count(F.lit(1)).over(order.rangeBetween(Window.currentRow, Window.currentRow)),
            })
            df = counted.withColumn(out, rank if null_rank else F.when(F.col(value).isNotNull(), rank)).drop("_before", "_ties")
        return df
    types, batches = dict(df.dtypes), {}
    for value, _, descending in specs:
        batches.setdefault((types[value], descending), []).append(value)
    tables = {key: _values_before(df, by, values, key[1]) for key, values in batches.items()}
    out_df = df
    for value, out, descending in specs:
        key = (types[value], descending)
        ranks = tables[key].where(F.col("_spec") == batches[key].index(value)).select(
            *by, F.col("_value").alias(value), (rank if null_rank else F.when(F.col("_value").isNotNull(), rank)).alias("_rank"))
        out_df = _join(out_df, ranks, list(dict.fromkeys([*by, value])), "left").withColumn(out, F.col("_rank")).drop("_rank")
    return out_df


def with_min_rank(df: DataFrame, by: str | Sequence[str], value: str, out: str,
                  descending: bool = True, null_rank: bool = False) -> DataFrame:
    """Add ``out`` = 1 + rows of the group ordered strictly before the row's value.

    NULL values get no rank unless ``null_rank`` (then they rank after all values).
    """
    return with_min_ranks(df, by, [(value, out, descending)], null_rank)


def with_min_ranks(df: DataFrame, by: str | Sequence[str], specs: Sequence[tuple[str, str, bool]],
                   null_rank: bool = False) -> DataFrame:
    """Several minimum ranks ``(value, out, descending)`` over the same groups."""
    return _with_ranks(df, _keys(by), specs, (F.col("_before") + F.lit(1)).cast("int"), null_rank)


def with_average_ranks(df: DataFrame, by: str | Sequence[str], specs: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Average ranks ``(value, out, descending)``: the mean of the positions tied values occupy."""
    return _with_ranks(df, _keys(by), specs, F.col("_before") + (F.col("_ties") + F.lit(1)) / F.lit(2.0), False)


def with_average_rank(df: DataFrame, by: str | Sequence[str], value: str, out: str,
                      descending: bool = True) -> DataFrame:
    """Add ``out`` = mean of the 1-based positions the row's tied values occupy; NULL has none."""
    return with_average_ranks(df, by, [(value, out, descending)])


def with_truncated_average_rank(df: DataFrame, by: str | Sequence[str], value: str, out: str,
                                descending: bool = True) -> DataFrame:
    """Average rank truncated to an integer (3.5 -> 3)."""
    tmp = f"_{out}_avg"
    return with_average_rank(df, by, value, tmp, descending).withColumn(
        out, F.floor(F.col(tmp)).cast("int")
    ).drop(tmp)


def with_percent_rank(df: DataFrame, by: str | Sequence[str], value: str, out: str,
                      descending: bool = True) -> DataFrame:
    """Add ``out`` = (rank - 1) / (n - 1) over all rows of the group, NULLs last; 0 when n = 1."""
    by = _keys(by)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = _join(with_min_rank(df, by, value, "_r", descending, null_rank=True), sizes, by)
    pct = F.when(F.col("_n") > 1, (F.col("_r") - F.lit(1)) / (F.col("_n") - F.lit(1))).otherwise(F.lit(0.0))
    return ranked.withColumn(out, pct).drop("_r", "_n")


def with_ordinal(df: DataFrame, by: str | Sequence[str], order: Sequence[tuple[str, bool]], out: str,
                 kind: str = "int") -> DataFrame:
    """Add ``out`` = 1..n in the order given by ``(column, descending)`` pairs, NULLs last per key.

    The last key must make the order total (for example the player id).  ``kind`` is the type of ``out``.
    """
    by = _keys(by)
    keys = [_order(c, d) for c, d in order]
    if _small_groups(df, by):
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*keys)).cast(kind))
    placed = _sorted(df, by, keys)
    joined = _join(placed, _offsets(placed, by, F.lit(1)), [*by, "_part"])
    position = F.col("_offset") + F.col("_id") - F.col("_first") + F.lit(1)
    return joined.withColumn(out, position.cast(kind)).select(*df.columns, out)


def with_running_totals(df: DataFrame, by: str | Sequence[str], order: str, totals: dict[str, str]) -> DataFrame:
    """Add each total ``out: column``: the column's sum over the group's rows up to this one in the order of ``order``.

    ``order`` must not repeat within a group.
    """
    by = _keys(by)
    placed = _sorted(df, by, [_order(order, False)])
    inside = Window.partitionBy(*by, "_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    for out, column in totals.items():
        offsets = _offsets(placed, by, F.col(column)).drop("_first")
        placed = _join(placed.withColumn(out, F.sum(column).over(inside)), offsets, [*by, "_part"])
        placed = placed.withColumn(out, F.col(out) + F.col("_offset")).drop("_offset")
    return placed.select(*df.columns, *totals)


def ordinal(by: str | Sequence[str], *order: Column) -> Column:
    """Positions 1..n by a window; for small groups such as a handful of rows per event."""
    return F.row_number().over(Window.partitionBy(*_keys(by)).orderBy(*order)).cast("int")
