"""Writing result tables so that readers always see complete ones.

A write puts its rows into a new folder ``<table>/version=<unique id>/`` and then
commits it: the commit log of the parent folder (:mod:`fairway.sources.commits`)
names the current folders of all tables there.  So a job never deletes or
overwrites files it did not create in the same run, a reader never sees a
half-written table, several tables can change in one step, and a job that broke
off is simply run again.  The only removal is of a folder the same call has just
written when it turned out empty or was turned down.

Partitioned tables (forecast results by event and model, the serving extract
by model) are replaced per partition: a write contains only the partitions
it replaces, and the commit keeps the folders of all others.  A read takes the
folders from the commit and is one scan, however many writes there were.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.sources.commits import commit, file_system, read_state

log = logging.getLogger(__name__)

VERSION = "version"


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of files rather than one file."""
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _place(table: str) -> tuple[str, str]:
    """Parent folder and name of a table."""
    root, _, name = table.rstrip("/").rpartition("/")
    return root, name


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` has been written."""
    root, name = _place(table)
    return name in read_state(spark, root)[1]


def _written_rows(spark: SparkSession, target: str) -> int:
    """Rows of a folder just written; one without data files has none."""
    try:
        return spark.read.parquet(target).count()
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return 0


def _write_version(df: DataFrame, table: str, keys: Sequence[str] = (), keep_empty: bool = False,
                   accept: Callable[[], bool] | None = None) -> tuple[str | None, int]:
    """Write ``df`` once to a new folder; return its name and its rows, counted from the written files.

    A folder that came out empty is removed again, unless ``keep_empty`` says that an empty table is a result too.  So
    is one that ``accept``, asked after the write, turns down.
    """
    version = f"{VERSION}={uuid4().hex}"
    if keys:
        # Else every task writes a file to every partition it has rows of.  Large partitions are still split.
        df = df.hint("rebalance", *keys)
    writer = df.write.mode("errorifexists")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(f"{table}/{version}")
    rows = _written_rows(df.sparkSession, f"{table}/{version}") if accept is None or accept() else 0
    log.info("%s: %d rows written", table, rows)
    if rows or keep_empty:
        return version, rows
    fs, own = file_system(df.sparkSession, f"{table}/{version}")
    fs.delete(own, True)
    return None, 0


def replace_tables(frames: Mapping[str, DataFrame], root: str, keep_empty: bool = False) -> dict[str, int]:
    """Replace several tables of the folder ``root`` in one step; return the rows written per table.

    Readers see all the old tables or all the new ones, and a call that fails on the way changes none.  An empty
    frame leaves its table as it is unless ``keep_empty`` is set.
    """
    root = root.rstrip("/")
    written = {name: _write_version(df, f"{root}/{name}", keep_empty=keep_empty) for name, df in frames.items()}
    new = {name: {"": version} for name, (version, _) in written.items() if version}
    if new:
        commit(next(iter(frames.values())).sparkSession, root, lambda state: state | new)
    return {name: rows for name, (_, rows) in written.items()}


def replace_table(df: DataFrame, table: str, keep_empty: bool = False) -> int:
    """Replace ``table`` by the rows of ``df``; return how many they are.

    An empty ``df`` leaves the stored rows in place unless ``keep_empty`` is set.
    """
    root, name = _place(table)
    return replace_tables({name: df}, root, keep_empty)[name]


def replace_table_if(df: DataFrame, table: str, accept: Callable[[], bool]) -> int:
    """Replace ``table`` by the rows of ``df`` if there are any and ``accept``, asked once they are written, agrees."""
    root, name = _place(table)
    version, rows = _write_version(df, table, accept=accept)
    if version:
        commit(df.sparkSession, root, lambda state: state | {name: {"": version}})
    return rows


def read_tables(spark: SparkSession, root: str, names: Iterable[str], number: int | None = None) -> dict[str, DataFrame]:
    """Tables of the folder ``root`` as one commit left them: the newest, or an earlier one by its ``number``.

    Tables that the commit does not hold are left out.
    """
    root = root.rstrip("/")
    state = read_state(spark, root, number)[1]
    return {name: spark.read.parquet(f"{root}/{name}/{state[name]['']}") for name in names if "" in state.get(name, {})}


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of ``table``."""
    root, name = _place(table)
    found = read_tables(spark, root, [name])
    if not found:
        raise FileNotFoundError(f"{table} has not been written")
    return found[name]


def _partitions(spark: SparkSession, folder: str, keys: Sequence[str]) -> list[str]:
    """Partitions in a folder just written, such as ``event_id=14/season=2024``."""
    found = [""]
    for key in keys:
        found = [f"{path}/{name}".lstrip("/") for path in found for name in _list_dirs(spark, f"{folder}/{path}") if name.startswith(f"{key}=")]
    return found


def replace_partitions(df: DataFrame, table: str, keys: Sequence[str]) -> int:
    """Replace the partitions present in ``df``, all in one step; other partitions are untouched.

    An empty ``df`` writes nothing.
    """
    version, rows = _write_version(df, table, keys)
    if version:
        root, name = _place(table)
        new = dict.fromkeys(_partitions(df.sparkSession, f"{table}/{version}", keys), version)
        commit(df.sparkSession, root, lambda state: state | {name: state.get(name, {}) | new})
    return rows


def read_partitions(spark: SparkSession, table: str, keys: Sequence[str],
                    only: dict[str, object] | None = None, among: set[tuple] | None = None) -> DataFrame:
    """Current rows of a partitioned table, optionally of one partition value or ``among`` several.

    The plan has one scan, of the wanted partitions' folders only.  Partition columns come back as strings; callers
    cast them.
    """
    root, name = _place(table)
    held = read_state(spark, root)[1].get(name, {})
    if only:
        asked = {f"{key}={value}" for key, value in only.items()}
        held = {partition: version for partition, version in held.items() if asked <= set(partition.split("/"))}
    if among is not None:
        wanted = {"/".join(f"{key}={value}" for key, value in zip(keys, values, strict=True)) for values in among}
        held = {partition: version for partition, version in held.items() if partition in wanted}
    if not held:
        raise FileNotFoundError(f"no partitions of {table}")
    rows = (
        spark.read.option("basePath", table)
        .option("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .parquet(*sorted(f"{table}/{version}/{partition}" for partition, version in held.items()))
    )
    return rows.select(*[F.col(c) for c in rows.columns if c not in (*keys, VERSION)],
                       *[F.col(k).cast("string").alias(k) for k in keys])
