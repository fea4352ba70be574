"""Where jobs write: table folders under the warehouse root."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fairway.session import warehouse_root
from fairway.sources.sinks import read_current, replace_table


def dataset_warehouse(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> str:
    """The warehouse a job writes to: the one given, else a folder of the session's
    warehouse that belongs to this tables folder, so jobs over different inputs
    never read each other's stored models, tables or stream progress."""
    if warehouse:
        return warehouse.rstrip("/")
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{tag}"


def table_location(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    """Folder of table ``name`` in the warehouse."""
    root = (warehouse or warehouse_root(spark)).rstrip("/")
    return f"{root}/{name}"


def publish(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None = None,
            keep_empty: bool = False) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` and return the stored rows.

    Reading back the written version cuts the lineage, so later steps start
    from the stored table instead of recomputing the plan.  An empty result is
    returned as it is, and stored only with ``keep_empty``.
    """
    location = table_location(spark, name, warehouse)
    if replace_table(df, location, keep_empty) == 0:
        return df
    return read_current(spark, location)
