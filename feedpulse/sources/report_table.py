"""The report table: partitioned by ``event_date``, with safe reruns.

A target is either a storage path (Parquet files) or the name of a catalog table; a name
has no ``/`` or ``:`` in it (``db.report`` or ``report``). A daily job replaces only the
partitions of the days it computed (dynamic partition overwrite), so a rerun or a retry
after a failed write leaves exactly one copy of its days and never touches other days.
``mode="append"`` keeps the plain-insert behaviour, where a rerun adds a second copy.
Tasks lost with an executor are simply rerun. A write of several days moves one day after
another into place when it commits, so jobs that must not leave gaps write day by day.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedpulse.schemas import REPORT_COLUMNS, REPORT_SCHEMA

WRITE_MODES = ("overwrite", "append")


def is_table_name(target: str) -> bool:
    """A catalog table name rather than a storage path."""
    return "/" not in target and ":" not in target


def ensure_report_table(spark: SparkSession, target: str) -> None:
    """Create the nine-column report table at ``target`` if it does not exist yet."""
    if is_table_name(target):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in REPORT_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) "
            "USING parquet PARTITIONED BY (event_date)",
            args={"name": target},
        )
        return
    try:
        spark.read.schema(REPORT_SCHEMA).parquet(target).limit(0).collect()
    except AnalysisException:
        (
            spark.createDataFrame([], REPORT_SCHEMA)
            .write.mode("append")
            .partitionBy("event_date")
            .parquet(target)
        )


def read_report_table(spark: SparkSession, target: str) -> DataFrame:
    """The report table with its declared schema and column order."""
    if is_table_name(target):
        spark.catalog.refreshTable(target)
        return spark.table(target).select(*REPORT_COLUMNS)
    return spark.read.schema(REPORT_SCHEMA).parquet(target).select(*REPORT_COLUMNS)


def write_partitions(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    partition_column: str = "event_date",
    replaced: Sequence[object] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_column`` to a path or an existing table.

    ``overwrite`` replaces the partitions present in ``df`` and empties those of ``replaced``
    that are not, so a day without rows ends up without rows; ``append`` adds rows.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "overwrite" and replaced:
        df = df.persist()
        present = {str(r[0]) for r in df.select(partition_column).distinct().collect()}
        _write(df, target, mode, partition_column)
        _empty_partitions(df, target, partition_column, [v for v in replaced if str(v) not in present])
        df.unpersist()
    else:
        _write(df, target, mode, partition_column)


def _empty_partitions(df: DataFrame, target: str, column: str, values: Sequence[object]) -> None:
    """Leave no row in the given partitions of a report table that hold any."""
    spark = df.sparkSession
    if not values:
        return
    if is_table_name(target):
        held = spark.table(target)
    else:
        try:
            held = spark.read.schema(df.schema).parquet(target)
        except AnalysisException:  # nothing was ever written
            return
    stale = held.where(F.col(column).isin(list(values))).select(column).distinct().collect()
    for (value,) in stale:
        if is_table_name(target):
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({column} = '{value}')")
        else:
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{target}/{column}={value}")


def _write(df: DataFrame, target: str, mode: str, partition_column: str) -> None:
    if is_table_name(target):
        _insert_into_table(df, target, overwrite=(mode == "overwrite"))
        return
    writer = df.write.partitionBy(partition_column)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(target)


OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"


def _insert_into_table(df: DataFrame, table: str, overwrite: bool) -> None:
    """Insert into a catalog table, replacing only the partitions present in ``df``.

    A table insert takes its overwrite mode from the session, not from write options, so
    the setting is switched to dynamic for this one insert and then restored.
    """
    spark = df.sparkSession
    # insertInto matches columns by position: follow the table's own order.
    ordered = df.select(*spark.table(table).columns)
    previous = spark.conf.get(OVERWRITE_MODE_SETTING, None)
    spark.conf.set(OVERWRITE_MODE_SETTING, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=overwrite)
    finally:
        if previous is None:
            spark.conf.unset(OVERWRITE_MODE_SETTING)
        else:
            spark.conf.set(OVERWRITE_MODE_SETTING, previous)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/feedpulse/{label}-{uuid.uuid4().hex}"
