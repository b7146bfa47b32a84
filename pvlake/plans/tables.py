"""Named tables in a folder: ``<tables_dir>/<name>.parquet``.

The jobs in ``pvlake.plans`` take the folder that holds the fleet's tables:
``gateway_snapshots`` (landed payloads), ``readings_archive`` (the archive),
``replica_readings`` (its published copy) and ``gateways`` (the registry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake.sources.archive import archive_bootstrap, archive_scan
from pvlake.sources.snapshots import read_snapshot_table, snapshot_scan

SNAPSHOTS = "gateway_snapshots"
ARCHIVE = "readings_archive"
REPLICA = "replica_readings"
GATEWAYS = "gateways"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed snapshot table, every row."""
    return read_snapshot_table(spark, table_path(tables_dir, SNAPSHOTS))


def scan_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot scan set: ``.json``/``.json.gz`` rows with ``poll_ts``."""
    return snapshot_scan(snapshots(spark, tables_dir))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings archive (missing or empty gives zero rows with the full schema)."""
    return archive_bootstrap(spark, table_path(tables_dir, ARCHIVE))


def archive_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings archive; fails when it does not exist."""
    return archive_scan(spark, table_path(tables_dir, ARCHIVE))


def replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published replica of the archive."""
    return archive_bootstrap(spark, table_path(tables_dir, REPLICA))


def gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet registry."""
    return spark.read.parquet(table_path(tables_dir, GATEWAYS))
