"""Reading and writing the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filter push-down reach the Parquet scan through
    Catalyst, so callers simply ``select`` and ``where`` on the result.
    """
    return spark.read.parquet(table_path(data_dir, name))


def _status(spark: SparkSession, path: str):
    """File system and path object for any store that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    store, target = _status(spark, path)
    return store.exists(target)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it does not exist."""
    store, target = _status(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(target)) if store.exists(target) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless it exists; readers see it whole or not at all."""
    store, target = _status(spark, path)
    store.createNewFile(target)


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name pattern) to stream a table from, be it a folder of part files or a single file."""
    path = table_path(data_dir, name)
    store, target = _status(spark, path)
    return (path, None) if store.getFileStatus(target).isDirectory() else (data_dir, f"{name}.parquet")


def materialize(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and read it back.

    This cuts the lineage of iterative jobs (each loop step starts from
    files, not from a growing plan) and makes the step survive lost
    executors: a retried task re-reads files instead of recomputing.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_source(spark: SparkSession, location: str, fmt: str = "parquet", columns: list[str] | None = None,
                options: dict | None = None) -> DataFrame:
    """Read only ``columns`` of a table in any Spark source format.

    ``fmt`` is whatever the cluster has a connector for (parquet, orc, delta,
    bigquery, jdbc, ...); ``location`` is a path or table name as that
    connector expects. Selecting the columns here lets the source prune the
    rest at the scan.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(location) if location else reader.load()
    return df.select(*columns) if columns else df
