"""Stored tables by name.

A folder holds one Parquet dataset per table. Timestamps are naive local times,
so every timestamp column is read as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("users", "datasets", "expenses", "upload_files", "upload_lines", "new_entries",
          "budgets", "category_limits", "api_requests", "alerts", "alert_acks", "phrases")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_naive(df: DataFrame) -> DataFrame:
    """Cast zoned timestamp columns to ``timestamp_ntz`` (no-op when already naive)."""
    casts = {f.name: F.col(f.name).cast("timestamp_ntz")
             for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return as_naive(spark.read.parquet(table_path(folder, name)))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet dataset, or None if nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def table_state(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Sizes and times of the files of stored tables; it differs once a table was written anew."""
    state = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        state += sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    return tuple(state)
