"""Reading lake zones and published marts with their declared schemas.

A zone is a folder of Parquet files, possibly written by a streaming file sink
(then Spark reads only the files its commit log lists) and possibly split into
``name=value`` partition folders. Files are combined by column name against the
declared schema, so a file missing a column gives nulls and extra columns are
dropped. A zone that does not exist yet reads as an empty, typed table; any
other failure is raised.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickguard.schemas import ZONE_SCHEMAS


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _missing_path(err: AnalysisException) -> bool:
    cls = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cls == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_zone(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet zone at ``path`` with the declared ``schema``; missing means empty."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _missing_path(err):
            return empty(spark, schema)
        raise
    return df.select(*schema.fieldNames())


def zone_scan(spark: SparkSession, path: str, zone: str = "lake_valid") -> DataFrame:
    """Read a landed zone or mart by its registered name (lake_valid, lake_dlq, ...)."""
    return read_zone(spark, path, ZONE_SCHEMAS[zone])


class Lake:
    """The landed tables of one deployment: one Parquet dataset per table under ``base``.

    ``base`` may be any Hadoop file-system URI. Each table lives at
    ``{base}/{name}.parquet``, which may be a single file or a folder.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return zone_scan(self.spark, self.path(name), name)

    @property
    def valid(self) -> DataFrame:
        return self.table("lake_valid")

    @property
    def dlq(self) -> DataFrame:
        return self.table("lake_dlq")

    @property
    def flagged(self) -> DataFrame:
        return self.table("lake_flagged")

    @property
    def frames(self) -> DataFrame:
        return self.table("ws_frames")

    @property
    def topic(self) -> DataFrame:
        return self.table("event_topic")

    @property
    def meta(self) -> DataFrame:
        return self.table("market_meta")
