"""Which files of a landed zone count: many small ones are rewritten into few large ones, expired dates are taken out.

Nothing in the zone is changed or removed for that. Rewritten files go to a folder inside the zone that Spark passes over, and
a log there says which files count. Its lines for one run appear all at once, when the new files are whole and hold the same rows.
Readers that go by the log (``read_live``) see every remaining row once at any time, also after an interrupted
run; others go on reading the small files. What no longer counts is listed by ``superseded_files``
and left to the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickguard.sources.lake import empty, read_zone

COMPACTED = "_compacted"
TARGET_FILE_BYTES = 256 << 20
#: ``file`` is relative to the zone; it is ``live`` when a run writes it and no longer when a later one replaces it.
_LOG_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("live", T.BooleanType())])


def _relative(uri: str, compacted: bool) -> str:
    """Folder and name of a landed file, with the run's folders in front for a compacted one."""
    return "/".join(unquote(uri).split("/")[-4 if compacted else -2 :])


def _files(spark: SparkSession, zone: str, schema: T.StructType) -> tuple[list[str], list[str]]:
    """Landed and compacted files that count, relative to the zone. Their names pass through the driver, as they do whenever Spark lists a folder."""
    log = read_zone(spark, f"{zone}/{COMPACTED}/log", _LOG_SCHEMA).collect()
    replaced = {row.file for row in log if not row.live}
    landed = {_relative(uri, False) for uri in read_zone(spark, zone, schema).inputFiles()}
    return sorted(landed - replaced), sorted({row.file for row in log if row.live} - replaced)


def _rows(spark: SparkSession, zone: str, schema: T.StructType) -> DataFrame:
    """Rows of all files that count, with ``_file`` (path, size and the row's place in it)."""
    where = F.struct(*[F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_size", "row_index")])
    out = None
    for files, base in zip(_files(spark, zone, schema), (zone, f"{zone}/{COMPACTED}")):
        if files:
            read = spark.read.schema(schema).option("basePath", base).parquet(*[f"{zone}/{name}" for name in files])
            read = read.select(*schema.fieldNames(), where.alias("_file"))
            out = read if out is None else out.unionByName(read)
    return out if out is not None else empty(spark, schema).withColumn("_file", F.lit(None).cast("struct<file_path:string,file_size:long,row_index:long>"))


def read_live(spark: SparkSession, zone: str, schema: T.StructType) -> DataFrame:
    """All rows of the zone, from large files where there are some."""
    return _rows(spark, zone, schema).drop("_file")


def superseded_files(spark: SparkSession, zone: str) -> DataFrame:
    """Files, relative to the zone, that readers by the log no longer need."""
    return read_zone(spark, f"{zone}/{COMPACTED}/log", _LOG_SCHEMA).where("not live").select("file")


def _log(spark: SparkSession, zone: str, replaced: list[str], added: list[str]) -> None:
    lines = [(name, False) for name in replaced] + [(name, True) for name in added]
    # One file, so that all lines appear at once.
    spark.createDataFrame(lines, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{zone}/{COMPACTED}/log")


def _per_date(rows: DataFrame, date_col: str) -> dict:
    """Files, bytes, rows and a checksum over all rows of each date."""
    files = rows.groupBy(date_col, "_file.file_path", "_file.file_size").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*[c for c in rows.columns if c != "_file"]).cast("decimal(38,0)")).alias("checksum")
    )
    small = F.count_if(~F.contains("file_path", F.lit(f"/{COMPACTED}/"))).alias("landed")
    sizes = [F.sum(c).alias(c) for c in ("rows", "checksum")]
    return {r[date_col]: r for r in files.groupBy(date_col).agg(F.count(F.lit(1)).alias("files"), small, F.sum("file_size").alias("bytes"), *sizes).collect()}


def compact_zone(spark: SparkSession, zone: str, schema: T.StructType, date_col: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each date partition into as few files of about ``target_bytes`` as hold it.

    Returns ``partition_date, rows, files_before, files_after``. Dates that have only compacted files, or few enough, stay as they are, so
    a second run changes nothing. One run at a time; a stream may go on writing to the zone meanwhile.
    """
    files_before = _files(spark, zone, schema)
    rows = _rows(spark, zone, schema)
    before = _per_date(rows, date_col)
    needed = {date: -(-r.bytes // target_bytes) for date, r in before.items() if date is not None}
    chosen = {date: n for date, n in needed.items() if before[date].landed and before[date].files > n}
    after = dict(before)
    if chosen:
        run = f"{COMPACTED}/run={uuid.uuid4().hex}"
        goals = spark.createDataFrame(list(chosen.items()), T.StructType([schema[date_col], T.StructField("_files", T.LongType())]))
        # Rows are dealt by their place, which is the same if a task runs again; equal rows do not meet in one file.
        share = F.pmod(F.xxhash64("_file.file_path", "_file.row_index"), F.col("_files")).alias("_share")
        dealt = rows.where(F.col(date_col).isin(list(chosen))).join(F.broadcast(goals), date_col).select(*schema.fieldNames(), share)
        dealt.repartition(sum(chosen.values()), date_col, "_share").drop("_share").write.partitionBy(date_col).parquet(f"{zone}/{run}")

        where = F.struct("_metadata.file_path", "_metadata.file_size")
        written = spark.read.schema(schema).parquet(f"{zone}/{run}")
        new = _per_date(written.select(*schema.fieldNames(), where.alias("_file")), date_col)
        for date in chosen:
            if date not in new or (new[date].rows, new[date].checksum) != (before[date].rows, before[date].checksum):
                raise RuntimeError(f"{zone}: the rewritten files of {date} do not hold the rows of the old ones; the old ones stay")
        folders = {f"{date_col}={date}" for date in chosen}
        old = [name for names in files_before for name in names if name.split("/")[-2] in folders]
        _log(spark, zone, old, [_relative(uri, True) for uri in written.inputFiles()])
        after |= new
    report = [(date, r.rows, r.files, after[date].files) for date, r in before.items()]
    return spark.createDataFrame(report, "partition_date date, rows long, files_before long, files_after long")


def expire_dates(spark: SparkSession, zone: str, schema: T.StructType, date_col: str, oldest: dt.date) -> DataFrame:
    """Take all dates before ``oldest`` out of the zone; returns ``partition_date, rows, expired`` for every date it had.

    Rows of an expired date that land later count until the next run.
    """
    live = read_live(spark, zone, schema)
    counts = live.groupBy(F.col(date_col).alias("partition_date")).agg(F.count(F.lit(1)).alias("rows")).collect()
    expired = {f"{date_col}={r.partition_date}" for r in counts if r.partition_date is not None and r.partition_date < oldest}
    gone = [name for names in _files(spark, zone, schema) for name in names if name.split("/")[-2] in expired]
    if gone:
        _log(spark, zone, gone, [])
    report = [(r.partition_date, r.rows, r.partition_date < oldest) for r in counts if r.partition_date is not None]
    return spark.createDataFrame(report, "partition_date date, rows long, expired boolean")
