"""Readers and writers for the stored Parquet tables.

A store is a folder holding one ``<name>.parquet`` directory (or file) per table. Jobs never
overwrite a table they read: each new version goes to a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from linkstash import schemas

#: Tables that may lie in buckets, of which a new version writes only those that changed.
BUCKETED = {"postings"}
BUCKETS = 128


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared column types, in declared column order."""
    df = spark.read.parquet(*(_folders(spark, base_dir, name) or [table_path(base_dir, name)]))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def write_version(df: DataFrame, path: str, sort_within: list[str] | None = None,
                  partitions: int | None = None) -> str:
    """Write ``df`` as a new table version at ``path`` and return the path.

    ``sort_within`` orders rows inside each file so Parquet min/max statistics let later
    scans skip row groups (for example bookmarks by ``user_id, created``).
    """
    out = df
    if partitions is not None:
        out = out.repartition(partitions)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.write.mode("errorifexists").parquet(path)
    return path


def write_buckets(df: DataFrame, base_dir: str, name: str, key: str, order: list[str],
                  replaces: str | None = None, only: list[int] | None = None) -> None:
    """Write a table in ``BUCKETS`` folders by a hash of ``key``, each sorted by ``order``.

    With ``replaces``, a store folder whose table lies in buckets too, ``df`` holds the new rows of
    the buckets ``only``; the others stay where they are and a small table names their folders.
    """
    spark = df.sparkSession
    path = table_path(base_dir, name)
    (df.withColumn("bucket", bucket_of(key)).repartitionByRange("bucket", *order).sortWithinPartitions("bucket", *order)
     .write.partitionBy("bucket").parquet(path))
    # At most one row per bucket.
    written = spark.read.schema(StructType([*df.schema, StructField("bucket", IntegerType())])).parquet(path) \
        .select("bucket").distinct().collect()
    folders = {r.bucket: f"{path}/bucket={r.bucket}" for r in written}
    if replaces:
        kept = spark.read.parquet(table_path(replaces, f"{name}_folders")).collect()
        folders |= {r.bucket: r.folder for r in kept if r.bucket not in only}
    rows = F.array(*(F.struct(F.lit(b).alias("bucket"), F.lit(f).alias("folder")) for b, f in sorted(folders.items())))
    spark.range(1).select(F.inline(rows.cast("array<struct<bucket:int,folder:string>>"))).write.parquet(
        table_path(base_dir, f"{name}_folders"))


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def read_buckets(spark: SparkSession, base_dir: str, name: str, buckets: list[int]) -> DataFrame | None:
    """The rows of some buckets of a table, or None if it isn't written in buckets."""
    folders = _folders(spark, base_dir, name, buckets)
    if folders is None:
        return None
    return spark.read.schema(schemas.TABLES[name]).parquet(*folders) if folders else spark.createDataFrame([], schemas.TABLES[name])


def _folders(spark: SparkSession, base_dir: str, name: str, buckets: list[int] | None = None) -> list[str] | None:
    if name not in BUCKETED or written_at(spark, base_dir, f"{name}_folders") is None:
        return None
    rows = spark.read.parquet(table_path(base_dir, f"{name}_folders")).collect()
    return [r.folder for r in rows if buckets is None or r.bucket in buckets]


def written_at(spark: SparkSession, base_dir: str, name: str) -> int | None:
    """When a table's newest file was written, or None without the table (any Hadoop file system)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    return max((f.getModificationTime() for f in files.listStatus(path)), default=0)


def arrivals(spark: SparkSession, base_dir: str, name: str) -> dict[str, str]:
    """Where a stream finds a stored table's files, as ``source_dir`` and ``file_glob``.

    A table is a folder of files or a single file, which lies among those of other tables.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return {"source_dir": table_path(base_dir, name), "file_glob": "*"}
    return {"source_dir": base_dir, "file_glob": path.getName()}
