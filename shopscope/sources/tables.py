"""Readers of the raw input tables, in batch and as streams.

Every reader declares its schema; nothing is inferred.  Paths are arguments: a table is
``<tables_dir>/<name>.parquet`` unless a full path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "app_logs": schemas.APP_LOGS,
    "order_msgs": schemas.ORDER_MSGS,
    "db_changes": schemas.DB_CHANGES,
    "sale_daycount": schemas.SALE_DAYCOUNT,
    "seen_devices": schemas.SEEN_DEVICES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Scan of a catalog table, named as in SQL, that holds the input table ``name``.  A filter
    on its partition column reads the folders of the days asked for only."""
    return spark.table(table).select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Streaming scan of a landing folder holding parquet files of one table.

    New files are picked up in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch and ``file_glob`` restricts the file names taken from the folder.
    Offsets live in the checkpoint of the query that consumes the stream.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it exists."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the path's own file system (local, HDFS,
    object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def stream_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet`` as a stream source, whether it is a
    folder of part files or a single file (then read from its folder by file name)."""
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return stream_table(spark, path, name)
    return stream_table(spark, tables_dir, name, file_glob=f"{name}.parquet")


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Batch scan of a parquet dataset at ``path`` holding the input table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
