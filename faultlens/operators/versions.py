"""Tables whose folders are replaced one by one and put in force all at once.

Rows are spread over folders by a key, such as a day.  A change writes new folders for the keys
that it touches and leaves the old ones in place.  A list says which folder holds each key; a
reader takes the list that was committed last, so a change that is stopped has no effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Folders = dict[str | None, str]


def write_folders(rows: DataFrame, key: Column, root: str) -> Folders:
    """Write ``rows`` to new folders below ``root``, one for each value of ``key``; return them by key."""
    version = f"{root}/versions/{uuid.uuid4().hex}"
    keyed = rows.withColumn("folder", key.cast("string"))
    # A large folder is split over several writers.
    keyed.hint("rebalance", "folder").write.partitionBy("folder").parquet(version)
    written = rows.sparkSession.read.schema(T.StructType([T.StructField("folder", T.StringType())])).parquet(version)
    keys = [r["folder"] for r in written.distinct().collect()]
    return {k: f"{version}/folder={'__HIVE_DEFAULT_PARTITION__' if k is None else k}" for k in keys}


def read_folders(spark: SparkSession, folders: list[str], schema: T.StructType | str) -> DataFrame:
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return spark.createDataFrame([], schema).where("false")  # known to be empty, so joins with it move no rows


def save_list(spark: SparkSession, folders: Folders, root: str) -> str:
    """Store which folder holds each key; return the path of the list."""
    path = f"{root}/lists/{uuid.uuid4().hex}"
    spark.createDataFrame(list(folders.items()), "key string, folder string").coalesce(1).write.parquet(path)
    return path


def load_list(spark: SparkSession, path: str) -> Folders:
    return {r["key"]: r["folder"] for r in spark.read.schema("key string, folder string").parquet(path).collect()}
