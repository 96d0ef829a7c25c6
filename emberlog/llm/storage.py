"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from emberlog.session import checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
"""Spark's setting to remove a query's shuffle files as soon as it has ended."""


def stored(df: DataFrame, label: str, partition_by: Iterable[str] = (), version: str = "v1") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return the written table.

    Later steps read the table instead of computing it again, and survive the loss of executors. The shuffle files of the
    write are removed when it has ended, since nothing reads them again. Parquet's ``version`` v2 stores sorted numbers in fewer bytes.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").option("parquet.writer.version", version).partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
