"""Results that are replaced as a whole.

A result is written to a new folder below its path. Only once it is complete does
a row below ``published`` name it as the current one, so readers never see half a
result, and a write that fails leaves the earlier result in place. Earlier results
stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

POINTER = "number long, folder string"


def _latest(spark: SparkSession, path: str) -> Row | None:
    try:
        rows = spark.read.schema(POINTER).json(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return rows.orderBy(F.desc("number"), F.desc("folder")).first()


def publish(df: DataFrame, path: str, file_format: str = "parquet", **options: str) -> str:
    """Write ``df`` as the current result of ``path``; returns the folder that holds it."""
    spark, path = df.sparkSession, path.rstrip("/")
    latest = _latest(spark, path)
    number = 1 if latest is None else latest["number"] + 1
    folder = f"result-{number}-{uuid.uuid4().hex[:12]}"
    df.write.format(file_format).options(**options).save(f"{path}/{folder}")
    spark.createDataFrame([(number, folder)], POINTER).coalesce(1).write.mode("append").json(f"{path}/published")
    return f"{path}/{folder}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the current result of ``path``."""
    latest = _latest(spark, path.rstrip("/"))
    if latest is None:
        raise FileNotFoundError(f"no result has been published below {path}")
    return f"{path.rstrip('/')}/{latest['folder']}"
