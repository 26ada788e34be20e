"""Published results stay readable whatever becomes of the next write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlab.sources.published import current_folder, publish


def test_a_failed_write_leaves_the_earlier_result(spark, scratch):
    path = f"{scratch}/result"
    with pytest.raises(FileNotFoundError):
        current_folder(spark, path)
    publish(spark.range(3), path)
    broken = spark.range(1000).withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("broken"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="broken"):
        publish(broken, path)
    assert spark.read.parquet(current_folder(spark, path)).count() == 3
    assert publish(spark.range(5), path) == current_folder(spark, path)
    assert spark.read.parquet(current_folder(spark, path)).count() == 5
