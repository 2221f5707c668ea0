"""Intermediate tables written once to the cluster's shared folder and read back.

A written table cuts the lineage and survives lost executors, so expensive
per-text work runs once however often its result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dunning.plans.workspace import new_run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
