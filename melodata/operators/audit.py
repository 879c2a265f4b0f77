"""The schema of every stage and sink table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def schema_audit(spark: SparkSession, stages: Mapping[str, DataFrame]) -> DataFrame:
    """(stage, position, column_name, data_type, nullable) for every column of every stage.

    Only the schemas travel through the driver; no data is read.
    """
    rows = [
        (stage, i + 1, field.name, field.dataType.simpleString(), field.nullable)
        for stage, df in stages.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "stage string, position int, column_name string, data_type string, nullable boolean"
    )
