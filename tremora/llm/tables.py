"""Tables that cut a job's lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tremora.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the folder that all executors share and return the written table.

    Later steps read the files instead of computing ``df`` again, also after executors are lost.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
