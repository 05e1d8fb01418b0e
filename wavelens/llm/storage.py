"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wavelens.session import shared_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back: later steps neither repeat its work nor depend on the
    executors that did it."""
    path = f"{shared_root(df.sparkSession)}/wavelens-llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
