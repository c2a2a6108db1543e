"""Ad hoc SQL over named inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register each input as a temporary view and run arbitrary SQL against the views.

    A view lasts for the session or until it is replaced. The query is analyzed before this
    function returns, so replacing a view later never changes an earlier result.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
