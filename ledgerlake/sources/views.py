"""Running SQL over DataFrames.

:func:`sql_over_views` registers each DataFrame as a temporary view under a
fresh name, substitutes the names into the statement's ``{placeholders}``
and returns the lazy result, so SQL written with CTEs and scalar
subqueries goes through the same optimizer as DataFrame code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, values: dict[str, object] | None = None,
                   **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``{name}`` placeholders bound to the given literals and DataFrames."""
    names = dict(values or {})
    for key, df in frames.items():
        view = f"v_{key}_{uuid.uuid4().hex[:8]}"
        df.createOrReplaceTempView(view)
        names[key] = view
    return spark.sql(sql.format(**names))
