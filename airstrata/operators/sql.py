"""Run arbitrary Spark SQL over DataFrames."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

INPUT_VIEW = "TEMP"

# Temporary view names are session-scoped, and jobs on several threads may share a session.
_naming = threading.Lock()


def apply_sql(
    df: DataFrame, sql: str, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run `sql` with `df` registered as the temporary view `TEMP` and each of `tables` under its name.

    The views exist only while Spark resolves the query. Existing views are never replaced: a name
    collision raises an error.
    """
    spark = df.sparkSession
    with _naming, ExitStack() as stack:
        for name, table_df in [(INPUT_VIEW, df), *(tables or {}).items()]:
            table_df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(sql)
