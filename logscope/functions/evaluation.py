"""Paying for an expensive expression only once, however often its value is used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters read instead of computing it again.

    A filter on a plain ``withColumn`` is pushed below it, with a copy of the expression for every mention of the
    column. A filter cannot move below the generator that produces its input.
    """
    return rows.withColumn(name, explode(array(value)))
