"""Adding a column that numpy code computes from a text column, without moving rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType


def with_text_column(df: DataFrame, name: str, kind: DataType, text_col: str,
                     compute: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with column ``name``, computed batch by batch from ``text_col``.

    ``compute`` gets a string array and returns as many values.  All other columns pass
    unchanged; one already called ``name`` is replaced.
    """
    df = df.drop(name).withColumn(text_col, F.col(text_col).cast("string"))
    schema = StructType([*df.schema.fields, StructField(name, kind)])
    at = df.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, compute(batch.column(at))], [*batch.schema.names, name])

    return df.mapInArrow(rows, schema)
