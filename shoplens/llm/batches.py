"""Add computed columns to a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Compute = Callable[[pa.RecordBatch], dict[str, object]]
#: Rows handed to a Python worker at once, unless the session says otherwise.  Texts can be long,
#: and a worker holds several copies of a batch.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of texts small in a session that has not chosen their size."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, BATCH_ROWS)


def with_computed(df: DataFrame, schema: str, compute: Compute) -> DataFrame:
    """``df`` with the columns of ``schema`` (DDL) that ``compute`` returns for each batch.

    Columns that ``df`` already has under these names are replaced, in their place; the
    others follow at the end.  ``compute`` sees all columns of ``df``.
    """
    bound_batches(df.sparkSession)
    added = T.StructType.fromDDL(schema)
    types = {f.name: f for f in added}
    fields = [types.get(f.name, f) for f in df.schema] + [f for f in added if f.name not in df.columns]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch)
            columns = [new[n] if n in new else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return df.mapInArrow(run, T.StructType(fields))
