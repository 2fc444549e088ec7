"""Arrow batches bounded by bytes, for Python functions over columns of texts or sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Several copies of a batch exist at a time: in the JVM, in the Python worker, and as its result.
BATCH_BYTES = 4 << 20


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow`` with batches that end at BATCH_BYTES, or after the one row that passes it.

    Spark bounds batches by rows only, and ten thousand long texts or shingle sets can fill an executor.
    The bound is a setting of the session, read when the result is computed, so it stays set afterwards.
    A session that has a bound of its own keeps it.
    """
    settings = rows.sparkSession.conf
    if settings.get(BYTES_SETTING, None) is None:
        settings.set(BYTES_SETTING, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)
