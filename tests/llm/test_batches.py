from collections.abc import Iterator

import pyarrow as pa

from tarmac.llm.batches import BATCH_BYTES, BYTES_SETTING, map_batches

TEXT_BYTES = 100_000


def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])


def test_batches_end_at_a_number_of_bytes(spark):
    before = spark.conf.get(BYTES_SETTING, None)
    texts = spark.range(0, 200, 1, 1).selectExpr("id", f"repeat('x', {TEXT_BYTES}) AS text")
    try:
        spark.conf.unset(BYTES_SETTING)
        found = map_batches(texts, sizes, "n long, bytes long").collect()
        assert sum(row.n for row in found) == 200
        assert max(row.bytes for row in found) < BATCH_BYTES + 2 * TEXT_BYTES

        spark.conf.set(BYTES_SETTING, "1000000")  # a session's own bound stays
        found = map_batches(texts, sizes, "n long, bytes long").collect()
        assert sum(row.n for row in found) == 200
        assert max(row.bytes for row in found) < 1_000_000 + 2 * TEXT_BYTES
    finally:
        spark.conf.unset(BYTES_SETTING) if before is None else spark.conf.set(BYTES_SETTING, before)
