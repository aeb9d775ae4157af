"""Reading text tables and walking their rows in bounded slices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that array code handles at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Rows that array code handles at once.
SLICE_ROWS = 512


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(doc_id.cast("string")) % modulus


def text_slices(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of consecutive rows of a string column.

    ``offsets`` has one entry more than there are rows and starts at 0; a null
    text counts as empty.  The bytes are the UTF-8 of all texts, one after
    another.
    """
    texts = batch.column(column)
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(texts))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last
