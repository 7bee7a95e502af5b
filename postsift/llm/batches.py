"""Row-wise work on Arrow batches that keeps every column of the input.

The input row travels as one struct, so columns that an operator adds can
never clash with columns the caller already has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

ROW = "doc"
SLICE_BYTES = 8 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (offset, length) ranges of at most ``limit`` text bytes, or of one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes):
        if held + size > limit and i > start:
            yield start, i - start
            start, held = i, 0
        held += int(size)
    if len(sizes) > start:
        yield start, len(sizes) - start


def map_texts(df: DataFrame, text: str, columns: str,
              work: Callable[[], Callable[[pa.Array], list[pa.Array]]],
              keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from a text column, a bounded slice of texts at a time.

    ``work()`` is called once per task and returns a function from an array of
    texts to one array per added column.  The result has the column ``doc``, a
    struct of the input columns (those in ``keep``, else all), followed by the
    added ones, which ``columns`` declares as DDL.
    """
    kept = df.columns if keep is None else keep
    # The text travels inside the row struct when it is kept, else beside it.
    inside = text in kept
    narrow = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias(ROW),
                       *([] if inside else [F.col(f"`{text}`").cast("string").alias("text")]))
    schema = StructType([StructField(ROW, narrow.schema[ROW].dataType), *StructType.fromDDL(columns).fields])
    at = kept.index(text) if inside else -1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = work()
        for batch in batches:
            texts = batch.column(0).field(at) if inside else batch.column(1)
            for offset, length in slices(texts, slice_bytes):
                added = compute(texts.slice(offset, length))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(offset, length), *added], names=schema.names)

    return narrow.mapInArrow(run, schema)


def unwrap(df: DataFrame) -> DataFrame:
    """The input columns of ``map_texts`` again, without the added ones."""
    return df.select(f"{ROW}.*")
