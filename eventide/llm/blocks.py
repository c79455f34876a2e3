"""Run a Python function over bounded blocks of documents inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20


def blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of about ``block_bytes``; a longer row stands alone."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column("text")).to_pylist()
        for i, n in enumerate(lengths):
            if i > start and size + (n or 0) > block_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < len(lengths):
            yield batch.slice(start)


def map_texts(docs: DataFrame, schema: str, work: Callable[..., dict], *extra: str,
              keep: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``work(texts, *extra columns)`` to blocks of documents, without a shuffle.

    ``work`` gets lists and returns columns by name as ``schema`` lists them; a
    null text arrives as an empty one.  The columns of ``keep`` come first and
    unchanged, for which ``work`` must return one value per document.
    """
    fields = [docs.schema[c] for c in keep] + StructType.fromDDL(schema).fields
    arrow = to_arrow_schema(StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            texts = [t or "" for t in block.column("text").to_pylist()]
            columns = work(texts, *(block.column(c).to_pylist() for c in extra))
            columns |= {c: block.column(c) for c in keep}
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                      for f in arrow for c in [columns[f.name]]]
            yield pa.RecordBatch.from_arrays(
                [a if a.type == f.type else a.cast(f.type) for a, f in zip(arrays, arrow)], schema=arrow)

    return docs.select(*dict.fromkeys((*keep, "text", *extra))).mapInArrow(run, StructType(fields))
