"""Batching of texts into size-bounded blocks for NumPy, regardless of partition size.

Spark sends Arrow batches of up to 64 MB, and the executor and its Python worker each hold several
off-heap copies. The limit is therefore lowered to 2 MiB unless the session sets it explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Block:
    """Complete texts concatenated as UTF-8: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    ``rows`` holds their passthrough columns.
    """

    data: bytes
    bounds: np.ndarray
    rows: pa.RecordBatch

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[bytes]:
        """Return each text as bytes."""
        return [self.data[start:stop] for start, stop in pairwise(self.bounds.tolist())]

    def strings(self) -> list[str]:
        """Return the decoded texts, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.texts()]

    def distinct_chunks(
        self, split_mask: np.ndarray
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Split the texts before every marked byte and deduplicate, so each chunk is processed once.

        Returns the distinct chunks, each chunk's index into them, and the texts' offsets in chunks.
        """
        split_mask = np.append(split_mask, True)
        split_mask[self.bounds] = True
        chunk_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(self.data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        encoded = chunks.dictionary_encode()
        text_offsets = np.searchsorted(chunk_offsets, self.bounds)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return distinct, encoded.indices.to_numpy(), text_offsets


BlockFunction = Callable[[Block], Sequence]


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_blocks(
    df: DataFrame,
    func: BlockFunction,
    schema: str,
    carry: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Map each block to any number of rows. ``func`` returns the columns of ``schema``.

    A block exceeds ``BLOCK_BYTES`` by at most one text, since texts are never split.
    """
    return _map_blocks(df, func, StructType.fromDDL(schema), carry, text)


def map_texts(
    df: DataFrame,
    func: BlockFunction,
    schema: str,
    carry: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Return each row's ``carry`` columns, followed by the columns ``func`` computes from its text.

    A result column replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough = [name for name in carry if name.lower() not in result_schema.names]
    output_schema = StructType([*df.select(*passthrough).schema, *result_schema])
    return _map_blocks(
        df,
        lambda block: [*block.rows.select(passthrough).columns, *func(block)],
        output_schema,
        carry,
        text,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Return the segments of ``values`` as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows of the given sizes into slices that exceed ``target_size`` by at most one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def _map_blocks(
    df: DataFrame,
    func: BlockFunction,
    output_schema: StructType,
    carry: Sequence[str],
    text: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(output_schema)
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(4 * BLOCK_BYTES))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            passthrough = batch.remove_column(0)
            sizes = pc.binary_length(texts).to_numpy()
            for row_slice in slice_by_size(sizes, BLOCK_BYTES):
                data = b"".join(texts[row_slice].to_pylist())
                columns = func(
                    Block(
                        data,
                        lengths_to_offsets(sizes[row_slice]),
                        passthrough[row_slice],
                    )
                )
                yield pa.record_batch(list(columns), schema=arrow_schema)

    text_bytes = text_or_empty(text).cast("binary").alias(f"{text} as bytes")
    return df.select(text_bytes, *carry).mapInArrow(process_partition, output_schema)
