"""Packing documents into sequences of a fixed length: concatenate, then cut.

All documents are laid end to end. A first pass tokenizes each partition, writes the ids with
their place in the partition, and sums the partition's tokens; running sums over these totals give
every partition its global offset. A second pass cuts at the multiples of the sequence length. No
token is shuffled, and only the last sequence has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.llm.storage import written
from tributa.llm.words import Memo, slices, text_bytes, word_spans


@lru_cache(maxsize=2)
def word_tokens(path: str) -> Memo:
    """The ids of words, as the tokenizer in the file gives them; one memory for each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return Memo(lambda spans: [x.ids for x in tokenizer.encode_batch_fast([s.decode() for s in spans], add_special_tokens=False)])


def tokenize(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all values end to end, end_id after each, and the n + 1 offsets of the values.

    For tokenizers that drop white space, so that a text's ids are those of its words in order.
    """
    data, ends = text_bytes(column)
    first, last = word_spans(data, ends)
    ids, sizes = word_tokens(path).look_up(data, first, last)
    total = np.concatenate([[0], np.cumsum(sizes)])
    offsets = total[np.searchsorted(first, ends, "left")]
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def pack(docs: DataFrame, path: str, end_id: int, length: int = 2048) -> DataFrame:
    """The pieces that docs (doc_id, text) are cut into, each within one sequence.

    start: the document's ids before the piece; length; ids: binary, little-endian and 32 bits
    each; doc_tokens: all ids of the document, end_id included; sequence_id, from 0; offset: the
    piece's place in its sequence. Null texts are empty and consist of end_id. Rows that repeat a
    doc_id are documents of their own.
    path: a tokenizer file of the `tokenizers` library that drops white space, on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, partition = 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, offsets = tokenize(part.column("text"), path, end_id)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(part.num_rows, partition)), pa.array(at + offsets[:-1]), pa.array(np.diff(offsets)),
                     _binary(ids, offsets)],
                    ["doc_id", "partition", "place", "doc_tokens", "ids"],
                )
                at += len(ids)

    tokens = written(
        docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, partition long, place long, doc_tokens long, ids binary"), "tokens"
    )
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    # broadcast: 16 bytes for each partition that was read, a few MB for a million of them
    starts = totals.select("partition", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"))

    begin = F.col("begin") + F.col("place")
    sequence = F.explode(F.sequence(F.floor(begin / length), F.floor((begin + F.col("doc_tokens") - 1) / length)))
    cut = tokens.join(F.broadcast(starts), "partition").select("doc_id", begin.alias("begin"), "doc_tokens", "ids", sequence.alias("sequence_id"))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("begin"))
    size = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("begin")) - start
    return cut.select("doc_id", start.alias("start"), size.alias("length"), "ids", "doc_tokens", "sequence_id", (F.col("begin") + start - F.col("sequence_id") * length).alias("offset")).withColumn(
        "ids", F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    )


def _binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The ids of each value as little-endian 32-bit numbers."""
    data = pa.py_buffer(ids.astype("<u4").tobytes())
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype(np.int32).tobytes()), data])
