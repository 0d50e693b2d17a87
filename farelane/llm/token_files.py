"""Store tokenised documents as ORC files for training readers.

One row per document holds its token ids; ORC run-length encodes them, keeps row
indexes per stripe and a Bloom filter on the document ids, so a reader can take
stripes in parallel and skip those without a wanted document.  Rows lie in
ascending order of their ids over all files, and each row says where its tokens
begin in its file, so any token position can be found from one sum per file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.pieces import PieceEncoder, in_blocks
from farelane.llm.work_tables import new_path
from farelane.sources.tables import read_table

END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Bytes of text whose new pieces are encoded together.
_BATCH_BYTES = 24 << 20
_SCHEMA = "doc_id long, file_no int, first_token long, n_tokens long, tokens array<int>"


@lru_cache(maxsize=1)
def _piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file.  A Python worker keeps it, with the pieces it knows, for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        for k in range(0, len(texts), 500):
            for found in tokenizer.encode_batch_fast(texts[k : k + 500], add_special_tokens=False):
                yield np.array(found.ids, np.uint32)

    return PieceEncoder(encode, opens)


def write_token_files(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
    tokenizer_dir: str | None = None, end_id: int = END_OF_DOCUMENT,
) -> None:
    """Encode every whole text, add ``end_id`` and write ORC files under ``path``.

    Columns: ``doc_id``, ``file_no`` (ascending with ``doc_id``), ``first_token``
    (position in the file), ``n_tokens`` and ``tokens``.  A null or empty text has the end id
    alone.  Null ids come first; rows that repeat an id lie side by side in the
    order of their texts.  An empty table gives readable files without rows.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _piece_encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        file_no, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"]
            for lo, hi in in_blocks(pc.binary_length(texts).to_pylist(), _BATCH_BYTES):
                part = batch.slice(lo, hi - lo)
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(part["text"])]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([file_no] * len(ids), pa.int32()), pa.array(position + ends[:-1]), pa.array(np.diff(ends)), tokens],
                    ["doc_id", "file_no", "first_token", "n_tokens", "tokens"],
                )
                position += int(ends[-1])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encoded, _SCHEMA)
        .write.option("compression", "snappy")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "10000")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`write_token_files`; a filter on ``doc_id`` reads only matching stripes."""
    return spark.read.schema(_SCHEMA).orc(path)


def token_positions(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) of each row."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            ends = tokens.offsets.to_numpy()
            ids = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B")
            crcs = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["file_no"], batch["first_token"], pa.array(np.diff(ends), pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "file_no", "first_token", "n_tokens", "ids_crc32"],
            )

    rows = files.mapInArrow(summed, "doc_id long, file_no int, first_token long, n_tokens long, ids_crc32 long")
    # One row per file: its tokens are the sum of its rows' lengths.
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_no", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return rows.join(starts, "file_no").select(
        "doc_id", (F.col("_before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tokens of all documents, read the files back and say where each document lies."""
    path = new_path(spark, "tokens")
    write_token_files(read_table(spark, source_dir, "documents"), path)
    return token_positions(read_token_files(spark, path))
