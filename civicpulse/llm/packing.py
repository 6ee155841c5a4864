"""Packing of tokenised documents into sequences of a fixed length: concatenate and cut.

All documents are laid end to end on one line of tokens, and the line is cut every ``length`` tokens.
The first pass encodes each text once and keeps the ids with their place within the partition. The
partitions' token totals, one number each, are summed up to give every partition's start on the line.
The second pass moves each document to its global place and cuts it there. A window that spans several
documents or partitions is simply the pieces that carry its number; only the last one can be short.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.encoders import default_tokenizer, encoder, read_tokenizer
from civicpulse.llm.staging import staged, table

OUTPUT_TOKENS = 1 << 20


def encoded_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each text's ids and end id, with its part of the table (by default its partition) and its first token's place there."""
    kind, content = read_tokenizer(tokenizer_path)

    def encode(batches):
        ids_of, part, place = encoder(kind, content), None, 0
        partition = f"{TaskContext.get().partitionId():010d}"
        kept = np.uint16 if max(ids_of.size, end_id) < 2**16 else np.uint32
        for batch in batches:
            rows, starts, ids, held = [], [], [], 0
            parts = pc.fill_null(batch.column(2), partition)
            for row, (text, own_part) in enumerate(zip(batch.column(1), parts.to_pylist(), strict=True)):
                if own_part != part:
                    part, place = own_part, 0
                own = np.append(ids_of.encode(text.as_py() or ""), end_id).astype(kept)
                rows.append(row)
                starts.append(place)
                ids.append(own.tobytes())
                place += len(own)
                held += len(own)
                if held >= OUTPUT_TOKENS or row == batch.num_rows - 1:
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array(rows)), parts.take(pa.array(rows)), pa.array(starts, pa.int64()),
                         pa.array([kept().itemsize] * len(rows), pa.int32()), pa.array(ids, pa.binary())],
                        names=["doc_id", "part", "place", "width", "ids"])
                    rows, starts, ids, held = [], [], [], 0

    return docs.mapInArrow(encode, "doc_id long, part string, place long, width int, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", part: Column | None = None) -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens, each text followed by ``end_id``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit). Every token is in exactly one piece, and only the last sequence can
    be short. A null or empty text is its end id alone; repeated rows are packed as often as they occur.
    Other columns of ``docs`` are not used, whatever their names.

    Texts are packed in the order of the table's partitions. ``part`` (a string) gives another order: its values name
    stretches of rows that stand together, and these are packed by name.
    """
    part = F.lit(None) if part is None else part
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), part.cast("string").alias("part"))
    encoded = staged(encoded_documents(docs, tokenizer_path, end_id), "encoded")
    totals = dict(encoded.groupBy("part").agg(F.sum(F.length("ids") / F.col("width")).cast("long")).collect())
    parts = sorted(totals)
    first = dict(zip(parts, accumulate([0, *(totals[p] for p in parts)]), strict=False))

    def cut(batches):
        for batch in batches:
            pieces, held = [], 0
            for doc_id, part, place, width, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                line = first[part] + place
                begin = 0
                while begin < len(ids):
                    sequence, offset = divmod(line + begin, length)
                    end = min(len(ids), begin + length - offset)
                    pieces.append((doc_id, begin, end - begin, len(ids), sequence, offset, ids[begin:end].tobytes()))
                    begin = end
                held += len(ids)
                if held >= OUTPUT_TOKENS:
                    yield table_of(pieces)
                    pieces, held = [], 0
            yield table_of(pieces)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [*[pa.int64()] * 6, pa.binary()]

    def table_of(pieces):
        columns = zip(*pieces, strict=True) if pieces else [[]] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return encoded.select("doc_id", "part", "place", "width", "ids").mapInArrow(
        cut, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of ``documents`` in sequences of 1,024 tokens, with a checksum in place of the ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
