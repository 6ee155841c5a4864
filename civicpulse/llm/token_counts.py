"""Token counts of whole texts.

Texts are encoded in Arrow functions that return lengths only. Encoding batches hold about the same
number of bytes whatever the row lengths, and long texts are cut where no token can cross the cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.encoders import default_tokenizer, encoder, read_tokenizer, safe_pieces
from civicpulse.llm.staging import table

BATCH_BYTES = 1 << 20


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``.

    One row per row of ``docs``, repeated rows included. A null text counts as empty, with 0 tokens.
    The columns in ``keep`` follow as they are. Others are not used, whatever their names.
    """
    kind, content = read_tokenizer(tokenizer_path)

    def count(batches):
        encode = encoder(kind, content)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            totals = np.zeros(len(texts), np.int64)
            rows, pieces, held = [], [], 0

            def flush():
                np.add.at(totals, np.array(rows, np.int64), encode.lengths(pieces))
                rows.clear()
                pieces.clear()

            for row, text in enumerate(texts):
                text = text.as_py()
                for piece in safe_pieces(text) if encode.can_cut else [text]:
                    rows.append(row)
                    pieces.append(piece)
                    held += len(piece.encode())
                    if held >= BATCH_BYTES:
                        flush()
                        held = 0
            flush()
            yield pa.record_batch([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(totals), *batch.columns[2:]],
                                  names=["doc_id", "n_bytes", "n_tokens", *keep])

    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *keep).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long" + kept)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Token counts of ``documents`` and whether each exceeds a context of ``limit`` tokens."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
