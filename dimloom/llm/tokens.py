"""Token counts of whole texts without making their ids.

A text's count is the sum over its pre-tokens of the pieces each has.  The pieces of a
distinct pre-token are counted once per worker; the counts are then joined to the
pre-tokens of each text by position in the batch, so nothing is shuffled and no id
list exists.  Counts equal those of the tokenizer library on the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import slices
from dimloom.llm.pieces import piece_table


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: the id, ``n_bytes`` in UTF-8, ``n_tokens``, and ``over_limit``.

    ``tokenizer`` is the path, on every machine, of a tokenizers ``.json`` or a
    sentencepiece ``.model``.  No begin, end or other special token is added; special
    strings inside a text count as the library counts them.  A null text counts as
    empty: 0 bytes, 0 tokens.  Ids may repeat or be null; other columns are
    ignored, but for those of ``keep``, which come last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer)
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(table.counts(batch.column("text"))), *(batch.column(c) for c in keep)], names=[id_column, "n_bytes", "n_tokens", *keep])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), *keep)
    kind = rows.schema["id"].dataType.simpleString()
    more = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long{more}").withColumn("over_limit", F.col("n_tokens") > limit)
