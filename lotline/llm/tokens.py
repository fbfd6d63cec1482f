"""Tokenize documents with a pretrained tokenizer from the ``tokenizers`` library."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substr,
    transform,
)

from lotline.llm.arrays import as_binary, iter_chunks
from lotline.llm.frames import PassthroughColumns, valid_utf8_text, let
from lotline.llm.word_encoder import WordEncoder, is_safe_to_split


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_bytes: int = 4,
    plain_text: bool = False,
) -> DataFrame:
    """Add ``ids`` (the text's token ids followed by ``end_id``) and their count, ``n_tokens``.

    Ids are packed as little-endian unsigned integers of ``id_bytes`` bytes each. No other special
    tokens are added, so an empty text yields only ``end_id``. Special token strings in the text
    are encoded as those tokens unless ``plain_text`` is set. Rows are encoded independently. The
    tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    added_ids = (token["id"] for token in config.get("added_tokens", []))
    if max(len(config["model"]["vocab"]) - 1, end_id, *added_ids) >= 256**id_bytes:
        raise ValueError(f"The ids of {tokenizer_file} do not fit in {id_bytes} bytes.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    by_word = is_safe_to_split(config)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer_broadcast.value, by_word, plain_text)
        for texts in batches:
            encoded = []
            for chunk in iter_chunks(texts):
                ids, offsets = encoder.encode(texts[chunk])
                terminated_ids = np.insert(
                    ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
                )
                encoded.append(
                    as_binary(terminated_ids, offsets + np.arange(len(offsets)))
                )
            yield pa.chunked_array(encoded, pa.binary()).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and encode twice.
    passthrough = PassthroughColumns(
        docs, ids=encode.asNondeterministic()(valid_utf8_text())
    )
    with_counts = passthrough.rows.withColumn(
        "n_tokens", expr(f"length(ids) div {id_bytes}")
    )
    return passthrough.restore(with_counts, "ids", "n_tokens")


def split_token_ids(first_length: Column, length: int) -> Column:
    """Split a row's ``ids`` into a first chunk of up to ``first_length``, then ``length`` each.

    Returns an array of ``(start, length, ids)`` structs, with start and length in tokens.
    """
    n_tokens = col("n_tokens")
    n_extra_chunks = greatest(ceil((n_tokens - first_length) / length), lit(0))

    def get_chunk(ids: Column, index: Column) -> Column:
        id_bytes = (F.length(ids) / n_tokens).cast("int")
        start = greatest(first_length + (index - 1) * length, lit(0))
        size = least(first_length + index * length, n_tokens) - start
        chunk_ids = substr(
            ids, (start * id_bytes + 1).cast("int"), (size * id_bytes).cast("int")
        )
        return struct(
            start.alias("start"), size.alias("length"), chunk_ids.alias("ids")
        )

    indexes = sequence(lit(0), n_extra_chunks)
    return let(
        col("ids"), lambda ids: transform(indexes, lambda index: get_chunk(ids, index))
    )
