"""SentencePiece encoding and decoding, with long documents parallelised across tasks by a max-plus scan.

A long document is split into chunks at fixed offsets, possibly mid-word. Each chunk yields a transfer matrix between
the possible states at its two boundaries. The matrices are small and combine associatively, which determines the
state at every boundary. Each chunk is then backtraced independently between its two boundary states.
"""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.llm.expressions import columns_except, with_struct_fields
from tillroll.llm.max_plus import find_best_path
from tillroll.llm.piece_model import Chunk, load_piece_model
from tillroll.llm.workers import make_arrow_udf, iter_python_values
from tillroll.scratch import stage

_IDS_TYPE = pa.list_(pa.int32())
_CHUNKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_MATRIX_TYPE = pa.list_(
    pa.struct({"before": pa.int32(), "after": pa.int32(), "weight": pa.float64()})
)
_STATES_TYPE = pa.list_(pa.struct({"before": pa.int32(), "after": pa.int32()}))


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    chunk_characters: int = 32_768,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with token ``ids``, equivalent to encoding the whole text without BOS or EOS tokens.

    Texts longer than ``chunk_characters`` use the scan. Shorter texts form a single chunk with known boundary states
    and are encoded in place. Null text gives null, and empty text an empty array. Duplicate rows are preserved, and no
    id column is required. With a unigram model, ties between segmentations of a long text may be broken differently
    than in the library. An existing ``ids`` column is replaced, other columns pass through, and empty input gives
    empty output.
    """
    model = _broadcast_model(documents, model_path)
    if chunk_characters < load_piece_model(model.value).longest_piece:
        raise ValueError(
            "A chunk must be at least as long as the model's longest piece"
        )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encode = load_piece_model(model.value).processor.encode
        return pa.array(
            [
                None if text is None else np.array(encode(text), np.int32)
                for text in iter_python_values(texts)
            ],
            _IDS_TYPE,
        )

    other_columns = columns_except(documents, [text_column, "ids"])
    # The placeholder keeps the struct non-empty, so a text-only table can still be staged.
    row = F.struct(
        F.lit(0),
        *(
            as_column(name).alias(str(index))
            for index, name in enumerate(other_columns)
        ),
    )
    nested = documents.select(row.alias("row"), as_column(text_column).alias("text"))
    needs_chunking = F.coalesce(F.length("text") > chunk_characters, F.lit(False))
    encode_udf = make_arrow_udf(documents.sparkSession, encode_batch, "array<int>")
    short_encoded = nested.filter(~needs_chunking).select(
        "row", encode_udf("text").alias("ids")
    )
    encoded = short_encoded.union(
        _scan(nested.filter(needs_chunking), model, chunk_characters)
    )
    return encoded.select(
        *(
            F.col("row")[str(index)].alias(name)
            for index, name in enumerate(other_columns)
        ),
        "ids",
    )


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    *,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode token ids into a text column, without a shuffle.

    Null gives null, and an empty array gives empty text. Null or out-of-vocabulary ids decode as the unknown piece.
    The result is the normalised text; even a model without normalisation decodes U+2581 as a space.
    """
    model = _broadcast_model(encoded, model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        processor = load_piece_model(model.value).processor

        def decode_ids(ids: np.ndarray) -> str:
            return processor.decode(
                np.where(
                    (ids >= 0) & (ids < len(processor)), ids, processor.unk_id()
                ).tolist()
            )

        texts = [
            decode_ids(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else None
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    decode_udf = make_arrow_udf(encoded.sparkSession, decode_batch, "string")
    return with_struct_fields(
        encoded,
        F.struct(decode_udf(as_column(ids_column)).alias("text")),
        [text_column],
    )


def _scan(
    long_documents: DataFrame, model: Broadcast, chunk_characters: int
) -> DataFrame:
    spark = long_documents.sparkSession

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        split = load_piece_model(model.value).chunks
        return pa.array(
            [
                list(map(tuple, split(text, chunk_characters)))
                for text in iter_python_values(texts)
            ],
            _CHUNKS_TYPE,
        )

    def compute_matrices(chunks: pa.Array) -> pa.Array:
        matrices = map(
            load_piece_model(model.value).transfer_matrix,
            (Chunk(**chunk) for chunk in iter_python_values(chunks)),
        )
        return pa.array(
            [
                [(*states, weight) for states, weight in matrix.items()]
                for matrix in matrices
            ],
            _MATRIX_TYPE,
        )

    def resolve_boundary_states(chains: pa.Array) -> pa.Array:
        def find_best_states(chain: list[list[dict]]) -> list[int]:
            return find_best_path(
                [
                    {(cell["before"], cell["after"]): cell["weight"] for cell in matrix}
                    for matrix in chain
                ]
            )

        return pa.array(
            [
                list(pairwise(find_best_states(chain)))
                for chain in iter_python_values(chains)
            ],
            _STATES_TYPE,
        )

    def backtrace_chunks(chunks: pa.Array, boundaries: pa.Array) -> pa.Array:
        backtrace = load_piece_model(model.value).backtrace
        pairs = zip(
            iter_python_values(chunks), iter_python_values(boundaries), strict=True
        )
        return pa.array(
            [backtrace(Chunk(**chunk), **states) for chunk, states in pairs], _IDS_TYPE
        )

    split_udf = make_arrow_udf(
        spark, split_into_chunks, "array<struct<text: string, start: int, end: int>>"
    )
    matrix_udf = make_arrow_udf(
        spark,
        compute_matrices,
        "array<struct<before: int, after: int, weight: double>>",
    )
    boundary_udf = make_arrow_udf(
        spark, resolve_boundary_states, "array<struct<before: int, after: int>>"
    )
    backtrace_udf = make_arrow_udf(spark, backtrace_chunks, "array<int>")

    numbered = long_documents.withColumn("document", F.monotonically_increasing_id())
    chunks = numbered.select(
        "document", "row", F.posexplode(split_udf("text")).alias("place", "chunk")
    )
    # Staging materialises the generated ids before they are used as shuffle keys. Only the first chunk stores the row.
    chunks = stage(
        chunks.withColumn("row", F.when(F.col("place") == 0, F.col("row"))), "chunks"
    )
    chunks = chunks.repartition("document", "place")
    # Strings are limited to 2 GB, which bounds the size of both a document's matrices and its token ids.
    chains = (
        chunks.withColumn("matrix", matrix_udf("chunk"))
        .groupBy("document")
        .agg(_collect_ordered("matrix").alias("chain"))
    )
    boundaries = chains.select(
        "document", F.posexplode(boundary_udf("chain")).alias("place", "states")
    )
    encoded_chunks = chunks.join(boundaries, ["document", "place"]).withColumn(
        "ids", backtrace_udf("chunk", "states")
    )
    row = F.any_value("row", ignoreNulls=True)
    ids = F.flatten(_collect_ordered("ids"))
    return (
        encoded_chunks.groupBy("document")
        .agg(row.alias("row"), ids.alias("ids"))
        .drop("document")
    )


def _collect_ordered(column_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", column_name)))[column_name]


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the model bytes, so the file only needs to exist on the driver."""
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
