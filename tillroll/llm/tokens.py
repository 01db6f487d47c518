"""Tokenize documents with a ``tokenizers`` vocabulary and chunk the token ids to a model's context length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from tillroll.functions.columns import as_column
from tillroll.llm.expressions import text_or_empty
from tillroll.llm.workers import iter_python_values, map_batches, release_memory

TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 16 * 2**20
_WORD_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 32


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens``; the last may be shorter.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (packed little-endian uint32). Null or empty text yields only ``end_id``. Duplicate rows and null ids are
    processed like any other row. The vocabulary file is only needed on the driver.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(vocabulary.value)
        for table in _coalesce_batches(batches):
            sequences = (
                np.append(ids, end_id).astype(TOKEN_ID_DTYPE)
                for ids in encoder.encode(table["text"])
            )
            pieces = [
                (
                    row_index,
                    start // max_tokens,
                    start,
                    len(piece := ids[start : start + max_tokens]),
                    piece.tobytes(),
                )
                for row_index, ids in enumerate(sequences)
                for start in range(0, len(ids), max_tokens)
            ]
            row_indices, piece_indices, *other_columns = zip(*pieces, strict=True)
            doc_ids = table["doc_id"].combine_chunks().take(list(row_indices))
            columns = [
                doc_ids,
                pa.array(piece_indices, pa.int32()),
                *map(pa.array, other_columns),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = documents.select(
        as_column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts,
        tokenize_batches,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into larger tables, so that more repeated words are deduplicated before encoding."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _TEXT_BYTES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class _CachingEncoder:
    """Encodes batches of texts. If the tokenizer discards whitespace, each distinct word is encoded only once.

    The first words that a process sees, which tend to be the frequent ones, are cached for later batches.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        probe = " One two,\tthree's\r\n\n4  five\v(six)\f- "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit the words encoded in one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        if not self._by_word:
            yield from (
                np.array(self._ids(text), TOKEN_ID_DTYPE)
                for text in iter_python_values(texts)
            )
            return
        offsets, dict_chunks = [], []
        for words in map(pc.ascii_split_whitespace, texts.cast(pa.string()).chunks):
            offsets.append(words.offsets.to_pylist())
            dict_chunks.append(words.values.dictionary_encode())
        release_memory()
        dict_chunks = pa.chunked_array(dict_chunks).unify_dictionaries().chunks
        ids_by_word = self._look_up(dict_chunks[0].dictionary)
        release_memory()
        for words, chunk_offsets in zip(dict_chunks, offsets, strict=True):
            for start, end in pairwise(chunk_offsets):
                yield ids_by_word.take(words.indices[start:end]).values.to_numpy()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        match_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known_words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + new_words.nbytes <= _WORD_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        groups = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids("\n".join(group) + "\n") for group in groups),
            TOKEN_ID_DTYPE,
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(
            np.append(0, end_offsets), ids[~is_delimiter]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=2)
def _get_encoder(vocabulary: str) -> _CachingEncoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(vocabulary)
