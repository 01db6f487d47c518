"""Language identification with a string kernel.

Texts are compared with the blended-spectrum presence kernel: the number of distinct character n-grams they share, over
all lengths up to a limit, normalised so that self-similarity is 1. The Nyström method approximates the full kernel
matrix using a few landmark texts, and a one-vs-rest ridge regression is fitted on the resulting features. N-grams are
hashed, so each text is a binary vector and every step is a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.llm.expressions import text_or_empty, with_struct_fields
from tillroll.llm.sampling import sample_labelled_examples
from tillroll.llm.workers import make_arrow_udf, iter_python_values, map_batches
from tillroll.scratch import stage

UNDETERMINED_LANGUAGE = "und"
LETTER = r"\p{L}"

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARACTERS = 2**20
_MATMUL_BATCH_ROWS = 64
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Linear model with a weight per n-gram bucket and language (landmark vectors times regression coefficients)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_ngram: int

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's predicted language and its score, the language's share of all positive regression outputs.

        Outputs sum to about 1 for texts similar to the training data. Any shortfall is attributed to an unknown language.
        """
        presence = ngram_presence_matrix(texts, self.longest_ngram)
        outputs = (
            presence
            @ self.weights
            / np.sqrt(presence.sum(axis=1, keepdims=True).clip(min=1))
        )
        for text, output in zip(texts, outputs.astype(np.float64), strict=True):
            if self.languages and any(map(str.isalpha, text)):
                scores = output.clip(min=0)
                yield self.languages[output.argmax()], round(
                    scores.max() / max(scores.sum(), 1), 4
                )
            else:
                yield UNDETERMINED_LANGUAGE, 0.0


def fit_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 10_000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of at most ``max_rows`` labelled documents, balanced across languages.

    Rows with a null id, a null label or no letters are ignored, and duplicate rows count once. If no rows remain, the
    model has no languages. Use several ``landmarks`` per language; each takes 256 KB of memory per training task.
    """
    doc_id = as_column(id_column).alias("id")
    labels = documents.select(
        doc_id, as_column(label_column).cast("string").alias("label")
    )
    texts = documents.select(doc_id, as_column(text_column).alias("text"))
    sample = stage(
        sample_labelled_examples(texts, labels, max_rows, balanced=True),
        "language-sample",
    )
    sample = sample.filter(F.col("text").rlike(LETTER))
    languages = tuple(
        sorted(row["label"] for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((_NUM_BUCKETS, 0), np.float32), longest_ngram)

    landmark_bits = _choose_landmarks(sample, landmarks, longest_ngram)
    gram, moments = _normal_equations(sample, landmark_bits, languages, longest_ngram)
    landmark_vectors = _normalise_rows(
        np.unpackbits(landmark_bits, axis=1).astype(np.float32)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmark_vectors @ landmark_vectors.T).astype(np.float64)
    )
    # Drop near-zero eigenvalues: duplicate landmarks make the kernel matrix singular.
    nonzero_mask = eigenvalues > 1e-3
    whitening = eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
    coefficients = np.linalg.solve(
        whitening.T @ gram @ whitening + ridge * np.eye(nonzero_mask.sum()),
        whitening.T @ moments,
    )
    return LanguageModel(
        languages,
        landmark_vectors.T @ (whitening @ coefficients).astype(np.float32),
        longest_ngram,
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed from the full text without a shuffle.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. Ties go to
    the language that sorts first. Duplicate rows are kept, and memory use does not grow with a text's n-gram count.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            result
            for batch in batched(iter_python_values(texts), _MATMUL_BATCH_ROWS)
            for result in broadcast_model.value.predict(batch)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    predict_udf = make_arrow_udf(
        documents.sparkSession, predict_language, "lang_pred string, score double"
    )
    return with_struct_fields(
        documents, predict_udf(text_or_empty(text_column)), ["lang_pred", "score"]
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 1 / 3,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents identified as one of ``languages`` (by default, any of the model's), unchanged.

    Texts unlike any training language, such as those in another script, score below ``min_score`` and are dropped. If
    the model has no languages, only texts that are null or have no letters are dropped.
    """
    if not model.languages:
        return documents.filter(as_column(text_column).rlike(LETTER))
    nested = documents.select(
        F.struct("*").alias("document"), as_column(text_column).alias("text")
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return (
        identify_language(nested, model)
        .filter(is_target_language & (F.col("score") >= min_score))
        .select("document.*")
    )


def ngram_presence_matrix(texts: Sequence[str], longest_ngram: int) -> np.ndarray:
    """Return a binary matrix with one row per text and a 1 in the hash bucket of each lower-cased character n-gram."""
    matrix = np.zeros((len(texts), _NUM_BUCKETS), np.float32)
    for row, text in zip(matrix, texts, strict=True):
        for start in range(0, len(text), _BLOCK_CHARACTERS):
            block = text[start : start + _BLOCK_CHARACTERS + longest_ngram - 1].lower()
            code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for offset in range(longest_ngram):
                hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                row[(hashes >> (32 - _BUCKET_BITS)).astype(np.intp)] = 1
    return matrix


def _normalise_rows(presence: np.ndarray) -> np.ndarray:
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence


def _choose_landmarks(
    sample: DataFrame, num_landmarks: int, longest_ngram: int
) -> np.ndarray:
    """Return the bit-packed n-gram presence vectors of the first ``num_landmarks`` sampled documents."""

    def pack_presence_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                ngram_presence_matrix([text], longest_ngram) > 0
                for text in iter_python_values(batch["text"])
            )
            yield pa.record_batch(
                {"bits": [np.packbits(row).tobytes() for row in rows]}
            )

    landmark_rows = map_batches(
        sample.orderBy("draw", "id", "text").limit(num_landmarks),
        pack_presence_bits,
        "bits binary",
    ).collect()
    return np.array([np.frombuffer(row[0], np.uint8) for row in landmark_rows])


def _normal_equations(
    sample: DataFrame,
    landmark_bits: np.ndarray,
    languages: Sequence[str],
    longest_ngram: int,
) -> list[np.ndarray]:
    """Compute KᵀK and KᵀY, where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmark_bits)
    shape = (len(landmark_bits), len(landmark_bits) + len(languages))

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmark_vectors = _normalise_rows(
            np.unpackbits(broadcast_landmarks.value, axis=1).astype(np.float32)
        )
        total = np.zeros(shape)
        examples = (
            pair
            for batch in batches
            for pair in zip(
                iter_python_values(batch["text"]),
                iter_python_values(batch["label"]),
                strict=True,
            )
        )
        for example_batch in batched(examples, _MATMUL_BATCH_ROWS):
            texts, labels = zip(*example_batch, strict=True)
            kernel = (
                _normalise_rows(ngram_presence_matrix(texts, longest_ngram))
                @ landmark_vectors.T
            ).astype(np.float64)
            total += kernel.T @ np.hstack(
                [kernel, np.array(labels)[:, None] == np.array(languages)]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = map_batches(
        sample.select("text", "label").coalesce(_TRAINING_TASKS),
        sum_products,
        "total binary",
    )
    return np.hsplit(
        sum(np.frombuffer(row[0]).reshape(shape) for row in partial_sums.collect()),
        [len(landmark_bits)],
    )
