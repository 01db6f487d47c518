"""A quality classifier: a factorisation machine over hashed words, structure features and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products of those vectors.
The sum over all pairs is half of ``(Σ xv)² - Σ (xv)²``, so scoring time is linear in a document's feature count.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.columns import as_column
from tillroll.llm.expressions import text_or_empty, with_struct_fields
from tillroll.llm.sampling import sample_labelled_examples
from tillroll.llm.workers import make_arrow_udf, iter_python_values

# Character classes whose relative frequencies in a text are used as structure features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".",
    ",",
    "!?",
    "#*$%&<>",
    "|",
    "\n",
)
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    np.float64,
)
_NUM_STRUCTURE_FEATURES = len(_CHARACTER_CLASSES) + 8
_METADATA_BUCKETS = 2**12
_WORD_BUCKETS = 2**16
_NUM_FEATURES = _NUM_STRUCTURE_FEATURES + _METADATA_BUCKETS + _WORD_BUCKETS
_MAX_Z_SCORE = 4


class SparseFeatures(NamedTuple):
    """A sparse feature vector whose first entries are the structure features."""

    indexes: np.ndarray
    values: np.ndarray


@dataclass
class FactorisationMachine:
    """A factorisation machine. ``parameters`` has one row per feature: its linear weight, then its latent vector."""

    bias: float
    parameters: np.ndarray
    statistic_means: np.ndarray
    statistic_spreads: np.ndarray

    def standardise(self, features: SparseFeatures) -> SparseFeatures:
        """Convert the structure features to clipped z-scores, scaled to about the same norm as the word features."""
        values = features.values.copy()
        z_scores = (
            values[:_NUM_STRUCTURE_FEATURES] - self.statistic_means
        ) / self.statistic_spreads
        values[:_NUM_STRUCTURE_FEATURES] = z_scores.clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        ) / np.sqrt(_NUM_STRUCTURE_FEATURES)
        return SparseFeatures(features.indexes, values)

    def log_odds(self, features: SparseFeatures) -> float:
        """Return the sum of the bias, linear terms and pairwise interactions. Expects standardised features."""
        terms = self.parameters[features.indexes] * features.values[:, None]
        sums = terms.sum(axis=0)
        return float(
            self.bias
            + sums[0]
            + (np.square(sums[1:]).sum() - np.square(terms[:, 1:]).sum()) / 2
        )

    def slopes(self, features: SparseFeatures) -> np.ndarray:
        """Return the gradient of ``log_odds`` with respect to the parameters of the active features."""
        terms = self.parameters[features.indexes] * features.values[:, None]
        term_gradients = terms.sum(axis=0) - terms
        term_gradients[:, 0] = 1
        return term_gradients * features.values[:, None]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> FactorisationMachine:
    """Fit a model on at most ``max_rows`` documents with binary ``labels``, using Adagrad on the logistic loss.

    Sampling and feature extraction run in Spark, so the texts are never collected. Rows with a null id or a label other
    than 0 or 1 are ignored, and duplicate rows count once. With no training examples, every score is 0.5.
    """
    doc_id = as_column(id_column).alias("id")
    valid_labels = labels.select(
        doc_id, as_column(label_column).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    sample = sample_labelled_examples(
        documents.select(
            doc_id, *_build_input_columns(documents, text_column, metadata)
        ),
        valid_labels,
        max_rows,
    )

    def extract_features(texts: pa.Array, facts: pa.Array) -> pa.Array:
        sparse_vector_type = pa.struct(
            {"indexes": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return pa.array(
            [tuple(features) for features in _extract_batch_features(texts, facts)],
            sparse_vector_type,
        )

    extract_udf = make_arrow_udf(
        documents.sparkSession,
        extract_features,
        "indexes array<int>, values array<float>",
    )
    table = (
        sample.select("draw", "label", extract_udf("text", "facts").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    examples = [
        SparseFeatures(
            *(entry[name].values.to_numpy() for name in SparseFeatures._fields)
        )
        for entry in table["features"]
    ]
    return train(examples, table["label"].to_numpy(), rank, steps)


def score_quality(
    documents: DataFrame,
    model: FactorisationMachine,
    *,
    metadata: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text without a shuffle.

    ``metadata`` must list the columns used in training. Null texts are scored as empty, and null metadata is its own
    category. Duplicate rows are kept and get the same score. The hash buckets bound the feature count regardless of
    text length. An existing ``score`` column is overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def quality_score(texts: pa.Array, facts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        log_odds = [
            local_model.log_odds(local_model.standardise(features))
            for features in _extract_batch_features(texts, facts)
        ]
        return pa.array(_sigmoid(np.array(log_odds)), pa.float64())

    score_udf = make_arrow_udf(documents.sparkSession, quality_score, "double")
    return with_struct_fields(
        documents,
        F.struct(
            score_udf(*_build_input_columns(documents, text_column, metadata)).alias(
                "score"
            )
        ),
        ["score"],
    )


def train(
    examples: Sequence[SparseFeatures],
    labels: np.ndarray,
    rank: int,
    steps: int,
    learning_rate: float = 0.1,
    penalty: float = 2.0,
) -> FactorisationMachine:
    """Run about ``steps`` Adagrad updates over shuffled epochs. ``penalty`` is the L2 regularisation strength."""
    if not examples:
        return FactorisationMachine(
            0.0, np.zeros((_NUM_FEATURES, 1), np.float32), np.zeros(1), np.ones(1)
        )
    rng = np.random.default_rng(0)
    feature_counts = np.bincount(
        np.concatenate([example.indexes for example in examples]),
        minlength=_NUM_FEATURES,
    )[:, None]
    structure_features = np.array(
        [example.values[:_NUM_STRUCTURE_FEATURES] for example in examples]
    )
    model = FactorisationMachine(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        (rng.normal(0, 0.01, (_NUM_FEATURES, 1 + rank)) * (feature_counts > 0)).astype(
            np.float32
        ),
        structure_features.mean(axis=0),
        structure_features.std(axis=0) + 0.01,
    )
    examples = [model.standardise(example) for example in examples]
    # Split each feature's L2 penalty across the examples that contain it.
    weight_decay = (penalty / feature_counts.clip(min=1)).astype(np.float32)
    grad_sq_sum = np.ones_like(model.parameters)
    bias_grad_sq_sum = 1.0
    for _ in range(min(max(steps // len(examples), 1), 50)):
        for index in rng.permutation(len(examples)):
            example, active_indexes = examples[index], examples[index].indexes
            error = float(_sigmoid(model.log_odds(example)) - labels[index])
            gradient = (
                error * model.slopes(example)
                + weight_decay[active_indexes] * model.parameters[active_indexes]
            )
            grad_sq_sum[active_indexes] += np.square(gradient)
            model.parameters[active_indexes] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_indexes])
            )
            bias_grad_sq_sum += error**2
            model.bias -= learning_rate * error / bias_grad_sq_sum**0.5
    return model


def document_features(text: bytes, facts: Sequence[int]) -> SparseFeatures:
    """Build a sparse vector of structure features, metadata buckets (``facts``) and square-rooted hashed term frequencies."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint32)
    buckets, counts = np.unique(word_hashes % _WORD_BUCKETS, return_counts=True)
    indexes = [
        np.arange(_NUM_STRUCTURE_FEATURES),
        _NUM_STRUCTURE_FEATURES + np.array(facts),
        _NUM_STRUCTURE_FEATURES + _METADATA_BUCKETS + buckets,
    ]
    values = [
        _compute_structure_features(text, word_hashes, counts),
        np.ones(len(facts)),
        np.sqrt(counts / max(len(word_hashes), 1)),
    ]
    return SparseFeatures(
        np.concatenate(indexes).astype(np.int32),
        np.concatenate(values).astype(np.float32),
    )


def _compute_structure_features(
    text: bytes, word_hashes: np.ndarray, word_counts: np.ndarray
) -> list[float]:
    num_bytes = max(len(text), 1)
    num_words = max(len(word_hashes), 1)
    lines = text.split(b"\n")
    trigram_hashes = np.sort(
        word_hashes[:-2] * np.uint32(31**2)
        + word_hashes[1:-1] * np.uint32(31)
        + word_hashes[2:]
    )
    return [
        *np.sqrt(
            _CHARACTER_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / num_bytes
        ),
        np.log(num_words),
        np.log(num_bytes / num_words),
        len(word_counts) / num_words,
        word_counts.max(initial=0) / num_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / num_words,
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!")) for line in lines) / len(lines),
    ]


def _build_input_columns(
    documents: DataFrame, text_column: str, metadata: Sequence[str]
) -> list[Column]:
    """Return columns for the text as bytes and the metadata hash buckets. Numbers are binned by sign and power of two."""

    def hash_to_bucket(name: str) -> Column:
        value = as_column(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.struct(
                F.signum(value), F.floor(F.log2(F.abs(value.cast("double"))))
            )
        return F.pmod(F.hash(F.lit(name), value), F.lit(_METADATA_BUCKETS))

    metadata_buckets = F.array_distinct(
        F.array(*map(hash_to_bucket, metadata)).cast("array<int>")
    )
    return [
        text_or_empty(text_column).cast("binary").alias("text"),
        metadata_buckets.alias("facts"),
    ]


def _extract_batch_features(
    texts: pa.Array, facts: pa.Array
) -> Iterator[SparseFeatures]:
    return map(document_features, iter_python_values(texts), iter_python_values(facts))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
