"""Column expressions for assigning, normalising and comparing labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column, quote_identifier

SPEND_SEGMENTS = ("low_spenders", "medium_spenders", "high_spenders")


def label_by_thresholds(
    value: ColumnOrName,
    thresholds: Sequence[Column | float | None],
    labels: Sequence = SPEND_SEGMENTS,
) -> Column:
    """Bucket ``value`` by ascending ``thresholds`` and return the bucket's label. Upper bounds are inclusive."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError(
            f"{len(thresholds)} cuts need {len(thresholds) + 1} labels, not {len(labels)}"
        )
    label = F.lit(labels[0])
    for threshold, upper_label in zip(thresholds, labels[1:], strict=True):
        label = F.when(as_column(value) > threshold, F.lit(upper_label)).otherwise(
            label
        )
    return label


def nearest_centroid(
    features_column: str, centroids: Mapping[int, Sequence[float]]
) -> Column:
    """Return the squared ``distance`` and ``number`` of the centroid nearest an array column (lowest number on ties)."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        distance_sql = " + ".join(
            f"pow({quote_identifier(features_column)}[{axis}] - double('{coord!r}'), 2)"
            for axis, coord in enumerate(centroid)
        )
        candidates.append(
            f"named_struct('distance', {distance_sql}, 'number', {cluster_id})"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def spelling_key(label: ColumnOrName) -> Column:
    """Normalise a label's Unicode form, case and whitespace for matching. Accents are preserved."""
    # Spark has no NFC function, but ships ICU for its collations.
    nfc_label = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        as_column(label),
        F.lit(False),
    )
    return F.trim(
        F.regexp_replace(F.lower(nfc_label), "[ \t\r\n\N{NO-BREAK SPACE}]+", " ")
    )


def most_frequent(label: str, count_column: str = "row_count") -> Column:
    """Return the label with the highest count in each group. Ties go to the first in code point order."""
    return F.min_by(label, F.struct(-F.col(count_column), label))
