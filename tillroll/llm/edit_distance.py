"""Bounded edit distance between strings, using only Spark's built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.expressions import let

# The band plus one carry bit must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Compute the Levenshtein distance in code points, capped at ``max_edits + 1``.

    Uses Myers' bit-parallel algorithm with Hyyro's diagonal band. Bit ``b`` of a bit vector represents the cell ``b -
    max_edits`` rows below the main diagonal. The ``rises`` and ``falls`` state fields mark cells whose vertical delta
    (the difference from the cell above) is +1 or -1. The whole band advances one step per character of ``right``.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS}")
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    above_diagonal_mask = 2**max_edits - 1

    def invert(bits: Column) -> Column:
        return F.bitwise_not(bits).bitwiseAND(band_mask)

    def compute_distance(pair: Column) -> Column:
        rows, columns = pair["rows"], pair["columns"]
        length_diff = F.size(rows) - F.size(columns)

        def advance_band(state: Column, index: Column) -> Column:
            vertical_pos = state["rises"]
            vertical_neg = state["falls"]
            char_matches = (
                F.get(rows, index + (bit - max_edits)) == columns[index]
                for bit in range(band_width)
            )
            match_bits = (
                F.when(is_match, _bigint_lit(1 << bit)).otherwise(_bigint_lit(0))
                for bit, is_match in enumerate(char_matches)
            )

            def compute_diagonal_zero(match_or_neg: Column) -> Column:
                return (
                    (match_or_neg.bitwiseAND(vertical_pos) + vertical_pos)
                    .bitwiseXOR(vertical_pos)
                    .bitwiseOR(match_or_neg)
                    .bitwiseAND(band_mask)
                )

            def compute_next_state(diagonal_zero: Column) -> Column:
                horizontal_pos = vertical_neg.bitwiseOR(
                    invert(diagonal_zero.bitwiseOR(vertical_pos))
                )
                horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
                shifted_zero = F.shiftright(diagonal_zero, 1)
                edits = (
                    state["edits"]
                    + 1
                    - F.getbit(diagonal_zero, length_diff + max_edits)
                )
                return _state(
                    horizontal_neg.bitwiseOR(
                        invert(shifted_zero.bitwiseOR(horizontal_pos))
                    ),
                    shifted_zero.bitwiseAND(horizontal_pos),
                    edits,
                )

            next_state = let(
                let(
                    reduce(_bitwise_or, match_bits, vertical_neg), compute_diagonal_zero
                ),
                compute_next_state,
            )
            # Distances never decrease along a diagonal, so skip the remaining steps once the limit is exceeded.
            return F.when(state["edits"] > max_edits, state).otherwise(next_state)

        initial_state = _state(
            _bigint_lit(band_mask - above_diagonal_mask),
            _bigint_lit(above_diagonal_mask),
            F.abs(length_diff),
        )
        return F.aggregate(
            F.transform(columns, lambda _, index: index), initial_state, advance_band
        )["edits"]

    pair = F.struct(
        _code_points(left).alias("rows"), _code_points(right).alias("columns")
    )
    trimmed_pair = let(
        let(pair, _strip_common_prefix_and_reverse), _strip_common_prefix_and_reverse
    )
    return F.least(let(trimmed_pair, compute_distance), F.lit(max_edits + 1))


def bigram_parity(text: Column) -> Column:
    """Build a 64-bit signature for ``may_be_within_distance`` by flipping one bit per character bigram."""

    def compute_parity(code_points: Column) -> Column:
        bigram_hashes = F.transform(
            code_points,
            lambda code_point, index: F.hash(code_point, F.get(code_points, index + 1)),
        )
        return F.aggregate(bigram_hashes, _bigint_lit(0), _flip_bit)

    return let(_code_points(text), compute_parity)


def may_be_within_distance(
    left_parity: Column, right_parity: Column, max_edits: Column
) -> Column:
    """False only if the edit distance exceeds ``max_edits``: each edit removes and adds at most two bigrams."""
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * max_edits


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix and reverse both arrays, preserving edit distance. Apply twice to trim both ends."""
    matches = F.zip_with(
        pair["rows"], pair["columns"], lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = F.array_position(matches, False)

    def slice_and_reverse(start: Column) -> Column:
        suffixes = {
            side: F.slice(pair[side], start, F.size(pair[side]))
            for side in ("rows", "columns")
        }
        return F.struct(
            *(F.reverse(suffix).alias(side) for side, suffix in suffixes.items())
        )

    return let(F.greatest(first_mismatch.cast("int"), F.lit(1)), slice_and_reverse)


def _code_points(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(text, ""), F.ascii)
    )


def _bigint_lit(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _state(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
    return F.struct(
        vertical_pos.alias("rises"), vertical_neg.alias("falls"), edits.alias("edits")
    )


def _flip_bit(word: Column, place: Column) -> Column:
    return word.bitwiseXOR(F.call_function("shiftleft", _bigint_lit(1), place))


def _bitwise_or(bits: Column, more: Column) -> Column:
    return bits.bitwiseOR(more)
