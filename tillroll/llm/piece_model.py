"""SentencePiece model wrapper that lets a task encode one chunk of a text independently of the others.

The state at a chunk boundary is the piece covering the first character after it. A byte-pair encoding (BPE) is the
unique segmentation in which every pair of adjacent pieces is also the encoding of its own text. Token sequences that
overlap by one piece and each re-encode to themselves can therefore be merged into the encoding of the full text. A
unigram model needs no overlap: its state is just that piece's start position, and the highest-scoring path is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from tillroll.llm.max_plus import Matrix

# When appended to a serialised model, these protobuf fields clear its normalisation rules and disable the dummy prefix
# and whitespace trimming. Chunks come from text that has already been through those steps.
_NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


class Chunk(NamedTuple):
    """The slice ``text[start:end]`` of a normalised text, with enough context for pieces that cross its boundaries."""

    text: str
    start: int
    end: int


class PieceModel:
    """A loaded SentencePiece model. A state id encodes how far its piece extends before and after the chunk boundary."""

    def __init__(self, model_file: bytes):
        self.processor = SentencePieceProcessor(model_proto=model_file)
        self._plain = raw_processor = SentencePieceProcessor(
            model_proto=model_file + _NO_NORMALISATION
        )
        ids = range(raw_processor.vocab_size())
        is_special = [
            raw_processor.is_byte(id_)
            or raw_processor.is_unknown(id_)
            or raw_processor.is_control(id_)
            for id_ in ids
        ]
        self._pieces = {
            raw_processor.id_to_piece(id_) for id_ in ids if not is_special[id_]
        }
        self._widths = [
            1 if is_special[id_] else len(raw_processor.id_to_piece(id_)) for id_ in ids
        ]
        self._scores = np.array([raw_processor.get_score(id_) for id_ in ids])
        self._joined_pairs = {
            piece[i : i + 2] for piece in self._pieces for i in range(len(piece) - 1)
        }
        self.longest_piece = max(self._widths)
        self._by_merges = not _is_unigram(raw_processor)

    def chunks(self, text: str, size: int) -> Iterator[Chunk]:
        """Normalise a text and split it into chunks of ``size`` characters. Always yields at least one chunk."""
        text = self.processor.normalize(text)
        for start in range(0, max(len(text), 1), size):
            context_start = max(start - self.longest_piece, 0)
            end = min(start + size, len(text))
            yield Chunk(
                text[context_start : end + self.longest_piece],
                start - context_start,
                end - context_start,
            )

    def transfer_matrix(self, chunk: Chunk) -> Matrix:
        """Return the path score from each of the chunk's start states to each end state, up to a shared constant.

        Every path splits between two characters that no piece contains as a bigram. All paths agree between the first
        and last such split, so that range contributes only the constant and does not need to be encoded yet.
        """
        text, start, end = chunk
        encode = cache(self._encode)
        inner_positions = range(start + 1, end)
        first_split, last_split = (
            next(self._cuts(text, positions), None)
            for positions in (inner_positions, inner_positions[::-1])
        )
        end_spans = self._spans(text, end) if end < len(text) else [(end, end)]
        matrix = {}
        for path_start in {span[0] for span in self._spans(text, start)}:
            for path_end in {
                span[1] if self._by_merges else span[0] for span in end_spans
            }:
                substrings = (
                    [text[path_start:first_split], text[last_split:path_end]]
                    if first_split
                    else [text[path_start:path_end]]
                )
                ids = np.concatenate([encode(substring) for substring in substrings])
                # For BPE models, the boundary piece is shared with the adjacent chunk, if there is one on that side.
                first_piece_end = (
                    path_start + self._widths[ids[0]]
                    if self._by_merges and start
                    else None
                )
                last_piece_start = (
                    path_end - self._widths[ids[-1]]
                    if self._by_merges and end < len(text)
                    else None
                )
                if (first_piece_end is None or first_piece_end > start) and (
                    last_piece_start is None or last_piece_start <= end
                ):
                    start_state = self._state(
                        start - path_start,
                        0 if first_piece_end is None else first_piece_end - start,
                    )
                    end_state = (
                        self._state(end - path_end, 0)
                        if last_piece_start is None
                        else self._state(end - last_piece_start, path_end - end)
                    )
                    matrix[start_state, end_state] = float(self._scores[ids].sum())
        return matrix

    def backtrace(self, chunk: Chunk, start_state: int, end_state: int) -> np.ndarray:
        """Return the token ids from the ``start_state`` piece up to the ``end_state`` piece, which starts the next chunk."""
        path_start = chunk.start - start_state % self.longest_piece
        path_end = chunk.end - end_state % self.longest_piece
        ids = self._encode(chunk.text[path_start:path_end])
        # Without byte fallback, a run of unknown characters is a single id, already emitted by the chunk where it starts.
        boundary_ids = (
            self._plain.encode(chunk.text[path_start - 1 : path_start + 1])
            if path_start
            else []
        )
        return ids[1:] if boundary_ids == [self._plain.unk_id()] else ids

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._plain.encode(text), np.int32)

    def _state(self, chars_before: int, chars_after: int) -> int:
        return chars_before + chars_after * self.longest_piece

    def _spans(self, text: str, position: int) -> list[tuple[int, int]]:
        """Return the spans of all pieces that could cover ``position``. The single-character span is always included."""
        starts = range(max(position + 1 - self.longest_piece, 0), position + 1)
        spans = (
            (start, end)
            for start in starts
            for end in range(position + 1, start + self.longest_piece + 1)
        )
        return [
            (position, position + 1),
            *(
                span
                for span in spans
                if span[1] <= len(text) and text[slice(*span)] in self._pieces
            ),
        ]

    def _cuts(self, text: str, positions: range) -> Iterator[int]:
        return (
            position
            for position in positions
            if text[position - 1 : position + 1] not in self._joined_pairs
        )


@lru_cache(maxsize=2)
def load_piece_model(model_file: bytes) -> PieceModel:
    """Load a model from its serialised bytes, cached per process."""
    return PieceModel(model_file)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model. SentencePiece does not expose the model type, but only unigram supports n-best encoding."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False
