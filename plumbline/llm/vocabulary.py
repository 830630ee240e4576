"""The vocabulary of a SentencePiece model."""

from collections.abc import Sequence

import numpy as np
from sentencepiece import SentencePieceProcessor

from plumbline.llm.segments import Segments, cut

SPACE_MARK = "▁"


class PieceVocabulary:
    """A model's non-reserved pieces, as UTF-8 bytes with plain spaces, mapped to their merge ranks."""

    def __init__(self, model: SentencePieceProcessor):
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self.ranks: dict[bytes, float] = {
            model.id_to_piece(piece_id)
            .replace(SPACE_MARK, " ")
            .encode(): -model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = (
            False  # never split before a UTF-8 continuation byte
        )
        for left, right in {
            pair for piece in self.ranks for pair in zip(piece, piece[1:])
        }:
            self._separable[left, right] = False

    def segments(self, texts: Sequence[bytes]) -> Segments:
        """Split texts at character boundaries that no piece can span, which preserves every possible tokenization."""
        return cut(
            texts,
            lambda data: self._separable.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ),
        )
