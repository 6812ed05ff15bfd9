"""SentencePiece decoding using an id-to-bytes lookup table."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_ESCAPED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def _piece_to_bytes(
    piece: "model_format.ModelProto.SentencePiece", unk_surface: str
) -> bytes:
    match piece.type:
        case piece.CONTROL:
            return b""
        case piece.UNKNOWN:
            return unk_surface.encode()
        case piece.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
    return piece.piece.replace(_SPACE, " ").encode()


class PieceDecoder:
    """Decoder from piece ids to text, loaded from the bytes of a ``.model`` file.

    The built-in SentencePiece decoder produces the same text, but first builds a record for every piece, which
    uses about three times as much memory on very large documents.
    """

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        if model.denormalizer_spec.precompiled_charsmap:
            raise ValueError("Models with denormalization rules cannot be decoded")
        unk_surface = model.trainer_spec.unk_surface
        self._spellings = pa.array(
            [_piece_to_bytes(piece, unk_surface) for piece in model.pieces], pa.binary()
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._spaced = np.array(
            [piece.piece.startswith(_SPACE) for piece in model.pieces]
        )
        self._trims = model.normalizer_spec.remove_extra_whitespaces
        self._pads = model.normalizer_spec.add_dummy_prefix or self._trims

    def _padding(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the model rather than the original text."""
        num_spaces = 0
        for piece_id in filter(self._lengths.item, ids) if self._pads else ():
            num_spaces += int(self._spaced[piece_id])
            if not (
                self._trims and self._spaced[piece_id] and self._lengths[piece_id] == 1
            ):
                break
        return num_spaces

    def spell(self, ids: np.ndarray | None) -> str | None:
        """Decode ``ids`` to text, dropping control pieces and replacing each invalid UTF-8 byte with U+FFFD."""
        if ids is None:
            return None
        pieces = pa.ListArray.from_arrays([0, len(ids)], self._spellings.take(ids))
        text_bytes = pc.binary_join(pieces, b"")[0].as_py()[self._padding(ids) :]
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", text_bytes.decode(errors="surrogateescape")
            )
