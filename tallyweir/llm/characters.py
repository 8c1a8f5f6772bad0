"""Vectorised character classification, lower-casing and word hashing."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.arrays import Ragged, hash_spans

LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE, LINE_END = range(7)

_BMP_SIZE = 0x10000
_REPLACEMENT_CODE_POINT = 0xFFFD
# Punctuation used in ordinary prose. Any other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-¿«»–—‘’“”„…、。，；：？"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return LINE_END if character == "\n" else SPACE
    return PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL


_CHAR_CLASS_TABLE = np.array(
    [_classify_character(chr(code)) for code in range(_BMP_SIZE)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(_BMP_SIZE)], np.uint16
)


@dataclass(frozen=True)
class HashedWords:
    """Hashes of each text's lower-cased words, with their spans in the flat character array."""

    hashes: Ragged
    starts: np.ndarray
    lengths: np.ndarray


class CodePoints:
    """Code points of valid UTF-8 texts. Those outside the BMP map to the symbol U+FFFD."""

    def __init__(self, texts: pa.Array):
        utf32_bytes = (
            Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.intp)
        code_points[code_points >= _BMP_SIZE] = _REPLACEMENT_CODE_POINT
        self.classes = Ragged.of_lengths(
            _CHAR_CLASS_TABLE[code_points], pc.utf8_length(texts).to_numpy()
        )
        self.lowered = _LOWERCASE_TABLE[code_points]

    def words(self, max_class: int) -> HashedWords:
        """Tokenise into maximal runs of characters with class at most `max_class`, and hash each."""
        starts, lengths = self.classes.with_values(
            self.classes.values <= max_class
        ).runs()
        hashes = hash_spans(self.lowered, starts.values, lengths)
        return HashedWords(starts.with_values(hashes), starts.values, lengths)
