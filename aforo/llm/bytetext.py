"""Texts as Arrow batches of UTF-8 bytes, the form in which Python tasks scan them."""

from __future__ import annotations

import pyarrow as pa

# Word bytes are 0-9, a-z (A-Z in lower case) and all of other scripts; the rest separates words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """The words of a text, in lower case."""
    return text.translate(WORD_BYTES).split()
