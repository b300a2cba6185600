"""Replace single ASCII characters in whole columns of texts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc


def letter_table(spaces: str, breaks: str = "") -> bytes:
    """A translation that lower-cases A to Z, turns ``spaces`` into a space and ``breaks`` into a line feed."""
    table = bytearray(bytes(range(256)).lower())
    for letters, new in ((spaces, " "), (breaks, "\n")):
        for letter in letters:
            table[ord(letter)] = ord(new)
    return bytes(table)


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts (null: empty) with every ASCII character replaced as ``table`` says.

    Bytes of other characters stay, so all texts keep their lengths.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(table)) if data else data
    return pa.LargeStringArray.from_buffers(len(texts), ends, data, offset=texts.offset)
