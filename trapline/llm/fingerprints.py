"""Document fingerprints that can be added, subtracted and compared.

A fingerprint is a sum over a document's paragraphs (lines), so the order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding
or subtracting its own fingerprint.  It has two parts:

* 16 counters modulo 2**32, to which each paragraph adds its hash.  Two texts
  agree here only if they have the same paragraphs equally often;
* 128 counters modulo 2**32, to which each phrase (the run of four words from
  any word of a paragraph, or a shorter paragraph as a whole) adds +1 or -1 by
  its hash.  Products of two texts' counters estimate how often they have the
  same phrases.  An inserted or deleted word changes at most four phrases.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

PHRASE_WORDS = 4
_WIDE, _SIGNS = 16, 128
_SLICE = 1 << 15


def _parts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(data, "<u4", _WIDE), np.frombuffer(data, "<u4", _SIGNS, 4 * _WIDE)


def text_sum(text: str | None) -> bytes:
    """The fingerprint of a whole text; a null text counts as an empty one."""
    wide, signs, phrases = np.zeros(_WIDE, np.uint32), np.zeros(_SIGNS, np.int64), []
    for paragraph in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        wide += np.frombuffer(hashlib.shake_128(paragraph).digest(4 * _WIDE), "<u4")
        words = paragraph.split()
        phrases += [b" ".join(words[i:i + PHRASE_WORDS])
                    for i in range(max(len(words) - PHRASE_WORDS + 1, min(len(words), 1)))]
    for i in range(0, len(phrases), _SLICE):
        digests = b"".join(map(xxhash.xxh3_128_digest, phrases[i:i + _SLICE]))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, _SIGNS // 8), axis=1)
        signs += 2 * bits.sum(axis=0, dtype=np.int64) - len(bits)
    return wide.astype("<u4").tobytes() + signs.astype("<u4").tobytes()


def combined(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint with the other's paragraphs inserted (sign 1) or deleted (-1)."""
    return b"".join((a + b if sign > 0 else a - b).tobytes() for a, b in zip(_parts(one), _parts(other)))


def alike(one: bytes, other: bytes) -> float:
    """The estimated share of phrases that two texts have in common, 0 to 1."""
    if one == other:
        return 1.0
    a, b = (_parts(x)[1].view("<i4").astype(float) for x in (one, other))
    return max(0.0, float(2 * (a @ b) / max(1.0, a @ a + b @ b)))


@F.pandas_udf(BinaryType())
def _sum(texts):
    return texts.map(text_sum)


@F.pandas_udf(DoubleType())
def _alike(one, other):
    return one.__class__([alike(a, b) for a, b in zip(one, other)], dtype=float)


@F.pandas_udf(BinaryType())
def _added(one, other):
    return one.__class__([combined(a, b) for a, b in zip(one, other)])


@F.pandas_udf(BinaryType())
def _removed(one, other):
    return one.__class__([combined(a, b, -1) for a, b in zip(one, other)])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; never null.  ``F.base64`` prints it."""
    return _sum(text.cast("string"))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints have in common, 0 (nothing) to 1 (equal)."""
    return _alike(one, other)


def with_paragraphs(one: Column, paragraphs: Column) -> Column:
    """A fingerprint after inserting the paragraphs of another."""
    return _added(one, paragraphs)


def without_paragraphs(one: Column, paragraphs: Column) -> Column:
    """A fingerprint after deleting the paragraphs of another."""
    return _removed(one, paragraphs)
