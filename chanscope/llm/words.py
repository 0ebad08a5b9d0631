"""Words of many texts at once, as UTF-8 bytes.

A-Z are lower-cased.  Words are runs of letters and digits of ASCII and of any
characters outside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chanscope.session import ship_by_value

SLICE_BYTES = 1 << 20
_LINE_END, _SPACE = 10, 32
_KEPT = {*b"0123456789abcdefghijklmnopqrstuvwxyz\n", *range(128, 256)}
_CLEAN = bytes(b if b in _KEPT else _SPACE for b in bytes(range(256)).lower())
_GAP = re.compile(rb"[ \n]")


class Slice(NamedTuple):
    """Successive words, and for each the number of its text and of its line.

    The first ``repeated`` words (none or one) also ended the slice before.
    """

    words: list[bytes]
    text: np.ndarray
    line: np.ndarray
    repeated: int


def word_slices(texts: pa.Array) -> Iterator[Slice]:
    """All words of a batch of texts, about a megabyte at a time; NULL has none."""
    raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    stream = b" ".join(raw).translate(_CLEAN)
    ends = np.cumsum([len(x) + 1 for x in raw])
    at, lines = 0, 0
    last: Slice | None = None
    while at < len(stream):
        gap = _GAP.search(stream, at + SLICE_BYTES)
        stop = gap.start() if gap else len(stream)
        part = np.frombuffer(stream, np.uint8, stop - at, at)
        inside = part > _SPACE
        begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        line = lines + np.cumsum(part == _LINE_END)
        if len(begins):
            words, text, own = stream[at:stop].split(), np.searchsorted(ends, begins + at, side="right"), line[begins]
            if last:
                words = last.words[-1:] + words
                text, own = np.append(last.text[-1:], text), np.append(last.line[-1:], own)
            last = Slice(words, text, own, 1 if last else 0)
            yield last
        at, lines = stop, int(line[-1])


ship_by_value(__name__)
