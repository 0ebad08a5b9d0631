"""Language identification by cross-parsing.

For every language, a suffix automaton of labelled text recognises exactly the
strings that occur in that text.  A new text is cut greedily into the longest
phrases each automaton knows (Ziv and Merhav, 1993).  The language that needs
the fewest phrases, normalised by the amount of its labelled text, wins.

Texts are parsed in blocks of :data:`BLOCK` characters, so that many blocks
advance through an automaton together as one array operation per character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.session import ship_by_value

#: Labelled characters learned per language, and different texts drawn to get them.
SAMPLE_CHARS = 40_000
SAMPLE_DOCS = 100
BLOCK = 256
UNKNOWN = "und"
_NEW = np.int32(1 << 30)
_CHUNK = 500_000


@dataclass
class Automaton:
    """Greedy parser for one language.

    Only existing moves are stored, all states' in one row: the move of
    ``letter`` lies at ``base[state] + letter``, if ``owner`` names the state
    there.  Without one, ``start[letter]`` begins a new phrase, which ``_NEW``
    marks.
    """
    lang: str
    alphabet: str
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    start: np.ndarray
    learned: int


def _shared_row(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``owner`` and ``target`` of :class:`Automaton`, with the moves of all states but the first fitted together."""
    slots = sum(map(len, moves)) * 2 + 4 * width
    used, base = bytearray(slots), np.zeros(len(moves), np.int64)
    several = sorted((s for s in range(1, len(moves)) if len(moves[s]) > 1), key=lambda s: -len(moves[s]))
    size, free = 0, width
    for state in several:
        letters = sorted(moves[state])
        if len(letters) != size:
            # States with fewer moves may fit where others did not.
            size, free = len(letters), used.index(0, width)
        while any(used[free - letters[0] + c] for c in letters):
            free = used.index(0, free + 1)
            if free + width >= len(used):
                used.extend(bytes(slots))
        base[state] = free - letters[0]
        for c in letters:
            used[free - letters[0] + c] = 1
    single = [s for s in range(1, len(moves)) if len(moves[s]) == 1]
    used.extend(bytes(len(single)))
    room = width + np.flatnonzero(np.frombuffer(used, np.uint8)[width:] == 0)[:len(single)]
    base[single] = room - np.array([next(iter(moves[s])) for s in single], np.int64)
    at, state, to = np.array([(base[s] + c, s, t) for s in range(1, len(moves)) for c, t in moves[s].items()],
                             np.int64).reshape(-1, 3).T
    owner = np.full(int(max(at.max(initial=0), base.max())) + width + 1, -1, np.int32)
    target = np.zeros(len(owner), np.int32)
    owner[at], target[at] = state, to
    return base.astype(np.int32), owner, target


def _clean(text: str) -> str:
    """Lower-case letters, with one space for every run of other characters."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str, lang: str) -> Automaton:
    """Build the automaton of every substring of ``text``, and its parse table."""
    alphabet = "".join(sorted(set(text)))
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
            else:
                link[new] = q
        last = new
    # Letter 0 pads a block and counts nothing; letter 1 is one never learned.
    at = {c: i + 2 for i, c in enumerate(alphabet)}
    start = np.array([0, _NEW, *(_NEW + moves[0][c] for c in alphabet)], np.int32)
    return Automaton(lang, alphabet, *_shared_row([{at[c]: to for c, to in out.items()} for out in moves], len(start)),
                     start, len(text))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_chars: int = SAMPLE_CHARS, sample_docs: int = SAMPLE_DOCS) -> list[Automaton]:
    """Automata of every language label, each from a bounded sample.

    About ``sample_docs`` different texts per label are drawn by hash, however
    often each is repeated; of these, ``sample_chars`` cleaned characters are
    learned.  Rows without a text or a label teach nothing.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null and text rlike '\\\\p{L}'").withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return []
    # Hashes up to the limit are the share of all 2**64 that is wanted.
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (
        lang, min((1 << 63) - 1, (sample_docs << 64) // n - (1 << 63)))])[F.col("lang")].cast("bigint")
    # Copies meet before the shuffle, so each text reaches its label's group once.
    drawn = labelled.where(F.col("hash") <= limit).groupBy("lang", "hash").agg(
        F.min(F.left("text", F.lit(4 * sample_chars))).alias("text")).drop("hash")

    def build(texts: pd.DataFrame) -> pd.DataFrame:
        parts, size = [], 0
        for text in texts["text"].sort_values():
            parts.append(_clean(text))
            size += len(parts[-1]) + 1
        # An equal share of every drawn text, so that one long text does not fill the sample.
        each, rest = sample_chars // len(parts), 0
        taken = []
        for i, part in enumerate(sorted(parts, key=len)):
            use = part[:each + rest // (len(parts) - i)]
            rest += each - len(use)
            taken.append(use)
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "sample": [" ".join(taken)[:sample_chars]]})

    # One bounded row per language comes back.
    rows = drawn.groupBy("lang").applyInPandas(build, "lang string, sample string").collect()
    return [suffix_automaton(r["sample"], r["lang"]) for r in sorted(rows, key=lambda r: r["lang"])]


def _letters() -> np.ndarray:
    """Per code point: the lower-case letter's code point, or 32 for anything else."""
    to = np.full(0x110000, 32, np.int32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            to[i] = ord(c.lower()[0])
    return to


def _blocks(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as columns of BLOCK letters, and each column's text."""
    per = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(sizes)), per)
    out = np.zeros(int(per.sum()) * BLOCK, np.int32)
    first = np.concatenate(([0], np.cumsum(per)[:-1])) * BLOCK
    begin = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    out[np.arange(len(codes)) + np.repeat(first - begin, sizes)] = codes
    return np.ascontiguousarray(out.reshape(-1, BLOCK).T), owner


def _phrases(grid: np.ndarray, model: Automaton) -> np.ndarray:
    """Phrases in every block."""
    number = np.ones(0x110000, np.int32)
    number[0] = 0
    number[[ord(c) for c in model.alphabet]] = np.arange(2, len(model.alphabet) + 2)
    state = np.zeros(grid.shape[1], np.int32)
    count = np.zeros(grid.shape[1], np.int32)
    for letters in grid:
        letter = number[letters]
        slot = model.base[state] + letter
        state = np.where(model.owner[slot] == state, model.target[slot], model.start[letter])
        count += state >> 30
        state &= _NEW - 1
    return count


def _rates(texts: list[str | None], models: list[Automaton], letter_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised phrases per character (texts x languages), and letters per text."""
    raw = [(t or "") for t in texts]
    codes = letter_of[np.frombuffer("".join(raw).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(raw)), [len(t) for t in raw])
    space = codes == 32
    same = np.concatenate(([True], owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, bool)
    before = np.concatenate(([True], space[:-1])) if len(space) else space
    keep = ~(space & (before | same))
    codes, owner = codes[keep], owner[keep]
    sizes = np.bincount(owner, minlength=len(raw))
    letters = np.bincount(owner[codes != 32], minlength=len(raw))
    grid, block_owner = _blocks(codes, sizes)
    rates = np.empty((len(raw), len(models)))
    for k, model in enumerate(models):
        phrases = np.bincount(block_owner, weights=_phrases(grid, model), minlength=len(raw))
        rates[:, k] = phrases * np.log2(max(2, model.learned)) / np.maximum(1, sizes)
    return rates, letters


def predict_language(text: str, models: list[Automaton]) -> Column:
    """Struct (``lang``, ``score``, ``phrase_length``) of a text column.

    ``phrase_length`` is the mean length of the phrases the winner knows: high
    for text like what was learned.  ``score`` (0 to 1) is the share by which the winner
    beats the runner-up.  A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text when nothing was learned.  Ties go to the
    first label in code-point order.
    """
    out = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("phrase_length", pa.float64())])
    letter_of = _letters()

    @F.arrow_udf("struct<lang:string,score:double,phrase_length:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, rows, part, size = batch.to_pylist(), [], [], 0
            for i, t in enumerate(texts):
                part.append(t)
                size += len(t or "")
                if size >= _CHUNK or i == len(texts) - 1:
                    rows += _decide(part, models, letter_of)
                    part, size = [], 0
            yield pa.array(rows, out)

    return predict(F.col(text))


def _decide(texts: list[str | None], models: list[Automaton], letter_of: np.ndarray) -> list[dict]:
    none = {"lang": UNKNOWN, "score": 0.0, "phrase_length": 0.0}
    if not models:
        return [none] * len(texts)
    rates, letters = _rates(texts, models, letter_of)
    best = rates.argmin(axis=1)
    lowest = rates[np.arange(len(texts)), best]
    second = np.partition(rates, 1, axis=1)[:, 1] if len(models) > 1 else lowest * 2
    score = np.clip(1 - lowest / np.maximum(second, 1e-12), 0, 1)
    return [{"lang": models[b].lang, "score": float(s),
             "phrase_length": math.log2(max(2, models[b].learned)) / float(r)} if n else none
            for b, s, r, n in zip(best, score, lowest, letters)]


ship_by_value(__name__)
