"""Pack tokenised documents into training sequences of several lengths.

A document goes to the shortest context tier that holds it; longer ones give
full windows of the longest tier first.  Every window of a tier starts with one
of its documents, and the gap behind it is filled from the next shorter
documents, the last of which is cut where the window ends.  So windows are
full, and their lengths are powers of two, which need no padding.  What is left
at the end of a chunk is cut into ever shorter powers of two.

Each task packs its own partition in chunks of bounded size; nothing is
shuffled.  Windows of one tier form step groups of equal token counts.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chanscope.session import ship_by_value

TIERS = (512, 1024, 2048, 4096)
#: UTF-8 bytes of text that one task packs at a time.
CHUNK_BYTES = 3 << 20
#: Byte-level tokenizers write the bytes that have no visible Latin-1 character as U+0100 onwards.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_SPACES = bytes.maketrans(b"\t\n\r", b"   ")

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def _encode_words(words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every word, flat, and each word's number of ids.

    Words of letters, with or without punctuation behind them, go straight to
    the tokenizer's model, in its byte alphabet; all others take the
    tokenizer's whole way.
    """
    model, known = tokenizer.model, {"": b""}

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    each: list[bytes] = []
    for word in words:
        stem = word.rstrip(punctuation)
        low = stem.lower()
        if low.isalpha() and (stem.isascii() or "\u03a3" not in stem and is_normalized("NFC", stem)):
            ids = known.get(low)
            if ids is None:
                coded = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = known[low] = array("I", [t.id for t in model.tokenize(coded)]).tobytes()
            if stem != word:
                tail = word[len(stem):]
                if tail not in known:
                    known[tail] = whole(tail)
                ids += known[tail]
            each.append(ids)
        else:
            each.append(whole(word) if word else b"")
    sizes = np.fromiter(map(len, each), np.int32, len(each)) // 4
    return np.frombuffer(b"".join(each), np.uint32), sizes


def tokenize(texts: list[str], tokenizer: Tokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, flat, each closed by ``end_id``, and every text's number of ids.

    For lower-casing byte-level tokenizers that drop white space and split off
    runs of letters, such as ``word_bpe_49k.json``: each distinct word is
    encoded once.
    """
    raw = pa.array([t.encode().translate(_SPACES) for t in texts], pa.large_binary())
    words = pc.split_pattern(raw.cast(pa.large_string()), " ")
    coded = words.flatten().dictionary_encode()
    ids, sizes = _encode_words(coded.dictionary.to_pylist(), tokenizer)
    begin = np.cumsum(sizes, dtype=np.int32) - sizes
    word = coded.indices.to_numpy()
    per_word = sizes[word]
    stops = np.cumsum(per_word, dtype=np.int32)
    at = np.arange(stops[-1] if len(stops) else 0, dtype=np.int32) + np.repeat(begin[word] - stops + per_word, per_word)
    bounds = np.concatenate(([0], stops))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return np.insert(ids[at], bounds[1:], end_id).astype("<u4"), np.diff(bounds) + 1


def pack(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[Piece], list[int]]:
    """Cut documents of these sizes into pieces in sequences; returns the sequences' lengths too.

    ``tiers`` are ascending powers of two.  Every token is in exactly one
    piece, and all sequences are full powers of two.
    """
    pieces: list[Piece] = []
    lengths: list[int] = []
    waiting: list[deque[tuple[int, int, int]]] = [deque() for _ in tiers]
    longest = tiers[-1]

    def route(doc: int, start: int, size: int) -> None:
        waiting[bisect_left(tiers, size)].append((doc, start, size))

    for doc, size in enumerate(sizes):
        full = size // longest * longest
        for start in range(0, full, longest):
            pieces.append((doc, start, longest, len(lengths), 0))
            lengths.append(longest)
        if size > full:
            route(doc, full, size - full)
    left = sum(size for queue in waiting for _, _, size in queue)
    for level in reversed(range(len(tiers))):
        window = tiers[level]
        while waiting[level] and left:
            while window > left:
                window //= 2
            offset, source = 0, level
            while offset < window:
                while not waiting[source]:
                    source = source - 1 if source else len(tiers) - 1
                doc, start, size = waiting[source].popleft()
                take = min(size, window - offset)
                pieces.append((doc, start, take, len(lengths), offset))
                offset += take
                if take < size:
                    route(doc, start + take, size - take)
                elif source == level and level:
                    source -= 1
            lengths.append(window)
            left -= window
    return pieces, lengths


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = 8 * TIERS[-1]) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: the id, ``start`` and ``length`` (in the document's tokens),
    ``doc_tokens``, ``ids`` (the piece's token ids as little-endian unsigned
    32-bit integers), ``sequence_id``, ``offset``, ``sequence_length`` and
    ``step_group`` (windows of one length that together hold up to
    ``step_tokens`` tokens).  A document is its text's tokens and ``end_id``;
    NULL and empty texts are just ``end_id``.  Repeated rows are packed as often
    as they occur.  ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the
    folder TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = dict(docs.dtypes)[id_col]
    schema = (f"`{id_col}` {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, "
              "sequence_id bigint, offset bigint, sequence_length bigint, step_group bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        base = TaskContext.get().partitionId() << 33
        packed, in_tier = 0, dict.fromkeys(tiers, 0)

        def flush(names: list[pa.Array], texts: list[str]) -> pa.RecordBatch:
            nonlocal packed
            flat, sizes = tokenize(texts, tokenizer, end_id)
            begin = (np.cumsum(sizes) - sizes).tolist()
            pieces, lengths = pack(sizes.tolist(), tiers)
            groups = []
            for n in lengths:
                groups.append((in_tier.get(n, 0) // step_tokens << 13) + n)
                in_tier[n] = in_tier.get(n, 0) + n
            doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
            raw = flat.tobytes()
            ids = [raw[4 * (begin[d] + s):4 * (begin[d] + s + n)] for d, s, n, _, _ in pieces]
            out = [pa.concat_arrays(names).take(pa.array(doc)), start, length, sizes[doc],
                   pa.array(ids, pa.binary()), base + packed + sequence, offset,
                   np.array(lengths, np.int64)[sequence], base + np.array(groups, np.int64)[sequence]]
            packed += len(lengths)
            pa.default_memory_pool().release_unused()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=[
                id_col, "start", "length", "doc_tokens", "ids", "sequence_id", "offset",
                "sequence_length", "step_group"])

        names, texts, size = [], [], 0
        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield flush([*names, batch.column(0)[first:i + 1]], texts)
                    names, texts, size, first = [], [], 0, i + 1
            if first < batch.num_rows:
                names.append(batch.column(0)[first:])
        if texts:
            yield flush(names, texts)

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, schema)


ship_by_value(__name__)
