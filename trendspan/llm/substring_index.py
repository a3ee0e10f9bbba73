"""Remove word passages that came earlier, with a compressed full-text index for each shard.

Text that may repeat is gathered in shards. Each shard is indexed by its
Burrows-Wheeler transform in a wavelet matrix of packed bits. The shard's
documents are then searched backwards, word by word, through that index; a
window whose interval still holds several places after its last word is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .repeats import Windows, covered_symbols, repeated_windows
from .tables import as_stored, read_table
from .text_arrays import SPACES, word_codes, words_of

PASSAGE_WORDS = 20


class PackedBits:
    """A bit vector that counts its ones up to any place; 1.5 bits are stored for each."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)]).astype(np.uint32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below).astype(np.int64)


class FullTextIndex:
    """Counts and finds patterns of up to ``depth`` symbols in a text of small numbers."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        order = text.astype(np.int64)
        span = 1
        while span < depth:  # suffixes in the order of their first symbols, twice as many each time
            step = min(span, depth - span)
            _, order = np.unique(order * (int(order.max()) + 2) + np.append(order[step:], np.full(min(step, len(order)), -1)) + 1,
                                 return_inverse=True)
            span += step
        self.places = np.argsort(order, kind="stable")
        last = text[self.places - 1]
        symbols = int(text.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, PackedBits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        every = np.arange(symbols)
        self.origin = self._descend(every, np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> bit & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place in suffix order that a bound moves to when ``symbol`` is put before the pattern."""
        return self.smaller[symbol] + self._descend(symbol, at) - self.origin[symbol]


def earlier_passages(texts: list[bytes], places: np.ndarray, length: int = PASSAGE_WORDS) -> list[int]:
    """For each text, bit i is set if its window i also starts earlier, in a smaller document or its own.

    ``places`` has the document, the first word's number and the number of windows of each text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, first = words_of(data, np.concatenate([[0], np.cumsum([len(t) for t in texts])]), SPACES)
    sizes, count = np.diff(first), places[:, 2]
    _, numbers = np.unique(word_codes(data, starts, ends), return_inverse=True)
    text = np.zeros(len(numbers) + len(texts), np.int64)  # 0 ends each text
    owner = np.repeat(np.arange(len(texts)), sizes)
    text[np.arange(len(numbers)) + owner] = numbers + 1
    index = FullTextIndex(text, length)

    of = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = first[of] + of + nth
    when = np.full(len(text), len(of))
    when[at[np.lexsort((places[of, 1] + nth, places[of, 0]))]] = np.arange(len(of))
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text))
    left = np.arange(len(at))
    for k in reversed(range(length)):
        symbol = text[at[left] + k]
        low, high = index.extend(symbol, low), index.extend(symbol, high)
        several = high - low > 1
        left, low, high = left[several], low[several], high[several]
    bits = np.zeros(len(texts), np.int64)
    if len(left):
        begins, which = np.unique(low, return_inverse=True)
        ends_at = np.zeros(len(begins), np.int64)
        ends_at[which] = high
        ordered = np.append(when[index.places], len(of))
        least = np.minimum.reduceat(ordered, np.column_stack([begins, ends_at]).ravel())[::2]
        later = left[when[at[left]] > least[which]]
        np.bitwise_or.at(bits, of[later], np.int64(1) << nth[later])
    return bits.tolist()


def remove_repeated_words(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), length: int = PASSAGE_WORDS) -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``removed``, ranges of words, and ``left``, the other words.

    ``docs`` has ``doc_id`` and ``text``; words are split at ASCII white space
    and joined by one space in ``left``. A word is removed if a window of
    ``length`` words that covers it also starts earlier: in a document with a
    smaller id, or before it in its own. Windows are judged on the text as
    given. Null texts have no words; null ids come before all others. Every row
    comes back once.
    """
    found = (("n_words", "long"), ("removed", "array<struct<start: long, end: long>>"), ("left", "string"))
    result = as_stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), *[F.lit(None).cast(t).alias(c) for c, t in found]).schema)

    def finish(chunk: pa.RecordBatch, starts: list[np.ndarray]) -> pa.Table:
        removed, left, total = [], [], []
        for value, at in zip(chunk.column("text"), starts, strict=True):
            words = (value.as_buffer() or pa.py_buffer(b"")).to_pybytes().split()
            gone = covered_symbols(at, length, len(words)) if len(at) else np.zeros(len(words), bool)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8))).reshape(-1, 2).tolist()
            removed.append([{"start": a, "end": b} for a, b in edges])
            for a, b in reversed(edges):
                del words[a:b]
            left.append(b" ".join(words).decode())
            total.append(len(gone))
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table({"kept": chunk.column("kept"), "n_words": pa.array(total, pa.int64()), "removed": spans,
                         "left": pa.array(left, pa.string())})

    return repeated_windows(docs, "doc_id", "text", keep, Windows(length, -(-length // 2), words=True, within=True),
                            lambda texts, _, places: earlier_passages(texts, places, length), finish,
                            result).select("kept.*", "n_words", "removed", "left")


def word_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words earlier passages take from each document, and a digest of the words left."""
    found = remove_repeated_words(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("left", 256).alias("kept_sha256"))
