"""Packing tokenised documents into training sequences by best-two-fit."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.blocks import saved
from deskpulse.llm.running import shuffled_running_total
from deskpulse.llm.text_hashing import hashed_words

END = 1
TEXTS_AT_ONCE = 512
SEPARATOR = "\x01"


class WordTokens:
    """Token ids of texts for a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words, one after the other. So each word is
    tokenised once and looked up by its hash from then on. Past ``most_words`` known words
    the table starts anew, which bounds its memory.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Special tokens are told apart by case, other words are not, so texts with such marks go whole.
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._ids([SEPARATOR])[0]
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.known, self.start = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.count, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype="<u4")

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenise new words, many to a text with a mark after each."""
        ids, counts = [], []
        for k in range(0, len(words), 1000):
            part = words[k:k + 1000]
            found = self._ids([f"\n{SEPARATOR}\n".join([*part, ""])])[0]
            marks = np.flatnonzero(found == self.mark[0])
            if len(marks) == len(part):
                ids.append(found[found != self.mark[0]])
                counts.append(np.diff(marks, prepend=-1) - 1)
            else:
                each = self._ids(part)
                ids += each
                counts.append(np.array([len(e) for e in each]))
        counts = np.concatenate(counts)
        start = len(self.ids) + np.cumsum(counts) - counts
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.ids = known[order], np.concatenate([self.ids, *ids])
        self.start = np.concatenate([self.start, start])[order]
        self.count = np.concatenate([self.count, counts])[order]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, as little-endian 32-bit numbers."""
        data = b"\n".join(texts)
        ends = np.cumsum([len(t) + 1 for t in texts])
        per_text: list[list[np.ndarray]] = [[] for _ in texts]
        for starts, stops, hashes in hashed_words(data):
            if len(self.known) > self.most_words:
                self._forget()
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, distinct)
            new = at == len(self.known)
            new[~new] = self.known[at[~new]] != distinct[~new]
            if new.any():
                self._learn(distinct[new], [data[starts[k]:stops[k]].decode("utf-8", "replace") for k in first[new]])
                at = np.searchsorted(self.known, distinct)
            row = at[which]
            count = self.count[row]
            offset = np.concatenate(([0], np.cumsum(count)))
            ids = self.ids[np.repeat(self.start[row] - offset[:-1], count) + np.arange(offset[-1])]
            text = np.searchsorted(ends, starts, side="right")
            cuts = np.flatnonzero(np.diff(text, prepend=-1))
            for k, end in zip(cuts, [*cuts[1:], len(text)], strict=True):
                per_text[text[k]].append(ids[offset[k]:offset[end]])
        return [self._ids([t.decode("utf-8", "replace")])[0] if any(mark in t.lower() for mark in self.special)
                else np.concatenate(parts) if parts else np.zeros(0, dtype="<u4") for t, parts in zip(texts, per_text, strict=True)]


@cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One table per Python worker, which serves many tasks."""
    return WordTokens(tokenizer_file)


def tokenised_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Every document as token ids followed by ``END``, cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` of the
    ids as little-endian 32-bit numbers, and ``ids`` if asked for. Null texts count as empty:
    their only id is ``END``. Rows with equal or null ``doc_id`` are each kept. The tokenizer
    must drop white space and treat the words between it separately.
    """
    columns = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    columns |= {"ids": pa.list_(pa.uint32())} if with_ids else {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(k, TEXTS_AT_ONCE), []
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]
                for doc_id, found in zip(part["doc_id"].to_pylist(), tokens.encode(texts), strict=True):
                    ids = np.append(found, np.array([END], dtype="<u4"))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(own), crc32(own.tobytes()), own)[:len(columns)])
                table = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), columns.values(), strict=True)]
                if with_ids:
                    table[-1] = table[-1].cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(table, list(columns))

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, ddl)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fill sequences from a count of pieces per length: ``(times, lengths)`` for each pattern.

    A pattern starts with the longest piece left and greedily takes the longest that fits.
    Then its smallest piece is replaced by two that fill the gap it leaves more tightly, if
    there are such. The pattern is repeated until one of its lengths runs out, so the work
    depends on the number of lengths, not on that of pieces.
    """
    left, lengths, plan = dict(counts), sorted(n for n, c in counts.items() if c), []

    def take(length: int, change: int = -1) -> None:
        left[length] += change
        if not left[length]:
            lengths.remove(length)
        elif change > 0 and left[length] == change:
            insort(lengths, length)

    while lengths:
        pattern, gap = [], capacity
        while k := bisect_right(lengths, gap):
            pattern.append(lengths[k - 1])
            gap -= lengths[k - 1]
            take(pattern[-1])
        if gap and len(pattern) > 1 and (pair := _best_two(lengths, left, gap + pattern[-1], pattern[-1])):
            take(pattern.pop(), 1)
            pattern += pair
            for length in pair:
                take(length)
        uses = {length: pattern.count(length) for length in pattern}
        more = min(left[length] // n for length, n in uses.items())
        for length, n in uses.items():
            if more:
                take(length, -more * n)
        plan.append((1 + more, sorted(pattern, reverse=True)))
    return plan


def _best_two(lengths: list[int], left: dict[int, int], room: int, filled: int) -> list[int] | None:
    """The two unpacked lengths whose sum comes closest to ``room``, if it beats ``filled``."""
    best, pair, low, high = filled, None, 0, bisect_right(lengths, room - 1) - 1
    while low <= high and best < room:
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
            continue
        if total > best and (low < high or left[lengths[low]] > 1):
            best, pair = total, [lengths[high], lengths[low]]
        low += 1
    return pair


def pack_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every sequence holds at most ``capacity`` tokens, without gaps from offset 0. Only the
    count of pieces per length, at most ``capacity`` numbers, decides which lengths go
    together; pieces of a length are then numbered and take the places for it in
    turn. So the packing is as good for a corpus as for one task, and no group is gathered.
    Pieces must be 1 to ``capacity`` tokens long.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places: dict[int, list[tuple[int, int, int, list[int]]]] = {length: [] for length in counts}
    used, sequences = dict.fromkeys(counts, 0), 0
    for times, pattern in plan_sequences(counts, capacity):
        offsets = np.concatenate(([0], np.cumsum(pattern)[:-1])).tolist()
        for length in set(pattern):
            own = [o for o, n in zip(offsets, pattern, strict=True) if n == length]
            places[length].append((used[length], sequences, len(own), own))
            used[length] += times * len(own)
        sequences += times
    starts = {length: np.array([p[0] for p in found]) for length, found in places.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = []
        for n, k in zip(length, number, strict=True):
            first, sequence, each, offsets = places[n][np.searchsorted(starts[n], k, side="right") - 1]
            out.append((sequence + (k - first) // each, offsets[(k - first) % each]))
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = shuffled_running_total(pieces, ["length"], [F.col("doc_id"), F.col("piece")], F.lit(1), name="_number")
    return numbered.withColumn("_at", placed("length", "_number")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Tokenise all documents and pack them; an empty table gives an empty result."""
    return pack_sequences(saved(tokenised_pieces(documents, tokenizer_file, capacity)), capacity)
