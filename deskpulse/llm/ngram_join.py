"""Exact Jaccard self-join of documents on word n-grams as a blocked sparse product."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.blocks import block_pairs, by_block, grouped, partitions, saved, smallest_linked
from deskpulse.llm.components import connected_components
from deskpulse.llm.text_hashing import mix, shingle_set

#: Each size level ends at 1.5 times the end of the one before.
LEVELS = [1]
while LEVELS[-1] < 1 << 40:
    LEVELS.append(max(LEVELS[-1] + 1, LEVELS[-1] * 3 // 2))
#: Bytes of a list that may be broadcast; a longer one is joined by a shuffle.
BROADCAST_BYTES = 16 << 20
#: N-grams that a task holds at a time while it sends them.
GRAMS = 1 << 19
COLUMN_BLOCK, ROW_BLOCK = 1024, 512
NOBODY = np.iinfo(np.int64).min


def levels_of(size: int, percent: int) -> range:
    """Levels of all sizes from the smallest that can still match ``size`` up to ``size``."""
    least = -(-size * percent // 100)
    return range(int(np.searchsorted(LEVELS, least)), int(np.searchsorted(LEVELS, size)) + 1)


def column_blocks(level: int, percent: int) -> tuple[int, int]:
    """Blocks to cut the n-gram columns into, and how many of them must agree in full.

    Two sets whose smaller one lies in the level differ in at most
    size * (1 - t) / t n-grams, so at most as many blocks differ. Long documents get spare
    blocks, so that those which happen to be empty never are all that agree.
    """
    most = LEVELS[level] * (100 - percent) // percent
    spare = 0
    if most >= 8:
        smallest = LEVELS[level - 1] + 1
        for _ in range(20):
            blocks = most + 1 + spare
            empty = blocks * exp(-smallest / blocks)
            spare = ceil(empty + 2 * sqrt(empty))
    return most + 1 + spare, 1 + spare


def _sub_rows(grams: np.ndarray, blocks: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the document's n-grams in each column block, and which blocks are empty."""
    spread = mix(grams + np.uint64(salt))
    block = ((spread >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    low = np.bincount(block, (grams & np.uint64(0xFFFFFFFF)).astype(float), blocks)
    high = np.bincount(block, (grams >> np.uint64(32)).astype(float), blocks)
    numbers = np.arange(blocks, dtype=np.uint64) + np.uint64(salt << 20)
    return mix(mix(low.astype(np.uint64) + numbers) ^ high.astype(np.uint64)), np.bincount(block, minlength=blocks) == 0


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two documents share at least one if their similarity reaches ``percent``.

    At each level one key per non-empty column block. A document with as many empty
    blocks as must agree adds, for each of them, the blocks of a second cut.
    """
    out = []
    for level in levels_of(len(grams), percent):
        blocks, agree = column_blocks(level, percent)
        keys, empty = _sub_rows(grams, blocks, 2 * level + 1)
        out.append(keys[~empty])
        if blocks > 1 and empty.sum() >= agree:
            again, _ = _sub_rows(grams, blocks, 2 * level + 2)
            out += [mix(again ^ key) for key in keys[empty]]
    return np.concatenate(out)


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with its smallest id, and the other ids with the smallest of their keys."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))
    centre = ids[first][np.cumsum(first) - 1]
    edges = np.unique(np.stack([ids, centre], axis=1)[ids != centre], axis=0)
    return keys[first], ids[first], edges[:, 0], edges[:, 1]


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and n-gram sets of the texts, as many at a time as hold about ``GRAMS`` n-grams."""
    for batch in batches:
        ids, grams, held = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            grams.append(shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"", words))
            held += len(grams[-1])
            if held >= GRAMS:
                yield np.array(ids), grams
                ids, grams, held = [], [], 0
        if ids:
            yield np.array(ids), grams


_SENT = {"part": pa.int64(), "keys": pa.binary(), "owners": pa.binary(), "times": pa.binary(),
         "doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary(), "near": pa.int64()}
_SENT_DDL = ", ".join(f"{name} {'long' if kind == pa.int64() else 'binary'}" for name, kind in _SENT.items())


def _rows(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind)
                                       for c, kind in _SENT.items()], list(_SENT))


def _parcels(part: np.ndarray, owners: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row per target partition, with everything that goes there as arrays."""
    order = np.lexsort((owners, part))
    targets, starts = np.unique(part[order], return_index=True)
    cuts = [*starts.tolist(), len(part)]
    packed = {name: [v[first:last].tobytes() for first, last in zip(cuts[:-1], cuts[1:], strict=True)]
              for name, v in ((name, v[order]) for name, v in {"owners": owners, **values}.items())}
    return _rows(part=targets, **packed)


def _unpacked(parcels: list[pa.RecordBatch], column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind)] + [np.frombuffer(v.as_buffer(), dtype=kind)
                                                       for batch in parcels for v in batch[column]])


def _dealt(df: DataFrame, n: int) -> DataFrame:
    return df.repartitionById(n, F.col("part").cast("int"))


def _runs(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and owners in the order of the keys, where each key starts, and whether it has company."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))
    return keys, owners, first, np.bincount(np.cumsum(first) - 1)[np.cumsum(first) - 1] > 1


def shared_grams(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, and how many of its n-grams are ``shared`` with any other text.

    A task settles the n-grams that it finds twice and sends one entry for them without an
    owner, so a very common n-gram costs an entry per task. An n-gram travels as four bytes
    besides its partition; where two fall together, ``shared`` is too high, never too low.
    """
    n = partitions(documents)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams in _sets(batches, words):
            sizes = [len(g) for g in grams]
            yield _rows(part=ids % n, doc_id=ids, n_shingles=sizes,
                        digest=[blake2b(g.tobytes(), digest_size=16).digest() for g in grams])
            if sum(sizes):
                keys, owners, first, common = _runs(np.concatenate(grams), np.repeat(ids, sizes))
                settled, times = np.unique(owners[common], return_counts=True)
                yield _parcels(settled % n, settled, times=times)
                keys, owners = keys[first], np.where(common, NOBODY, owners)[first]
                yield _parcels(((keys >> np.uint64(32)) % np.uint64(n)).astype(np.int64), owners, keys=keys.astype(np.uint32))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = []
        for batch in batches:
            came = batch["keys"].is_valid()
            grams.append(batch.filter(came))
            yield batch.filter(pa.compute.invert(came))
        keys = _unpacked(grams, "keys", np.uint32)
        if len(keys):
            _, owners, _, common = _runs(keys, _unpacked(grams, "owners", np.int64))
            owners, times = np.unique(owners[common & (owners != NOBODY)], return_counts=True)
            yield _parcels(owners % n, owners, times=times)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = [], []
        for batch in batches:
            count = batch["times"].is_valid()
            counts.append(batch.filter(count))
            texts.append(batch.filter(pa.compute.invert(count)).select(["doc_id", "n_shingles", "digest"]))
        owners, which = np.unique(_unpacked(counts, "owners", np.int64), return_inverse=True)
        total = np.bincount(which, _unpacked(counts, "times", np.int64), len(owners) + 1).astype(np.int64)
        for batch in texts:
            ids = batch["doc_id"].to_numpy()
            at = np.searchsorted(owners, ids)
            found = np.append(owners, NOBODY)[at] == ids
            yield batch.append_column("shared", pa.array(np.where(found, total[at], 0)))

    usable = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = _dealt(usable.mapInArrow(sent, _SENT_DDL), n).mapInArrow(counted, _SENT_DDL)
    return _dealt(counts, n).mapInArrow(summed, "doc_id long, n_shingles long, digest binary, shared long")


def candidate_edges(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``doc_id``, ``near`` that connect all documents which may link.

    A task sends its keys to the partitions as one array each, the ids of a shared key
    reduced to one, so that a key that very many documents share stays small.
    """
    n = partitions(texts)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams in _sets(batches, words):
            keys = [signatures(g, percent) if len(g) else g for g in grams]
            if sum(map(len, keys)):
                key, owner, left, right = _stars(np.concatenate(keys), np.repeat(ids, [len(k) for k in keys]))
                yield _parcels((key % np.uint64(n)).astype(np.int64), owner, keys=key)
                yield _rows(part=left % n, doc_id=left, near=right)

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = []
        for batch in batches:
            came = batch["keys"].is_valid()
            sent.append(batch.filter(came))
            yield batch.filter(pa.compute.invert(came)).select(["doc_id", "near"])
        keys = _unpacked(sent, "keys", np.uint64)
        if len(keys):
            _, _, left, right = _stars(keys, _unpacked(sent, "owners", np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["doc_id", "near"])

    return _dealt(texts.mapInArrow(keyed, _SENT_DDL), n).mapInArrow(met, "doc_id long, near long")


def overlap_links(grams: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can link at all, and the link matrix between them.

    Multiplies the document by n-gram incidence matrix with its transpose, one block of
    columns after the other, and adds up the overlap counts. First every document goes
    whose n-grams shared with any other fall short of what its size needs; between the
    column blocks, every document goes of which no pair can still reach its bound. Memory holds
    one block of rows by one of columns, and a bit per pair of documents that may link.
    """
    sizes = np.array([len(g) for g in grams])
    kept = np.arange(len(grams))
    while True:
        rows = np.repeat(kept, sizes[kept])
        _, column, times = np.unique(np.concatenate([grams[k] for k in kept]), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        enough = 100 * np.bincount(rows[shared], minlength=len(grams))[kept] >= percent * sizes[kept]
        if enough.all():
            break
        kept = kept[enough]
        if len(kept) < 2:
            return kept[:0], np.zeros((0, 0), dtype=bool)
    number = np.cumsum(times > 1) - 1
    rows, column, size = np.searchsorted(kept, rows[shared]), number[column[shared]], sizes[kept]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    cuts = np.searchsorted(column, np.arange(0, column[-1] + COLUMN_BLOCK + 1, COLUMN_BLOCK))
    links = np.zeros((len(kept), len(kept)), dtype=bool)
    for start in range(0, len(kept), ROW_BLOCK):
        own = np.arange(start, min(start + ROW_BLOCK, len(kept)))
        links[own] = _row_block(rows, column, cuts, size, own, percent)
    np.fill_diagonal(links, False)
    return kept, links


def _row_block(rows: np.ndarray, column: np.ndarray, cuts: np.ndarray, size: np.ndarray, own: np.ndarray,
               percent: int) -> np.ndarray:
    """Links of the documents ``own`` with all: incidence entries by column, cut into blocks."""
    left, others = np.bincount(rows, minlength=len(size)), np.arange(len(size))
    overlap = np.zeros((len(own), len(size)), dtype=np.float32)
    for k, (first, last) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        block = np.zeros((len(size), COLUMN_BLOCK), dtype=np.float32)
        block[rows[first:last], column[first:last] - k * COLUMN_BLOCK] = 1
        overlap += block[own] @ block[others].T
        left = left - np.bincount(rows[first:last], minlength=len(size))
        reach = overlap + np.minimum.outer(left[own], left[others])
        stay = _similar(reach, size[own], size[others], percent).any(axis=0)
        others, overlap = others[stay], overlap[:, stay]
    links = np.zeros((len(own), len(size)), dtype=bool)
    links[:, others] = _similar(overlap, size[own], size[others], percent)
    return links


def _similar(overlap: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return (100 + percent) * overlap >= percent * (size[:, None] + other[None, :]).astype(np.float64)


def _with_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen`` with their ``text``; a short list is broadcast, so that texts stay where they are."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    width = F.lit(32) + (8 * F.size("blocks") if "blocks" in chosen.columns else 0)
    short = (chosen.agg(F.sum(width)).first()[0] or 0) <= BROADCAST_BYTES
    return texts.join(F.broadcast(chosen) if short else chosen, "doc_id")


def ngram_join(documents: DataFrame, words: int = 5, percent: int = 80, max_block: int = 2048) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``/100.

    Takes ``doc_id`` and ``text``; returns one row per distinct ``doc_id`` with
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links. The
    result is exact. Texts that are null or hold no word have an empty set and link with
    nothing; shorter texts than ``words`` words count as one shingle. Rows with the same
    ``doc_id`` count as one document of which any part links, with the largest set's size;
    rows without ``doc_id`` are left out. Other columns are ignored.

    A document can link only if enough of its n-grams occur elsewhere; all others are done after
    one pass. Of those left, equal sets stand as one, and documents that agree on a whole block
    of n-gram columns, as all links must, form families. The incidence product then runs inside a
    family, for documents of matching size, in blocks of at most twice ``max_block`` documents.
    """
    info = saved(shared_grams(documents, words))
    sets = saved(info.filter((F.col("n_shingles") > 0) & (100 * F.col("shared") >= percent * F.col("n_shingles")))
                 .groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles")).alias("_r")).select("_r.*"))
    near = candidate_edges(_with_texts(documents, sets.select("doc_id").distinct()), words, percent)
    family = connected_components(near).toDF("doc_id", "family")
    ends = F.array(*[F.lit(float(end)) for end in LEVELS])
    level = lambda size: F.size(F.filter(ends, lambda end: end < size))
    members = sets.join(family, "doc_id").withColumn("level", F.explode(F.sequence(
        level(F.ceil(F.col("n_shingles") * percent / 100)), level(F.col("n_shingles")))))
    units = saved(block_pairs(members, ["family", "level"], F.col("doc_id"), max_block)
                  .groupBy("doc_id").agg(F.collect_set("block").alias("blocks")))
    texts = _with_texts(documents, units)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingle_set(t.as_buffer().to_pybytes() if t.is_valid else b"", words).tobytes()
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["blocks"], pa.array(grams, pa.binary())],
                                             ["doc_id", "blocks", "grams"])

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches):
            grams = [np.frombuffer(g.as_buffer(), dtype=np.uint64) for g in block["grams"]]
            rows, links = overlap_links(grams, percent)
            if len(rows):
                ids = block["doc_id"].to_numpy()[rows]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(smallest_linked(links, ids))], ["doc_id", "near"])

    work = (texts.mapInArrow(sets_of, "doc_id long, blocks array<long>, grams binary")
            .select("doc_id", "grams", F.explode("blocks").alias("block")))
    links = by_block(work).mapInArrow(multiplied, "doc_id long, near long")
    first = info.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("near"))
    copies = info.join(first, "digest").filter("doc_id != near").select("doc_id", "near")
    parts = connected_components(links.union(copies)).toDF("doc_id", "component")
    return (info.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(parts, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
