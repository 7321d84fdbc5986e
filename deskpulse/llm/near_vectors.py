"""Near-duplicate embeddings by Euclidean p-stable hashing with exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.blocks import block_pairs, by_block, grouped, saved, smallest_linked
from deskpulse.llm.components import connected_components
from deskpulse.llm.text_hashing import mix

#: Width of the intervals into which projections of unit vectors are cut.
WIDTH = 2.0


def tables_needed(min_cosine: float, hashes: int, recall: float, width: float = WIDTH) -> int:
    """Tables after which a pair just at ``min_cosine`` has met with probability ``recall``."""
    c = sqrt(2 - 2 * min_cosine) / width
    same = 1.0 if c == 0 else erf(1 / (c * sqrt(2))) - 2 * c / sqrt(2 * pi) * (1 - exp(-1 / (2 * c * c)))
    return 1 if same >= 1 else max(1, ceil(log(1 - recall) / log(1 - same**hashes)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """A bucket number per row and table: random projections, shifted and cut into intervals."""
    rng = np.random.default_rng(x.shape[1])
    cells = np.floor((x @ rng.standard_normal((x.shape[1], tables * hashes))) / WIDTH
                     + rng.random(tables * hashes)).astype(np.int64).astype(np.uint64)
    out = np.tile(np.arange(tables, dtype=np.uint64), (len(x), 1))
    for k in range(hashes):
        out = mix(out * np.uint64(31) + cells[:, k::hashes] + np.uint64(1))
    return out.astype(np.int64)


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, hashes: int = 8, recall: float = 0.99,
                 max_block: int = 2048) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``min_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row per distinct ``vec_id``
    with ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``.
    Vectors that are null, empty, all zero or that hold nulls or non-finite numbers, and
    vectors without a label, link with nothing. Other columns are ignored. If rows repeat a
    ``vec_id``, one of them counts; rows without one are left out.

    Unit vectors are hashed into several tables; vectors meet where all ``hashes`` cut
    projections of a table agree. Equal vectors are compared as one and counted by their number. Crowded buckets are compared in blocks of ``max_block``
    rows, so none has to fit one task, and a pair counts in the first table in which it
    meets. A block returns counts and one edge per vector, never its pairs.
    """
    tables = tables_needed(min_cosine, hashes, recall)
    rows = vectors.filter("vec_id is not null").select("vec_id", "label", "embedding")
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (rows.filter(F.col("label").isNotNull() & sound & F.exists("embedding", lambda v: v != 0))
              .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_v"))
              .select("vec_id", "_v.*", F.size("_v.embedding").alias("width")))
    # Two hashes of 64 bits tell different vectors apart.
    same = ["label", "width", "hash_a", "hash_b"]
    usable = saved(usable.withColumns({"hash_a": F.xxhash64(F.lit(1), "embedding"), "hash_b": F.xxhash64(F.lit(2), "embedding")}))
    classes = saved(usable.groupBy(*same).agg(F.min(F.struct("vec_id", "embedding")).alias("_first"), F.count(F.lit(1)).alias("size"))
                    .select(*same, "size", "_first.*"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                keys = _buckets(_matrix(part["embedding"]), tables, hashes)
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"], part["label"].cast(pa.string()), part["width"],
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())],
                    ["vec_id", "label", "width", "keys"])

    keys = classes.select("vec_id", "label", "width", "embedding").mapInArrow(hashed, "vec_id long, label string, width int, keys array<long>")
    members = keys.select("vec_id", "label", "width", F.posexplode("keys").alias("table", "bucket"))
    units = block_pairs(members, ["label", "width", "table", "bucket"], F.col("vec_id"), max_block)
    work = units.select("vec_id", "table", "block", "side").join(classes.select("vec_id", "embedding", "size"), "vec_id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches):
            x, ids = _matrix(block["embedding"]), block["vec_id"].to_numpy()
            side, size = block["side"].to_numpy(), block["size"].to_numpy()
            links = x @ x.T >= min_cosine
            np.fill_diagonal(links, False)
            if side[0]:
                links &= side[:, None] != side[None, :]
            if not links.any():
                continue
            near = np.flatnonzero(links.any(axis=1))
            links, ids = links[np.ix_(near, near)], ids[near]
            met = _buckets(x[near], tables, hashes)
            for earlier in range(block["table"][0].as_py()):
                links &= met[:, None, earlier] != met[None, :, earlier]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(links @ size[near]), pa.array(smallest_linked(links, ids))],
                ["vec_id", "links", "root"])

    found = saved(by_block(work).mapInArrow(compared, "vec_id long, links long, root long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    parts = connected_components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    linked = (classes.join(counts, "vec_id", "left").join(parts, "vec_id", "left")
              .select(*same, (F.coalesce("n_links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component")))
    members = usable.select("vec_id", *same).join(linked, same).select("vec_id", "n_links", "component")
    return (rows.select("vec_id").distinct().join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept")))
