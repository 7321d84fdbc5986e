"""Repairing the turn order of conversations at minimum cost, and rendering them for training."""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.blocks import saved

#: States of the automaton: nothing said yet, or the role that spoke last.
STATES = ("", "system", "user", "assistant")
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
#: Turns repaired in one piece; longer conversations are cut and joined by their cost matrices.
CHUNK = 1000


#: The fewest empty turns that lead from one state to a turn of another role; a system turn only opens.
GAPS = {(0, 1): "", (0, 2): "", (0, 3): "2", (1, 2): "", (1, 3): "2", (2, 3): "", (3, 2): ""}


def _step(spoken: int, before: int, after: int) -> tuple[float, str]:
    """Cost of taking a turn of role ``spoken`` (0: unknown) as ``after``, and the empty turns before it."""
    label = RELABEL * (spoken != after)
    if before == after:
        return label + MERGE, ""
    gap = GAPS.get((before, after))
    return (np.inf, "") if gap is None else (label + INSERT * len(gap), gap)


STEPS = {(r, a, b): _step(r, a, b) for r, a, b in product(range(4), range(4), range(1, 4))}
COSTS = np.full((4, 4, 4), np.inf)
for (_r, _a, _b), (_cost, _) in STEPS.items():
    COSTS[_r, _a, _b] = _cost
ENDINGS = ["", "23", "3", ""]
END_COSTS = np.array([INSERT * len(e) for e in ENDINGS])


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheapest way through two stretches of turns, for each state before and after."""
    return (first[:, :, None] + second[None, :, :]).min(axis=1)


def _path(start: int, steps: list[np.ndarray], end_costs: np.ndarray) -> list[int]:
    """The states along the cheapest way through all steps."""
    to_go = [end_costs]
    for step in reversed(steps):
        to_go.append((step + to_go[-1][None, :]).min(axis=1))
    states = [start]
    for step, rest in zip(steps, reversed(to_go[:-1]), strict=True):
        states.append(int(np.argmin(step[states[-1]] + rest)))
    return states


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _stretch_costs(roles: pa.Array) -> pa.Array:
    start = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    return pa.array([reduce(_then, (COSTS[int(r)] for r in said), start).ravel().tolist() for said in roles.to_pylist()],
                    pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _stretch_states(costs: pa.Array) -> pa.Array:
    return pa.array([_path(0, [np.array(c).reshape(4, 4) for c in stretches], END_COSTS) for stretches in costs.to_pylist()],
                    pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _turn_states(roles: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    out = []
    for said, first, last in zip(roles.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True):
        out.append(_path(first, [COSTS[int(r)] for r in said], np.where(np.arange(4) == last, 0.0, np.inf)))
    return pa.array(out, pa.list_(pa.int32()))


def repair_conversations(turns: DataFrame, opening: str = "<|{}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Each turn with its repaired role and its part of the rendered conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. A legal conversation has at most one system turn, then
    user and assistant in turn, and ends with the assistant. Dynamic programming finds the cheapest
    repair out of merging a turn into the one before, giving it another role, and inserting empty
    turns. Returns ``conv_id``, ``position`` (from 1), ``turn``, ``role``, ``new_role``, ``action`` (keep,
    relabel, merge, or merge and relabel), ``inserted`` (empty turns put before it) and ``rendered``. The
    ``rendered`` parts of a conversation, joined by ``position``, are its training text.

    Turns go by number, equal numbers by role and text; those without one come last, by role. Roles count in any
    case; a null or foreign role fits none. Null texts are empty. Repeated rows count once; rows
    without ``conv_id`` are left out; other columns are ignored. A conversation is cut every ``CHUNK``
    turn numbers, and its turns without a number by role and a hash of their text. Only the cuts' cost
    matrices come together, so it may hold most of all rows, unless most of them repeat one turn number.
    """
    role = F.lower(F.trim("role"))
    code = F.when(role == "system", "1").when(role == "user", "2").when(role == "assistant", "3").otherwise("0")
    rows = (turns.filter("conv_id is not null").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
            .distinct().withColumn("chunk", F.when(F.col("turn").isNotNull(), F.struct(
                F.floor(F.col("turn") / CHUNK).alias("number"), F.lit("").alias("role"), F.lit(0).cast("long").alias("slice"))).otherwise(
                F.struct(F.lit(2**62).alias("number"), F.coalesce("role", F.lit("")).alias("role"), F.shiftright(F.xxhash64("text"), 54).alias("slice"))))
            .withColumn("code", code))
    order = Window.partitionBy("conv_id", "chunk").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = saved(rows.withColumn("row", F.row_number().over(order)))
    said = rows.groupBy("conv_id", "chunk").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("row", "code"))), lambda x: x["code"]), "").alias("roles"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    said = saved(said.withColumn("costs", _stretch_costs("roles"))
                 .withColumn("earlier", F.coalesce(F.sum(F.length("roles")).over(before), F.lit(0))))
    joined = (said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "costs"))).alias("parts"))
              .select("conv_id", F.transform("parts", lambda p: p["chunk"]).alias("chunks"),
                      _stretch_states(F.transform("parts", lambda p: p["costs"])).alias("states")))
    ways = joined.select("conv_id", F.explode(F.transform("chunks", lambda chunk, k: F.struct(
        chunk.alias("chunk"), F.get("states", k).alias("first"), F.get("states", k + 1).alias("last"),
        (k + 1 == F.size("chunks")).alias("ends")))).alias("way")).select("conv_id", "way.*")
    starts = (said.join(ways, ["conv_id", "chunk"]).withColumn("path", _turn_states("roles", "first", "last"))
              .select("conv_id", "chunk", "path", "ends", "earlier"))
    done = (rows.join(starts, ["conv_id", "chunk"])
            .withColumns({"before": F.get("path", F.col("row") - 1), "after": F.get("path", F.col("row")),
                          "position": (F.col("earlier") + F.col("row")).cast("long"),
                          "final": F.col("ends") & (F.col("row") == F.size("path") - 1)}))
    names = F.array(*map(F.lit, STATES))
    gaps = F.create_map(*[F.lit(x) for (a, b), gap in GAPS.items() for x in (f"{a}{b}", gap)])
    merged, relabelled = F.col("before") == F.col("after"), F.col("code") != F.col("after").cast("string")
    before_role, after_role = opening.split("{}")
    head = lambda name: F.concat(F.lit(before_role), name, F.lit(after_role))
    empty = lambda codes: F.array_join(F.transform(F.filter(F.split(codes, ""), lambda c: c != ""), lambda c: F.concat(
        head(F.get(names, c.cast("int"))), F.lit(closing))), "")
    inserted = F.when(merged, "").otherwise(gaps[F.concat("before", "after")])
    opened = F.concat(F.when(F.col("before") > 0, closing).otherwise(""), empty(inserted), head(F.get(names, F.col("after"))))
    ending = F.when(F.col("final"), F.concat(F.lit(closing), empty(F.get(F.array(*map(F.lit, ENDINGS)), F.col("after"))))).otherwise("")
    return done.select(
        "conv_id", "position", "turn", "role", F.get(names, F.col("after")).alias("new_role"),
        F.when(merged & relabelled, "merge and relabel").when(merged, "merge").when(relabelled, "relabel").otherwise("keep").alias("action"),
        F.length(inserted).alias("inserted"), F.concat(F.when(merged, "\n").otherwise(opened), "text", ending).alias("rendered"))

