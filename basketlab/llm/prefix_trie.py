"""The trie of turns that conversations share, built from its leaves to its root.

A node stands for a sequence of turns with which at least one conversation starts. Work
begins at the greatest depth: conversations that end there join the nodes that came up
from below, nodes of equal turns are merged and counted, and then the last turn of each is
stripped. So a node's whole subtree is known when the node is found, in one pass.

Conversations are sorted by their turns, of which only digests are kept, and each run of
neighbours is peeled on its own. Only nodes on the path of a run's first or last
conversation can go on in another run. They stay open, one row for each of the two paths,
and are peeled again until all fit into one run. However many conversations share their
first turns, no task handles more than some thousand of them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.mixing import word_count
from basketlab.session import join_bounded, materialize

TURN = 20  # bytes of a turn in a path: 16 of its digest, 4 for its number of words
RUN_ROWS, RUN_BYTES, LEAST = 10_000, 1 << 26, 8
LAST_ROWS = 2_000  # open paths that are peeled in one task

# What is known of a node so far: members, least member, leaves below, children, words
# saved below, and the digest of its turns if one was needed.
FIELDS = ["n_convs", "conv_id", "n_leaves", "n_children", "saved_tokens", "high", "low"]
MERGED = [np.add, np.minimum, np.add, np.add, np.add, np.maximum, np.maximum]
PART = "depth: int, " + ", ".join(f"{f}: long" for f in FIELDS)


def _digests(path: bytes) -> np.ndarray:
    """The digests of all sequences with which a path starts, the empty one included."""
    turns = hashlib.md5()
    names = [turns.hexdigest()]
    for at in range(0, len(path), TURN):
        turns.update(path[at:at + TURN])
        names.append(turns.hexdigest())
    return np.array([[int(n[:15], 16), int(n[16:31], 16)] for n in names])


def _shared(turns: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before it; -1 for the first."""
    shared = np.zeros(len(begins), np.int64)
    shared[0] = -1
    alive, depth = np.arange(1, len(begins)), 0
    while len(alive):
        alive = alive[np.minimum(lengths[alive], lengths[alive - 1]) > depth]
        alive = alive[(turns[begins[alive] + depth] == turns[begins[alive - 1] + depth]).all(1)]
        depth += 1
        shared[alive] = depth
    return shared


def _peel(run: pa.Table, whole: bool) -> Iterator[dict]:
    """Find the nodes of one run of sorted paths; of an open one, only what is known so far."""
    paths = run["path"].to_pylist()
    lengths = np.array([len(p) for p in paths]) // TURN
    begins = np.cumsum(lengths) - lengths
    raw = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN)
    digests, words = raw[:, :16].copy().view(np.uint64), raw[:, 16:].copy().view(">u4")[:, 0].astype(np.int64)
    shared = _shared(digests, begins, lengths)

    parts = run["parts"].combine_chunks()
    owner = np.repeat(np.arange(len(paths)), np.diff(parts.offsets.to_numpy()))
    flat = parts.flatten()
    at_depth = flat.field("depth").to_numpy()
    known = np.stack([flat.field(f).to_numpy() for f in FIELDS], 1)
    order = np.lexsort((owner, at_depth))
    owner, at_depth, known = owner[order], at_depth[order], known[order]

    edges = {} if whole else {0: _digests(paths[0]), len(paths) - 1: _digests(paths[-1])}
    open_parts: dict[int, list[dict]] = {edge: [] for edge in edges}
    below, rows = np.zeros((0, len(FIELDS)), np.int64), np.zeros(0, np.int64)  # closed nodes one level down
    for depth in range(int(lengths.max()), -1, -1):
        own = slice(*np.searchsorted(at_depth, [depth, depth + 1]))
        passed = below.copy()
        passed[:, 3:4] = 1  # each is one child
        passed[:, 5:] = 0
        group_of = np.cumsum(shared < depth)
        at, values = np.concatenate([rows, owner[own]]), np.concatenate([passed, known[own]])
        groups, first, member = np.unique(group_of[at], return_index=True, return_inverse=True)
        order = np.argsort(member, kind="stable")
        starts = np.searchsorted(member[order], np.arange(len(groups)))
        merged = np.stack([f.reduceat(values[order, i], starts) for i, f in enumerate(MERGED)], 1)
        is_open, parents = np.zeros(len(groups), bool), np.zeros((len(groups), 2), np.int64)
        for edge, names in edges.items():
            if lengths[edge] < depth:
                continue
            i = int(np.searchsorted(groups, group_of[edge]))
            if i == len(groups) or groups[i] != group_of[edge]:
                continue  # all that is known of this node stays with an open one below it
            if not is_open[i]:
                merged[i, 5:] = parents[i] = names[depth]
                open_parts[edge].append({"depth": depth} | dict(zip(FIELDS, merged[i].tolist())))
            is_open[i] = True

        if len(rows):
            above = member[:len(rows)]
            yield _nodes(depth + 1, below, merged[above, 1], is_open[above], parents[above])
        below, rows = merged[~is_open], at[first][~is_open]
        below[:, 2] = np.where(below[:, 3] == 0, 1, below[:, 2])
        if depth:
            below[:, 4] += (below[:, 0] - 1) * words[begins[rows] + depth - 1]
    if len(rows):
        yield _nodes(0, below, below[:, 1], np.ones(len(rows), bool), np.zeros((len(rows), 2), np.int64))
    for edge, found in open_parts.items():
        if found:
            yield {"path": pa.array([paths[edge]]), "parts": pa.array([found], run.schema.field("parts").type)}


def _nodes(depth: int, known: np.ndarray, parents: np.ndarray, unknown: np.ndarray, names: np.ndarray) -> dict:
    columns = {"depth": np.full(len(known), depth), "parent_high": names[:, 0], "parent_low": names[:, 1]}
    columns |= dict(zip(FIELDS, known.T))
    return ({name: pa.array(np.ascontiguousarray(values)) for name, values in columns.items()}
            | {"parent_conv_id": pa.array(parents, mask=unknown)})


def _peeled(paths: DataFrame, whole: bool) -> DataFrame:
    """Peel sorted ``paths`` in runs: nodes have no ``path``, open paths have nothing else."""
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0

        def found() -> Iterator[pa.RecordBatch]:
            run = pa.Table.from_batches(held)
            types = {name: pa.int64() for name in names} | {name: run.schema.field(name).type for name in ("path", "parts")}
            for columns in _peel(run, whole):
                count = len(next(iter(columns.values())))
                arrays = [columns.get(name, pa.nulls(count, kind)) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, list(types))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows, size = rows + batch.num_rows, size + batch.nbytes
            if not whole and (rows >= RUN_ROWS or size >= RUN_BYTES and rows >= LEAST):
                yield from found()
                held, rows, size = [], 0, 0
        if rows:
            yield from found()

    names = ["depth", *FIELDS, "parent_conv_id", "parent_high", "parent_low"]
    return materialize(paths.mapInArrow(peel, f"{', '.join(f'{n} long' for n in names)}, path binary, parts array<struct<{PART}>>"))


def paths_of(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
             role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The ``path`` of each conversation and the digest ``high``, ``low`` that names the node where it ends."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(digest, F.lpad(F.hex(word_count(text)), 8, "0"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), step.alias("step")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["step"]), ""))
    return ordered.select("conv_id", path.alias("path")).select("conv_id", "path", *_name(F.md5("path")))


def _name(digest):
    """A digest as two whole numbers, as in ``_digests``."""
    return [F.conv(F.substring(digest, at, 15), 16, 10).cast("long").alias(name) for at, name in ((1, "high"), (17, "low"))]


def build(paths: DataFrame) -> DataFrame:
    """The trie of the conversations ``paths``, as ``paths_of`` returns them.

    One row for each node:

    * ``conv_id``, ``n_convs``: the least conversation that starts with the node's turns, and how many do
    * ``depth``, ``parent_conv_id``: number of turns, and the parent's ``conv_id`` (null for the root)
    * ``n_children``, ``n_leaves``: children, and nodes without children in the subtree, the node included
    * ``saved_tokens``: words that needn't be read again if each node of the subtree is read once
    * ``high``, ``low``: the node's digest if conversations end there; without a meaning otherwise

    No conversations give no nodes.
    """
    part = F.struct(F.floor(F.length("path") / TURN).cast("int").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                    F.min("conv_id").alias("conv_id"), *[F.lit(0).cast("long").alias(f) for f in FIELDS[2:5]],
                    F.col("high"), F.col("low"))
    rest = materialize(paths.groupBy("path", "high", "low").agg(F.array(part).alias("parts")).select("path", "parts"))
    count, rounds = rest.count(), []
    while not rounds or count:
        whole = count <= LAST_ROWS
        # The first round follows the session's partitions, later ones are small.
        number = [] if not rounds else [1 + count // RUN_ROWS]
        spread = rest.coalesce(1) if whole else rest.repartitionByRange(*number, "path")
        found = _peeled(spread.sortWithinPartitions("path"), whole)
        rounds.append(found.where("path is null").drop("path", "parts"))
        if whole:
            break
        rest = found.where("path is not null").select("path", "parts")
        count = rest.count()
    nodes = reduce(DataFrame.unionByName, rounds)
    if len(rounds) > 1:  # parents that were open when their children were found
        late = materialize(reduce(DataFrame.unionByName, rounds[1:]).where("high > 0").select(
            F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("late")))
        nodes = join_bounded(nodes, late, ["parent_high", "parent_low"], "left", late.count())
        nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "late"))
    return nodes.select("conv_id", "depth", "parent_conv_id", *[f for f in FIELDS if f != "conv_id"])
