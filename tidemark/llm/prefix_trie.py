"""The trie of conversations that begin with the same turns, and what sharing those turns saves.

Conversations are sorted over the cluster by their sequences of turns, so the
members of a node are neighbours.  Each shard becomes matrices of turn ids,
padded to equal length.  A node starts in a column wherever this column or one
before it changes, and its figures are sums over the rows up to the next
start.  Only nodes at the border of a matrix may go on in another one: these
few are added up by Spark afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import write_shared

CELLS = 1 << 20
DIGEST = 16
NODES = (
    "path binary, parent_path binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, chars long, ends_sha256 string, ends binary, first_end long, block string, place int"
)
_NAMES = [part.split()[0] for part in NODES.split(", ")]


def _ids_sha256(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


NO_ENDS = _ids_sha256(np.zeros(0, dtype=np.int64))


def turn_matrix(digests: np.ndarray, length: np.ndarray) -> np.ndarray:
    """One row a conversation, one column a turn: small whole numbers in the digests' order, 0 after the last turn."""
    high, low = digests[:, 0], digests[:, 1]
    order = np.lexsort((low, high))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    ids = np.empty(len(order), dtype=np.int32)
    ids[order] = np.cumsum(new)
    out = np.zeros((len(length), length.max(initial=0)), dtype=np.int32)
    out[np.arange(out.shape[1]) < length[:, None]] = ids
    return out


def matrix_nodes(conv: np.ndarray, length: np.ndarray, digests: np.ndarray, chars: np.ndarray, block: str) -> pa.RecordBatch:
    """All nodes of one matrix of conversations; ``digests`` and ``chars`` hold their turns end to end.

    A node that holds the first or the last row has a path (its turns' digest),
    leaves itself out of its sums, and gets ``place``, by which its children
    find their parent.
    """
    matrix = turn_matrix(digests, length)
    order = np.lexsort((conv, *matrix.T[::-1]))
    first_turn = (np.cumsum(length) - length)[order]
    matrix, conv, length = matrix[order], conv[order], length[order]
    rows, depths = len(conv), matrix.shape[1] + 1

    # Depth-major layers of rows; layer 0 is the root.  A group is a node, or rows that have ended before this depth.
    starts = np.zeros((depths, rows), dtype=bool)
    starts[:, 0] = True
    starts[1:, 1:] = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1).T
    flat = np.flatnonzero(starts.ravel())
    group = (np.cumsum(starts.ravel()) - 1).reshape(depths, rows)
    depth, row = np.divmod(flat, rows)
    is_node = length[row] >= depth
    parent = np.where(depth > 0, group[np.maximum(depth - 1, 0), row], -1)
    members = np.diff(np.append(flat, depths * rows))
    smallest = np.minimum.reduceat(np.tile(conv, depths), flat)
    last_chars = np.zeros(len(flat), dtype=np.int64)
    deeper = is_node & (depth > 0)
    last_chars[deeper] = chars[first_turn[row[deeper]] + depth[deeper] - 1]

    edge = np.zeros(len(flat), dtype=bool)
    for at in (0, rows - 1):
        edge[group[: length[at] + 1, at]] = True
    inner = is_node & ~edge
    children = np.bincount(parent[inner], minlength=len(flat))

    def subtree(values: np.ndarray) -> np.ndarray:
        layers = np.zeros(depths * rows, dtype=np.int64)
        layers[flat[inner]] = values[inner]
        below = np.cumsum(layers.reshape(depths, rows)[::-1], axis=0)[::-1]
        return np.add.reduceat(below.ravel(), flat)

    leaves = subtree((children == 0).astype(np.int64))
    saved = subtree((members - 1) * last_chars)
    ends = np.add.reduceat((length == np.arange(depths)[:, None]).ravel().astype(np.int64), flat)

    paths: dict[int, tuple[bytes, bytes | None]] = {}
    for at in (0, rows - 1):
        digest, above = hashlib.md5(), None
        for d in range(length[at] + 1):
            if d:
                digest.update(digests[first_turn[at] + d - 1].tobytes())
            paths[int(group[d, at])] = digest.digest(), above
            above = digest.digest()

    keep = np.flatnonzero(is_node)
    # Rows that end at a node are its first ones, as a shorter sequence sorts before its continuations.
    ended = [conv[row[k] : row[k] + ends[k]] for k in keep]
    at_edge = edge[keep]
    parent_at_edge = (depth[keep] > 0) & edge[parent[keep]]
    known = (depth[keep] > 0) & ~parent_at_edge
    columns = [
        [paths[k][0] if k in paths else None for k in keep.tolist()],
        [paths[k][1] if k in paths else None for k in keep.tolist()],
        depth[keep],
        smallest[keep],
        pa.array(smallest[parent[keep]], mask=~known),
        members[keep],
        children[keep],
        leaves[keep],
        saved[keep],
        last_chars[keep],
        [None if e else _ids_sha256(ids) if len(ids) else NO_ENDS for e, ids in zip(at_edge.tolist(), ended)],
        [ids.tobytes() if e and len(ids) else None for e, ids in zip(at_edge.tolist(), ended)],
        [int(ids[0]) if e and len(ids) else None for e, ids in zip(at_edge.tolist(), ended)],
        [block] * len(keep),
        pa.array(np.where(at_edge, keep, parent[keep]).astype(np.int32), mask=~(at_edge | parent_at_edge)),
    ]
    schema = pa.schema(list(zip(_NAMES, [
        pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int32(),
    ])))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, schema)], schema=schema)


def _matrices(batches: Iterable[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring rows whose padded matrix has at most ``cells`` cells, or a single row."""
    for batch in batches:
        length = batch.column("length").to_numpy()
        at = 0
        while at < len(length):
            widest = np.maximum.accumulate(length[at:]) + 1
            taken = max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), cells, side="right")))
            yield batch.slice(at, taken)
            at += taken


def _partial_nodes(sequences: DataFrame, cells: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _matrices(batches, cells):
            conv, length = part.column("conv_id").to_numpy(), part.column("length").to_numpy()
            digests = np.frombuffer(b"".join(part.column("turns").to_pylist()), dtype=">u8").reshape(-1, 2)
            chars = part.column("chars").flatten().to_numpy()
            # The border rows name the block: no other block has them, and a repeated task gives the same name.
            name = f"{conv[0]}:{conv[-1]}:{len(conv)}:{hashlib.md5(digests.tobytes()).hexdigest()}"
            yield matrix_nodes(conv, length, digests, chars, name)

    return sequences.mapInArrow(run, NODES)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(path, ends_sha256): ids of one node arrive in order, in pieces, and are hashed as they pass."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(path: bytes, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

        path = digest = None
        for batch in batches:
            for key, ids in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
                text = ",".join(map(str, np.frombuffer(ids, dtype=np.int64).tolist())).encode()
                if key == path:
                    digest.update(b"," + text)
                    continue
                if path is not None:
                    yield result(path, digest)
                path, digest = key, hashlib.sha256(text)
        if path is not None:
            yield result(path, digest)

    ordered = ends.repartition("path").sortWithinPartitions("path", "first_end")
    return ordered.select("path", "ends").mapInArrow(run, "path binary, ends_sha256 string")


def _with_border_sums(nodes: DataFrame) -> DataFrame:
    """Sum ``leaf`` and ``saved`` of the border nodes over each one's subtree, doubling the reach in each round."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    reach = 1
    nodes = nodes.withColumn("above", F.col("parent_path"))
    while reach <= deepest:
        below = nodes.groupBy(F.col("above").alias("path")).agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = nodes.select(F.col("path").alias("above"), F.col("above").alias("next"))
        nodes = write_shared(
            nodes.join(below, "path", "left")
            .join(further, "above", "left")
            .withColumn("leaf", F.col("leaf") + F.coalesce("more_leaves", F.lit(0)))
            .withColumn("saved", F.col("saved") + F.coalesce("more_saved", F.lit(0)))
            .withColumn("above", F.col("next"))
            .drop("more_leaves", "more_saved", "next"),
            "trie-border",
        )
        reach *= 2
    return nodes.drop("above")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", cells: int = CELLS) -> DataFrame:
    """One row per node of the trie: each distinct sequence of first turns, from the empty one.

    ``turns_col`` is an array of (role, text).  The columns are ``conv_id``
    (the smallest id of a conversation that starts with these turns),
    ``depth`` (number of turns), ``parent_conv_id`` (NULL for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (characters that need no
    second pass if each node of the subtree is computed once) and
    ``ends_sha256`` (SHA-256 of the ids of the conversations that end here,
    ascending, joined by commas).

    NULL roles, texts, turns and arrays are empty; a conversation without
    turns belongs to the root.  Rows with a NULL id take no part.  Repeated
    rows count as conversations of their own.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    empty = F.lit("")
    turns = F.transform(
        F.coalesce(F.col(turns_col), F.array()),
        lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text")),
    )
    digest = F.transform("turns", lambda t: F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    sequences = write_shared(
        conversations.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("conv_id"), turns.alias("turns"))
        .select(
            "conv_id",
            F.size("turns").alias("length"),
            F.unhex(F.array_join(digest, "")).alias("turns"),
            F.transform("turns", lambda t: F.char_length(t["text"]).cast("long")).alias("chars"),
        ),
        "turn-sequences",
    )
    # The id in the key lets copies of one conversation spread over several shards.
    ordered = sequences.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    partial = write_shared(_partial_nodes(ordered, cells), "trie-nodes")

    border = partial.where(F.col("path").isNotNull())
    merged = border.groupBy("path").agg(
        F.first("parent_path").alias("parent_path"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
        F.first("chars").alias("chars"),
    )
    merged = write_shared(merged, "trie-border")
    parents = merged.groupBy(F.col("parent_path").alias("path")).agg(F.count("*").alias("more"))
    counted = (
        merged.join(parents, "path", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
        .drop("more", "chars")
    )
    # n_leaves and saved_tokens hold what lies within the matrices; the border nodes themselves come on top.
    summed = write_shared(
        _with_border_sums(counted)
        .withColumn("n_leaves", F.col("n_leaves") + F.col("leaf"))
        .withColumn("saved_tokens", F.col("saved_tokens") + F.col("saved")),
        "trie-border",
    )
    above = summed.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    digests = _end_digests(border.where(F.col("ends").isNotNull()))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    at_border = (
        summed.join(above, "parent_path", "left")
        .join(digests, "path", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    )
    places = border.select("path", "block", "place").join(summed.select("path", F.col("conv_id").alias("border_conv_id")), "path").drop("path")
    within = (
        partial.where(F.col("path").isNull())
        .join(places, ["block", "place"], "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "border_conv_id"))
    )
    return within.select(columns).unionByName(at_border.select(columns))
