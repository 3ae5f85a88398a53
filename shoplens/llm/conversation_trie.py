"""The prefix trie of conversations: which openings they share, and where they part.

Conversations are sorted by their turns, so that those with a common opening lie next to
each other. The edges between sorted neighbours weigh as many turns as both begin with. A
union-find takes the edges in descending weight: every merge of components makes a node of
the trie, and what is merged hangs below it. Each range partition does this for its own rows;
the nodes that may go on in the partition before or after are handed on as a few open pieces,
which one more pass of the same kind merges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import saved, written

#: Turns of a conversation that are gathered at a time, so that a very long one is not gathered in one go.
STRETCH = 1024
#: Conversation ids in one piece of text, where a group of equal conversations spans partitions.
IDS_IN_PIECE = 1024

_FOUND = ("kind string, conv_id long, above int, depth int, members long, children long, leaves long, saved long, bytes long, "
          "ends string, equal string, parent long, part int, place int")


@dataclass(eq=False)
class Node:
    """A node of the trie, or the part of it that is known so far. ``bytes`` are those of its turns' texts."""

    depth: int
    bytes: int
    conv_id: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    #: Digest of the ids of conversations that end here, or the name under which it is still computed.
    ends: str | None = None
    equal: str | None = None
    merged_into: Node | None = None
    #: Where an open node stands: its partition and its place there.
    piece: tuple[int, int] | None = None

    def final(self) -> Node:
        node = self
        while node.merged_into is not None:
            node = node.merged_into
        if node is not self:
            self.merged_into = node
        return node

    def absorb(self, other: Node) -> None:
        """Take over another part of the same node."""
        other.merged_into = self
        self.conv_id = min((c for c in (self.conv_id, other.conv_id) if c is not None), default=None)
        self.members += other.members
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends, self.equal = self.ends or other.ends, self.equal or other.equal

    def below(self) -> tuple[int, int]:
        """The childless nodes from here on, and the saved bytes under the node."""
        return self.leaves if self.children else 1, self.saved

    def hang(self, child: Node) -> None:
        """Put a complete node under this one, with the nodes of single turns between them."""
        leaves, saved_bytes = child.below()
        self.absorb(Node(0, 0, child.conv_id, child.members, 1, leaves, saved_bytes + (child.members - 1) * (child.bytes - self.bytes)))


def merge(nodes: list[Node], edges: Sequence[tuple[int, int]], before: tuple[int, int] | None = None,
          after: tuple[int, int] | None = None) -> tuple[list[tuple[Node, Node]], list[Node]]:
    """Merge sorted neighbours in descending order of the turns that they share.

    An edge holds the shared turns and the bytes of their texts; ``before`` and ``after`` are
    the edges to rows outside, if any. Returns the complete nodes with their parents, and the
    open ones in sorted order; without rows outside the only open node is the root.
    """
    up, top = list(range(len(nodes))), list(nodes)
    open_before, open_after = [False] * len(nodes), [False] * len(nodes)
    complete: list[tuple[Node, Node]] = []
    first: list[Node] = []
    last: list[Node] = []

    def find(k: int) -> int:
        while up[k] != k:
            up[k] = up[up[k]]
            k = up[k]
        return k

    def lifted(k: int, depth: int, size: int) -> Node:
        """The component's node at a depth that it reaches; what lies deeper is complete or stays open."""
        node = top[k]
        if node.depth == depth:
            return node
        parent = Node(depth, size)
        if open_before[k]:
            first.append(node)
        elif open_after[k]:
            last.append(node)
        else:
            parent.hang(node)
            complete.append((node, parent))
        return parent

    # Edge k lies between nodes k and k + 1; those outside lie before the first and after the last node.
    known = [(edge, k) for k, edge in enumerate([before, *edges, after], -1) if edge is not None]
    for (depth, size), at in sorted(known, key=lambda e: -e[0][0]):
        if at in (-1, len(nodes) - 1):
            k = find(max(at, 0))
            top[k] = lifted(k, depth, size)
            open_before[k] |= at == -1
            open_after[k] |= at != -1
            continue
        a, b = find(at), find(at + 1)
        left, right = lifted(a, depth, size), lifted(b, depth, size)
        left.absorb(right)
        up[b], top[a] = a, left
        open_before[a] |= open_before[b]
        open_after[a] |= open_after[b]
    k = find(0)
    if before is None and after is None:
        top[k] = lifted(k, 0, 0)
    return complete, [*first, top[k], *reversed(last)]


def _shared(a: list, b: list) -> int:
    """How many elements two lists begin with in common."""
    for k, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return k
    return min(len(a), len(b))


def _rows(complete: list[tuple[Node, Node]]) -> Iterator[dict]:
    for node, parent in complete:
        parent = parent.final()
        leaves, saved_bytes = node.below()
        row = {"kind": "node", "conv_id": node.conv_id, "above": parent.depth, "depth": node.depth, "members": node.members,
               "children": node.children, "leaves": leaves, "saved": saved_bytes, "ends": node.ends, "equal": node.equal}
        if parent.piece:
            row["part"], row["place"] = parent.piece
        else:
            row["parent"] = parent.conv_id
        yield row


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    some: list[dict] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    yield pa.RecordBatch.from_pylist(some, schema)


_ARROW = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}[kind])
                    for name, kind in (c.split() for c in _FOUND.split(", "))])


def _partition_nodes(outside: dict[int, tuple]):
    """Merge the sorted conversations of one partition; see ``_FOUND`` for the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[Node] = []
        edges: list[tuple[int, int]] = []
        runs: list[list[int]] = []
        keys, part = None, None
        for batch in batches:
            for conv_id, turns, sizes, part in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "sizes", "part")), strict=True):
                if turns == keys:
                    runs[-1].append(conv_id)
                    continue
                if keys is not None:
                    same = _shared(keys, turns)
                    edges.append((same, sum(sizes[:same])))
                nodes.append(Node(len(turns), sum(sizes), equal=blake2b(b"".join(turns), digest_size=16).hexdigest()))
                runs.append([conv_id])
                keys = turns
        if not nodes:
            return
        before, after = outside[part]
        rows = []
        for k, (node, ids) in enumerate(zip(nodes, runs, strict=True)):
            node.conv_id, node.members = ids[0], len(ids)
            # Equal conversations may go on outside only where the shared turns are all turns.
            if (k == 0 and before and before[0] == node.depth) or (k == len(nodes) - 1 and after and after[0] == node.depth):
                rows += [{"kind": "ends", "equal": node.equal, "part": part, "place": a, "ends": ",".join(map(str, ids[a:a + IDS_IN_PIECE]))}
                         for a in range(0, len(ids), IDS_IN_PIECE)]
            else:
                node.ends, node.equal = sha256(",".join(map(str, ids)).encode()).hexdigest(), None
        complete, open_ = merge(nodes, edges, before, after)
        for place, node in enumerate(open_):
            node.piece = part, place
            rows.append({"kind": "open", "conv_id": node.conv_id, "depth": node.depth, "members": node.members, "children": node.children,
                         "leaves": node.leaves, "saved": node.saved, "bytes": node.bytes, "ends": node.ends, "equal": node.equal,
                         "part": part, "place": place})
        yield from _batches(iter(rows), _ARROW)
        yield from _batches(_rows(complete), _ARROW)

    return run


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the open nodes of all partitions, in sorted order, up to the root."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    if not rows:
        return
    nodes = [Node(*(r[c] for c in ("depth", "bytes", "conv_id", "members", "children", "leaves", "saved", "ends", "equal"))) for r in rows]
    edges = [min((a.depth, a.bytes), (b.depth, b.bytes)) for a, b in zip(nodes, nodes[1:], strict=False)]
    complete, (root,) = merge(nodes, edges)
    yield from _batches(_rows([*complete, (root, Node(-1, 0))]), _ARROW)
    yield from _batches(({"kind": "piece", "part": r["part"], "place": r["place"], "parent": node.final().conv_id}
                         for r, node in zip(rows, nodes, strict=True)), _ARROW)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of ids that come in pieces, in order; one piece is held at a time."""
    name, digest, done = None, None, []
    for batch in batches:
        for equal, ids in zip(batch.column("equal").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if equal != name:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = equal, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if name is not None:
        done.append((name, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["equal", "digest"])


_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODES = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in _COLUMNS)


def _single_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn between a node and its parent; all but the last have one child."""
    nothing = sha256(b"").hexdigest()
    for batch in batches:
        column = {n: batch.column(n) for n in batch.schema.names}
        number = {n: column[n].to_numpy(zero_copy_only=False) for n in ("conv_id", "depth", "members", "children", "leaves", "saved")}
        steps, sizes = pc.list_value_length(column["sizes"]).to_numpy(zero_copy_only=False), column["sizes"].flatten().to_numpy(zero_copy_only=False)
        of, ends = np.repeat(np.arange(len(steps)), steps), np.cumsum(steps)
        left = ends[of] - 1 - np.arange(len(of))
        rest = np.cumsum(sizes)
        rest = rest[ends[of] - 1] - rest + sizes
        last, first = left == 0, left == steps[of] - 1
        at = pa.array(of)
        own = column["conv_id"].take(at)
        yield pa.RecordBatch.from_arrays([
            own, pa.array(number["depth"][of] - left, pa.int64()), pc.if_else(pa.array(first), column["parent"].take(at), own),
            pa.array(number["members"][of]), pa.array(np.where(last, number["children"][of], 1)), pa.array(number["leaves"][of]),
            pa.array(number["saved"][of] + (number["members"][of] - 1) * rest),
            pc.if_else(pa.array(last), pc.fill_null(column["ends"], nothing).take(at), nothing)], _COLUMNS)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation, numbered from 0: conv_id, turn, role, text.

    They are ordered by turn, null first, then by role and text. A null role or text becomes
    empty. Rows without conv_id belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("turn"), "role", "text")


def _sequences(turns: DataFrame) -> DataFrame:
    """Each conversation as the digests of its turns and the bytes of their texts, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    one = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    stretch = one.groupBy("conv_id", F.floor(F.col("turn") / STRETCH).alias("stretch")).agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "size"))).alias("some"))
    whole = stretch.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "some"))).alias("all"))
    turns = F.flatten("all.some")
    return whole.select("conv_id", turns["digest"].alias("turns"), turns["size"].alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of conversations given as turns (conv_id, turn, role, text).

    Turns are ordered by turn, null first; equal numbers by a digest of role and text, so give
    them distinct numbers (``numbered_turns``) if their order matters. ``conversations`` may
    hold further conv_ids, of conversations without turns.

    A node stands for the conversations that begin with the same turns, as many as its depth;
    equal means the same role and text, null being empty. Returns conv_id, the smallest of
    them; depth; parent_conv_id, that of the node above, null for the root; n_convs;
    n_children; n_leaves, childless nodes from here on; saved_tokens, bytes of text that would
    be stored once instead of in each conversation, from here on; and ends_sha256, the digest
    of the ascending, comma-joined ids of the conversations that end here.

    Rows without conv_id are left out; other columns are ignored; no conversations give no
    nodes. A task holds the digests of its partition's turns, never texts.
    """
    found = _sequences(turns)
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = found.join(ids, "conv_id", "full")
    found = found.select("conv_id", *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("turns", "sizes")])
    ranged = saved(found.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")).withColumn("part", F.spark_partition_id())

    # One row per partition: how much its first conversation shares with the last one before it.
    edge = F.struct("turns", "conv_id", "sizes")
    ends = ranged.groupBy("part").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    ends = ends.withColumn("previous", F.lag("last.turns").over(Window.orderBy("part")))
    parts = F.zip_with("first.turns", "previous", lambda a, b: a.eqNullSafe(b))
    other = F.array_position(parts, False)
    ends = ends.withColumn("same", F.when(other > 0, other - 1).otherwise(F.size("first.turns")).cast("int"))
    size = F.aggregate(F.slice("first.sizes", F.lit(1), F.col("same")), F.lit(0).cast("long"), lambda a, b: a + b)
    links = ends.select("part", F.when(F.col("previous").isNotNull(), F.struct("same", size)).alias("link")).orderBy("part").collect()
    edges = [tuple(r["link"]) if r["link"] else None for r in links] + [None]
    outside = {r["part"]: (edges[k], edges[k + 1]) for k, r in enumerate(links)}

    local = written(ranged.mapInArrow(_partition_nodes(outside), _FOUND), "trie-parts")
    pieces = local.where("kind = 'open'").repartition(1).sortWithinPartitions("part", "place")
    merged = written(pieces.mapInArrow(_merge_open, _FOUND), "trie-merged")
    digests = (local.where("kind = 'ends'").select("equal", "part", "place", "ends").repartition("equal")
               .sortWithinPartitions("equal", "part", "place").mapInArrow(_digests, "equal string, digest string"))

    # Open pieces and cut groups of equal conversations are a few per partition.
    above = F.broadcast(merged.where("kind = 'piece'").select("part", "place", F.col("parent").alias("above_id")))
    nodes = (local.where("kind = 'node'").join(above, ["part", "place"], "left").withColumn("parent", F.coalesce("parent", "above_id"))
             .drop("above_id").unionByName(merged.where("kind = 'node'").select(*local.columns)))
    nodes = nodes.join(F.broadcast(digests), "equal", "left").withColumn("ends", F.coalesce("ends", "digest"))
    start = F.greatest("above", F.lit(0))
    # The root has no turn; it counts as one without text.
    steps = F.when(F.col("depth") > 0, F.slice("sizes", start + 1, F.col("depth") - start)).otherwise(F.array(F.lit(0).cast("long")))
    return (nodes.join(ranged.select("conv_id", "sizes"), "conv_id")
            .select("conv_id", "depth", "members", "children", "leaves", "saved", "ends", "parent", steps.alias("sizes"))
            .mapInArrow(_single_nodes, _NODES))
