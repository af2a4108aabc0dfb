"""A Merkle manifest of a dataset, and audits of rows against it.

Every row has a digest, its leaf. Per source, the leaves in the order of doc_id
stand under a tree in which every 16 neighbours have one parent, up to one
subroot; the subroots, in the order of their sources, stand under a tree of the
same kind, up to the root. Whoever knows the root can check any single row with
its siblings alone.

A parent is the SHA-256 of its children's digests in order. While a parent is
hashed, a copy of the hash state is kept before each child. An audit of one row
takes up the state before the row's place, adds the row's present digest and
the siblings to the right of it, and goes on like that up to the root: siblings
to the left are never hashed again.

Neighbouring nodes are worked on in blocks of 4,096, three levels at once, so a
source of any size is spread over many tasks, and each further pass has a
4,096th of the rows.

Defined results for odd input: a NULL source is a source of its own and the
first; NULL doc_ids come first in their source; rows that repeat a doc_id are
ordered by their digests; an empty table has no root and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questlog.llm.storage import staged
from questlog.operators.positions import with_positions

#: Children of a parent, levels that are built at once, and nodes in a block.
RUN, LEVELS = 16, 3
BLOCK = RUN**LEVELS
_NODE = "tree string, position long, digest string"
_PATHS = "tree string, position long, path array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values in order: `-` for NULL, else the value's UTF-8 size, `:` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class Block:
    """Neighbouring nodes, the levels above them, and the hash state before each child."""

    def __init__(self, digests: list[bytes], begins_tree: bool):
        self.levels, self._states = [digests], []
        # Only a whole tree may need fewer levels than a block has.
        while len(self._states) < LEVELS and not (begins_tree and len(digests) < BLOCK and len(self.levels[-1]) == 1):
            parents, states = [], []
            for at in range(0, len(self.levels[-1]), RUN):
                state = sha256()
                for child in self.levels[-1][at : at + RUN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self._states.append(states)
            self.levels.append(parents)

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """The digests before and after a node in its run, level by level."""
        for nodes in self.levels[:-1]:
            run = at - at % RUN
            yield b"".join(nodes[run:at]), b"".join(nodes[at + 1 : run + RUN])
            at //= RUN

    def fold(self, at: int, digest: bytes) -> bytes:
        """The block's top if the node at `at` had this digest."""
        for nodes, states in zip(self.levels, self._states):
            state = states[at].copy()
            state.update(digest)
            state.update(b"".join(nodes[at + 1 : at - at % RUN + RUN]))
            digest, at = state.hexdigest().encode(), at // RUN
        return digest


def _block(nodes: pa.Table, digests: str) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("position")
    begins_tree = nodes["position"][0].as_py() == 0
    return nodes, Block([d.encode() for d in nodes[digests].to_pylist()], begins_tree)


def _top(nodes: pa.Table) -> pa.Table:
    nodes, block = _block(nodes, "digest")
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // BLOCK],
                     "digest": [block.levels[-1][0].decode()]})


def _extend_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, block = _block(nodes, "digest")
    rest = above["path"][0].as_py()
    paths = [[{"before": a.decode(), "after": b.decode()} for a, b in block.siblings(i)] + rest for i in range(len(nodes))]
    return pa.table({"tree": nodes["tree"], "position": nodes["position"],
                     "path": pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def _audit_block(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, block = _block(rows, "leaf")
    path = [(p["before"].encode(), p["after"].encode()) for p in above["path"][0].as_py()]
    states = [(sha256(before), after) for before, after in path]
    beyond = b"".join(before + after for before, after in path)
    proofs, roots = [], []
    for i, current in enumerate(rows["current"].to_pylist()):
        proof = sha256(b"".join(before + after for before, after in block.siblings(i)))
        proof.update(beyond)
        proofs.append(proof.hexdigest())
        digest = block.fold(i, current.encode())
        for before, after in states:
            state = before.copy()
            state.update(digest)
            state.update(after)
            digest = state.hexdigest().encode()
        roots.append(digest.decode())
    return rows.select(["doc_id", "tree", "leaf"]).append_column("proof_sha256", pa.array(proofs, pa.string())).append_column(
        "folded_root", pa.array(roots, pa.string()))


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK))


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the tops of their blocks, and so on until each tree has one node."""
    passes = [nodes]
    while (passes[-1].agg(F.max("position")).first()[0] or 0) > 0:
        passes.append(staged(_by_block(passes[-1]).applyInArrow(_top, _NODE)))
    return passes


def _paths_down(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path from each node of the first of `passes` up, where `above` has those of the last one's."""
    for nodes in reversed(passes[:-1]):
        above = staged(_by_block(nodes).cogroup(above.groupBy("tree", "position")).applyInArrow(_extend_paths, _PATHS))
    return above


def audit(leaves: DataFrame) -> DataFrame:
    """Check the rows of a dataset against its manifest.

    `leaves` has doc_id, source, leaf (the row's digest in the manifest) and
    current (its digest now). Returns, for each row, doc_id, leaf, subroot and
    root of the manifest, proof_sha256 (the digest of all siblings on the way
    to the root), folded_root (the root that follows from the present digest)
    and verified (whether that is the manifest's).
    """
    known = staged(leaves.select("doc_id", F.col("source").alias("tree"), "leaf", "current"))
    placed = staged(with_positions(known, ["tree"], ["doc_id", "leaf"]))
    passes = _passes(placed.select("tree", "position", F.col("leaf").alias("digest")))
    subroots = staged(with_positions(passes[-1].select(F.col("tree").alias("source"), "digest"), [], ["source"]))
    trunk = _passes(subroots.select(F.lit(None).cast("string").alias("tree"), "position", "digest"))
    root = trunk[-1].first()
    no_path = F.array().cast("array<struct<before: string, after: string>>")
    of_source = _paths_down(trunk, trunk[-1].select("tree", "position", no_path.alias("path")))
    above = (subroots.join(of_source.select("position", "path"), "position")
             .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path"))
    # The leaves' own blocks are left to the audit, which needs no stored path for each row.
    above = _paths_down(passes[1:], above) if len(passes) > 1 else above
    schema = StructType([known.schema[c] for c in ("doc_id", "tree", "leaf")]).add("proof_sha256", "string").add("folded_root", "string")
    audited = _by_block(placed).cogroup(above.groupBy("tree", "position")).applyInArrow(_audit_block, schema)
    named = subroots.select("source", F.col("digest").alias("subroot"))
    return (audited.join(named, F.col("tree").eqNullSafe(F.col("source")))
            .select("doc_id", "leaf", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
                    "proof_sha256", "folded_root")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
