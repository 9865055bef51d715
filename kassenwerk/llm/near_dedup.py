"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. In a tree, the smallest hash under one random
order is the token that a document chooses, and documents with the same token meet
in a node. Similar documents choose the same token with a probability equal to
their similarity. A large node branches again by further tokens; in a small one all
documents are compared, by their whole sets. Independent trees are repeated until
hardly any similar pair can have missed each other in all of them.

Equal sets count as one from the start. A node whose documents are already known to
be connected has nothing left to find and is dropped, so large groups of near copies
are joined through a few comparisons each instead of all pairs. What still stands
apart from the bulk of a large node is compared with every document in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.llm.bpe import chunks
from kassenwerk.llm.components import connected_components
from kassenwerk.llm.shingles import shingle_sets
from kassenwerk.llm.storage import stored

WIDTH = 5
# Two documents are similar if their sets share at least this percentage of their union.
PERCENT = 75

# A pair at 75 % misses each of the 12 trees with a probability of about 1/4.
TREES = 12
# The first trees join most groups, which the others then need not compare again.
FIRST_TREES = 2
TOKENS = 24
NODE_DOCUMENTS = 128
NODE_SHINGLES = 16 << 20
# A node above these sizes branches by so many tokens, at most so many times.
BRANCHES, DEPTH = 3, 2

# Smallest hashes of which a document's sketch keeps one byte each, and how many of
# them must be equal for a pair to be worth comparing by whole sets. A pair at 75 %
# has fewer in about one of 30,000 cases, one at 50 % has as many in one of 50.
SKETCH = 128
LEAST_EQUAL = 76

NODE_SCHEMA = "node long, id long, component long, tree int"

_ORDERS = np.random.default_rng(11).integers(0, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``key``, ``shingles`` (how many), ``digest`` of the set, ``tokens``, its smallest hashes, and ``sketch``."""

    def run(batches):
        for batch in chunks(batches, "text"):
            counts, digests, tokens, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = [(shingles * m).min() >> np.uint64(32) for m in _ORDERS] if len(shingles) else []
                tokens.append(np.array(least[:TOKENS], "<u4").tobytes())
                sketches.append(np.array(least, np.uint64).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, tokens, sketches))],
                ["key", "shingles", "digest", "tokens", "sketch"],
            )

    return docs.mapInArrow(run, "key long, shingles long, digest binary, tokens binary, sketch binary")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``digest`` and the sorted shingle hashes of every text."""

    def run(batches):
        for batch in chunks(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_pydict({"digest": list(map(xxhash.xxh3_128_digest, sets)), "hashes": sets})

    return docs.mapInArrow(run, "digest binary, hashes binary")


def _token(number: Column) -> Column:
    """The token with this number, out of the packed ``tokens``."""
    return F.substring("tokens", number * 4 + 1, F.lit(4))


def _by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each node, from batches sorted by ``node``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        ends = np.flatnonzero(np.diff(nodes)) + 1
        if held and len(nodes) and held[-1].column("node")[-1].as_py() != nodes[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *ends], [*ends, len(nodes)]):
            if end > start:
                held.append(batch.slice(start, end - start))
            if end < len(nodes):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _equal(sketches: np.ndarray) -> np.ndarray:
    """How many bytes each two of ``sketches`` have in common."""
    if len(sketches) <= 32:
        return np.count_nonzero(sketches[:, None] == sketches[None, :], axis=2)
    equal = np.zeros((len(sketches), len(sketches)), np.uint8)
    for column in np.ascontiguousarray(sketches.T):
        equal += column[:, None] == column[None, :]
    return equal


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each node whose sketches promise a link with another group there."""
    for table in _by_node(batches):
        component = table["component"].to_numpy()
        if (component == component[0]).all():
            continue
        equal = _equal(np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH))
        equal[component[:, None] == component[None, :]] = 0
        chosen = np.flatnonzero(equal.max(axis=1) >= LEAST_EQUAL)
        if len(chosen):
            yield from table.select(["node", "id", "component", "tree"]).take(chosen).combine_chunks().to_batches()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of ``sets`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    common = ~new | np.append(~new[1:], False)  # hashes of one set alone are shared by none
    column, owner = np.cumsum(new & common)[common] - 1, owner[common]
    shared = np.zeros((len(sets), len(sets)))
    columns = int(column[-1]) + 1 if len(column) else 0
    step = min(max(1, columns), max(1, (8 << 20) // len(sets)))
    for start in range(0, columns, step):
        a, b = np.searchsorted(column, (start, start + step))
        held = np.zeros((len(sets), step), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _linked(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for table in _by_node(batches):
            ids, component = table["id"].to_numpy(), table["component"].to_numpy().copy()
            if len(ids) < 2 or (component == component[0]).all():
                continue
            sets = [np.frombuffer(s, np.uint64) for s in table["hashes"].to_pylist()]
            sizes, shared = np.array([len(s) for s in sets]), _shared(sets)
            similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
            links = []
            for a in range(len(ids)):
                for b in np.flatnonzero(similar[a] & (component != component[a])):
                    if component[b] != component[a]:
                        links.append((ids[a], ids[b]))
                        component[component == component[b]] = component[a]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node")


def _likely(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of ``nodes`` whose sketches promise a link with another group of the node."""
    return _together(nodes.join(documents.select("id", "sketch"), "id")).mapInArrow(_promising, NODE_SCHEMA)


def _grouped(nodes: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``nodes`` with the group that each document is known to belong to by now."""
    if groups is None:
        return nodes
    return nodes.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _join_groups(
    nodes: DataFrame, documents: DataFrame, hashes: DataFrame, groups: DataFrame | None, percent: int
) -> DataFrame:
    """The groups (``id``, ``component``) after comparing the documents that meet in ``nodes``."""
    several = nodes.groupBy("node").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    likely = _likely(nodes.join(several.select("node"), "node"), documents)
    found = _together(likely.join(hashes, "id")).mapInArrow(_linked(percent), "a long, b long")
    if groups is not None:
        found = found.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
    return connected_components(found)


def _branched(large: DataFrame, documents: DataFrame) -> DataFrame:
    """The nodes below large ones: their documents meet again by further tokens of each path."""
    branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
    number = TREES + F.pmod(F.xxhash64("node", "branch"), F.lit(TOKENS - TREES)).cast("int")
    return (
        large.select("id", "shingles", "component", "tree", "node", branch)
        .join(documents.select("id", "tokens"), "id")
        .select("id", "shingles", "component", "tree", F.xxhash64("node", "branch", _token(number)).alias("node"))
    )


def _pieces(documents: Column, shingles: Column) -> Column:
    """Into how many pieces of the size of a small node so many documents can be dealt."""
    return F.ceil(F.greatest(documents / NODE_DOCUMENTS, shingles / NODE_SHINGLES))


def _open_nodes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (``node``, ``id``, ``component``, ...) of nodes that hold several groups: small nodes, and large ones.

    Large nodes come with ``parts``, into how many pieces of the size of a small
    node they could be dealt, and ``bulk``, their largest group, if it holds at
    least half of the documents.
    """
    groups = rows.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("shingles").alias("weight"))
    sizes = groups.groupBy("node").agg(
        F.count(F.lit(1)).alias("groups"),
        _pieces(F.sum("n"), F.sum("weight")).alias("parts"),
        F.when(2 * F.max("n") >= F.sum("n"), F.max_by("component", "n")).alias("bulk"),
    )
    held = stored(rows.join(sizes.where("groups > 1").drop("groups"), "node"), "near-dedup-nodes")
    return held.where("parts = 1").select("node", "id", "component", "tree"), held.where("parts > 1")


def _dealt(large: DataFrame) -> DataFrame:
    """Large nodes in random pieces of the size of a small node."""
    part = F.pmod(F.xxhash64("id", "node"), F.col("parts"))
    return large.select(F.xxhash64("node", part).alias("node"), "id", "component", "tree")


def _outsiders_and_all(large: DataFrame) -> DataFrame:
    """Nodes in which every document outside the bulk of a large node meets every document of it.

    Nodes with the same bulk become one, so that documents which met in several trees
    are compared once. Then each piece of a node is put together with each piece of
    its outsiders.
    """
    node = F.when(F.col("bulk").isNotNull(), F.xxhash64(F.lit("bulk"), "bulk")).otherwise(F.col("node"))
    rows = (
        large.withColumn("node", node)
        .groupBy("node", "id")
        .agg(F.min("tree").alias("tree"), *(F.first(c).alias(c) for c in ("component", "bulk", "shingles")))
        .withColumn("outside", ~F.col("component").eqNullSafe(F.col("bulk")))
    )
    outside = F.when(F.col("outside"), F.col("shingles"))
    sizes = rows.groupBy("node").agg(
        _pieces(F.count(F.lit(1)), F.sum("shingles")).alias("parts"),
        _pieces(F.count(outside), F.sum(outside)).alias("pieces"),
    )
    rows = rows.join(sizes, "node")
    draw = F.xxhash64("id", "node")
    everyone = rows.select(
        "node", "id", "component", "tree", F.pmod(draw, F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
    )
    outsiders = rows.where("outside").select(
        "node", "id", "component", "tree", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.shiftright(draw, 20), F.col("pieces")).alias("piece"),
    )
    return everyone.unionByName(outsiders).select(F.xxhash64("node", "part", "piece").alias("node"), "id", "component", "tree")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """The group of similar documents that every document belongs to.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union; a group is what links connect. Every link is
    confirmed on whole sets. Returns one row for each row of ``docs``: ``key``,
    ``n_shingles``, ``component_id`` (smallest key of the group) and ``kept`` (is it
    the document with that key?).

    A document of fewer than ``width`` words is one shingle. One without words, or
    null, has none and is linked with nothing. ``key`` must be a whole number; a row
    without one is kept, with a null group. Rows that repeat a key with an equal text
    share a group. Other columns are neither read nor returned.
    """
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    signed = stored(_signatures(rows, width), "near-dedup-signatures")
    documents = (
        signed.where("shingles > 0 AND key IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("key").alias("first"), *(F.first(c).alias(c) for c in ("shingles", "tokens", "sketch")))
        .withColumn("id", F.monotonically_increasing_id())
    )
    documents = stored(documents, "near-dedup-documents")

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    small, large = _open_nodes(
        documents.select("id", "shingles", "tokens", tree).select(
            "id", "shingles", "tree", F.xxhash64("tree", _token(F.col("tree"))).alias("node"), F.col("id").alias("component")
        )
    )
    small = stored(_likely(small, documents), "near-dedup-nodes")

    # Whole sets are made once, for the documents that may need them.
    wanted = small.select("id").unionByName(large.select("id")).distinct().join(documents, "id")
    texts = rows.join(wanted.select(F.col("first").alias("key")).distinct(), "key", "left_semi")
    hashes = _sets(texts, width).join(wanted.select("digest", "id"), "digest").select("id", "hashes")
    hashes = stored(hashes, "near-dedup-sets")

    groups = None
    for trees in (F.col("tree") < FIRST_TREES, F.col("tree") >= FIRST_TREES):
        nodes = small.where(trees).unionByName(_dealt(large.where(trees)))
        groups = _join_groups(_grouped(nodes, groups), documents, hashes, groups, percent)

    for depth in range(DEPTH + 1):
        if large.isEmpty():
            break
        small, large = _open_nodes(_grouped(large.drop("parts", "bulk"), groups))
        ready = F.lit(True) if depth == DEPTH else F.col("bulk").isNotNull()
        nodes = small.unionByName(_outsiders_and_all(large.where(ready)))
        groups = _join_groups(nodes, documents, hashes, groups, percent)
        if depth < DEPTH:
            large = _branched(large.where(~ready), documents)

    members = documents.join(groups, "id", "left").select(
        "digest", "first", F.coalesce("component", "id").alias("component")
    )
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = members.join(least, "component").select("digest", "component_id")
    linked = signed.where("shingles > 0 AND key IS NOT NULL").join(members, "digest")
    alone = signed.where("shingles = 0 OR key IS NULL").withColumn("component_id", F.col("key"))
    return (
        linked.select("key", "shingles", "component_id")
        .unionByName(alone.select("key", "shingles", "component_id"))
        .select(
            F.col("key").alias(key),
            F.col("shingles").alias("n_shingles"),
            "component_id",
            F.col("key").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
