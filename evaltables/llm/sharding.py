"""Shards of equal size by k-d tree partitioning.

The corpus is split in two along its widest metadata dimension, at the weighted median of the
documents' bytes, and each half again until every leaf is one shard. Shards thus hold documents with
similar metadata. Equal texts move together. Medians are found by narrowing down ranges with one
distributed sum per step; the driver sees at most a few thousand sums at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import staged, text_of

COORDINATE_BITS, TIE_BITS, STEP_BITS = 20, 40, 12


def _coordinates(dimensions: tuple[str, ...]) -> list[Column]:
    """Each dimension as a whole number of ``COORDINATE_BITS`` bits: text size, then the others by hash."""
    top = 1 << COORDINATE_BITS
    size = F.least(F.log2(F.col("unit")) * (top / 40), F.lit(top - 1)).cast("bigint")
    return [size, *(F.pmod(F.xxhash64(F.col(d)), F.lit(top)) for d in dimensions)]


def _by_node(nodes: dict[int, object], values) -> Column:
    """A value that depends on the row's node."""
    out = None
    for node in nodes:
        test, value = F.col("node") == node, values(node)
        out = F.when(test, value) if out is None else out.when(test, value)
    return out


def _split_level(groups: DataFrame, nodes: dict[int, int], targets: list[float], tolerance: float) -> DataFrame:
    """Split every node (first shard and number of shards) into two at its weighted median.

    A node's left half gets as many bytes as its shards have room for.
    """
    dims = [c for c in groups.columns if c.startswith("dim")]
    extents = groups.groupBy("node").agg(*((F.max(d) - F.min(d)).alias(d) for d in dims)).collect()
    widest = {r["node"]: max(dims, key=lambda d: r[d]) for r in extents if r["node"] in nodes}
    nodes = {n: k for n, k in nodes.items() if n in widest}
    if not nodes:
        return groups
    key = _by_node(nodes, lambda n: F.shiftleft(F.col(widest[n]), TIE_BITS) + F.col("tie"))
    keyed = staged(groups.withColumn("place", key), "places")
    bits = COORDINATE_BITS + TIE_BITS
    # Per node: the range's prefix and the bytes still to go left from inside it.
    search = {n: (0, sum(targets[n : n + k // 2])) for n, k in nodes.items()}
    cuts: dict[int, int] = {}
    while search:
        bits -= STEP_BITS
        inside = _by_node(search, lambda n: F.shiftright("place", bits + STEP_BITS) == search[n][0])
        sums = (
            keyed.filter(F.col("node").isin(list(search)) & inside)
            .groupBy("node", F.shiftright("place", bits).alias("range")).agg(F.sum("weight").alias("weight"))
            .orderBy("node", "range").collect()
        )
        for n in list(search):
            left, cut = search[n][1], None
            ranges = [(r["range"], r["weight"]) for r in sums if r["node"] == n]
            for at, weight in ranges:
                if weight > left:
                    if bits > 0 and weight > tolerance:
                        search[n] = (at, left)
                    else:  # this range goes to the side that it unbalances less
                        cut = (at + (weight < 2 * left)) << bits
                    break
                left -= weight
            else:
                cut = (ranges[-1][0] + 1) << bits if ranges else 0
            if cut is not None:
                cuts[n] = cut
                del search[n]
    right = _by_node(nodes, lambda n: F.when(F.col("place") >= cuts[n], n + nodes[n] // 2).otherwise(n))
    return staged(keyed.withColumn("node", F.coalesce(right, F.col("node"))).drop("place"), "nodes")


def shard_documents(
    docs: DataFrame, shards: int = 16, dimensions: tuple[str, ...] = ("source", "lang"), heavy: float = 0.02
) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    A document's size is the UTF-8 bytes of its text (none for null) plus 1. Besides size, the
    metadata columns in ``dimensions`` are used; nulls in them are a value of their own. Equal texts
    share a shard. Texts that take more than ``heavy`` of a shard with all their copies are dealt
    first, the largest to the emptiest shard, and the tree fills the room that they leave; only a
    text whose copies outgrow a whole shard is spread over several.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the document's place
    in its shard without gaps from 0. Repeated rows each get a slot; no rows give no shards.
    """
    text = text_of()
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("equal"), *(F.col(d).cast("string").alias(f"meta{i}") for i, d in enumerate(dimensions)),
    ), "sizes")
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    room = total / shards
    giant = rows.groupBy("equal").agg(F.sum("size").alias("weight")).filter(F.col("weight") > max(room, 1)).collect()
    part = F.lit(0).cast("bigint")
    for r in giant:  # fewer than there are shards
        parts = int(8 * r["weight"] / room) + 1
        part = F.when(F.col("equal") == r["equal"], F.pmod(F.xxhash64("row_id"), F.lit(parts))).otherwise(part)
    rows = rows.withColumn("part", part)
    metas = [f"meta{i}" for i in range(len(dimensions))]
    weights = staged(
        rows.groupBy("equal", "part").agg(
            F.sum("size").alias("weight"), F.max("size").alias("unit"), *(F.min(m).alias(m) for m in metas)
        ), "weights",
    )

    is_heavy = F.col("weight") > max(heavy * room, 1)
    targets, dealt = [room] * shards, []
    for r in weights.filter(is_heavy).orderBy(F.desc("weight"), "equal", "part").collect():  # at most shards / heavy
        best = max(range(shards), key=targets.__getitem__)
        targets[best] -= r["weight"]
        dealt.append(f"({r['equal']}L, {r['part']}L, {best})")
    targets = [max(t, 0.0) for t in targets]

    groups = weights.filter(~is_heavy).select(
        "equal", "part", "weight", F.lit(0).alias("node"),
        F.pmod(F.xxhash64("equal", "part"), F.lit(1 << TIE_BITS)).alias("tie"),
        *(c.alias(f"dim{i}") for i, c in enumerate(_coordinates(tuple(metas)))),
    )
    nodes = {0: shards}
    while nodes := {n: k for n, k in nodes.items() if k > 1}:
        groups = _split_level(groups, nodes, targets, tolerance=room / 1000)
        nodes = {at: size for n, k in nodes.items() for at, size in ((n, k // 2), (n + k // 2, k - k // 2))}
    placed = groups.select("equal", "part", F.col("node").alias("shard"))
    if dealt:
        placed = placed.unionByName(
            docs.sparkSession.sql(f"SELECT * FROM VALUES {', '.join(dealt)} AS t(equal, part, shard)")
        )

    # Number the rows of many small parts of each shard side by side, then shift each part.
    parts = max(64, n_rows // (shards * 20_000))
    sharded = staged(
        rows.join(staged(placed, "placed"), ["equal", "part"])
        .select("doc_id", "size", "text_crc32", "shard", "row_id", F.pmod("row_id", F.lit(parts)).alias("chunk")),
        "sharded",
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sharded.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    )
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row_id")) - 1
    return (
        sharded.withColumn("place", place).join(shifts, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot"))
    )
