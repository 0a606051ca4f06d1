"""Near-duplicate groups by a chosen-path set similarity join.

A document is the set of its five-word shingles; two documents are linked when the Jaccard similarity
of their sets reaches the threshold. Every set gets a MinHash signature. A tree then branches the
documents: each node picks one or two signature positions at random, and documents with the same
token there go on together. Similar sets agree often and keep meeting; others part within a step or
two. Nodes that have become small are compared exhaustively. Independent trees repeat this until a
pair at the threshold is missed about once in ten thousand. Sets that stay in large nodes for longer
may part at more steps, so they get more trees.

Near copies of one text part hardly ever. Where nodes stay large, their members are first compared with
a few of them. What that links is one group already, whose members are compared only with the rest of a node.

Signatures only suggest links. Each link is confirmed on the full shingle sets, and only links that
connect a group are kept, so a group of many near copies costs rows in proportion to its size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import staged, text_key, text_of

POSITIONS = 128  # tokens in a signature
LIKELY = 0.15  # four standard errors of a similarity estimated from a signature
SHALLOW = 3  # steps within which most sets reach a small node
PIVOTS = 8  # members of a large node that all others are compared with
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, POSITIONS, 1), dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Hashes of the distinct shingles of a text; a shorter text is one shingle of all its words."""

    def __init__(self, size: int):
        self.size = size
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(int(BASE), n), _powers(pow(int(BASE), -1, 2**64), n)

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text.lower(), np.uint8)
        edge = np.diff(np.concatenate([[True], SPACES[data], [True]]).astype(np.int8))
        starts, ends = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(data) >= len(self.up):
            self._grow(2 * len(data))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * self.up[: len(data)], dtype=np.uint64)])
        words = mix((sums[ends] - sums[starts]) * self.down[starts])
        size = min(self.size, len(words))
        out = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            out = mix(out * BASE + words[k : k + len(out)])
        return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of ``POSITIONS`` random orders, as 32-bit tokens."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 4096):
        ranked = shingles[a : a + 4096] * _SEEDS[0] + _SEEDS[1]
        np.minimum(least, ranked.min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def shingle_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` (equal sets share it), ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(size)
        for batch in batches:
            sets = [shingle(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_key", "signature"],
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), text_key(text_of()).alias("text_key"), text_of().cast("binary").alias("text")
    ).mapInArrow(
        run, "doc_id bigint, text_key struct<a:bigint,b:bigint>, n_shingles bigint, set_key binary, signature binary"
    )


def branch(frontier: DataFrame, threshold: float) -> DataFrame:
    """One step down the trees: ``node``, ``id`` and ``known`` of every child that a set goes to.

    A node picks one position, or two, so that ``1 / threshold`` are picked on average: pairs at the
    threshold then keep meeting in about one child.
    """
    second = np.uint64((1 / threshold - 1) * 2**32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("id").to_numpy()
            node = batch.column("node").to_numpy().view(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, POSITIONS)
            draw = mix(node ^ BASE)
            first = (draw % np.uint64(POSITIONS)).astype(np.int64)
            other = (first + 1 + (mix(draw) % np.uint64(POSITIONS - 1)).astype(np.int64)) % POSITIONS
            both = np.flatnonzero(mix(draw + np.uint64(1)) >> np.uint64(32) < second)
            rows, at = np.concatenate([np.arange(len(ids)), both]), np.concatenate([first, other[both]])
            child = mix(mix(node[rows] + at.astype(np.uint64)) ^ tokens[rows, at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(child.view(np.int64)), pa.array(ids[rows]), batch.column("known").take(pa.array(rows))],
                names=["node", "id", "known"],
            )

    return frontier.select("node", "id", "known", "signature").mapInArrow(run, "node bigint, id bigint, known bigint")


def trees_needed(threshold: float, depth: int, missed: float) -> int:
    """Trees after which a pair at the threshold has parted within ``depth`` steps of each with chance ``missed``.

    The share of positions where the two signatures agree scatters around the similarity, and every
    tree works on the same signatures, so the chance is averaged over that share.
    """
    agreeing = np.arange(1, POSITIONS + 1)
    chance = np.array([math.comb(POSITIONS, k) * threshold**k * (1 - threshold) ** (POSITIONS - k) for k in agreeing.tolist()])
    second, meet = min(1.0, 1 / threshold - 1), np.ones(POSITIONS)
    for _ in range(depth):
        part = 1 - agreeing / POSITIONS * meet
        meet = 1 - part * (1 - second + second * part)
    trees = 1
    while chance @ (1 - meet) ** trees > missed:
        trees += 1
    return trees


def beside_pivots(nodes: DataFrame, limit: int, broadcast_rows: int, turn: int = 0) -> DataFrame:
    """Lists ``ids`` of about half of ``limit`` members of a node, each with the same few others of the node.

    The few are the smallest ids of ``PIVOTS`` parts. Near copies that fill a node are among them, and so
    connect the lists. A set that is in several nodes is listed in one of them, another one at each ``turn``.
    """
    nodes = staged(nodes.groupBy("id").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("node")), "nodes")
    parts = nodes.groupBy("node", F.pmod(F.xxhash64("id"), F.lit(PIVOTS))).agg(F.min("id").alias("id"), F.count("*").alias("n"))
    pivots = _small(parts.groupBy("node").agg(F.collect_list("id").alias("pivots"), F.sum("n").alias("n")), broadcast_rows)
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.ceil(F.col("n") * 2 / limit))
    return (
        nodes.join(pivots, "node").groupBy("node", block.alias("block"))
        .agg(F.collect_set("id").alias("ids"), F.first("pivots").alias("pivots"))
        .select(F.array_sort(F.array_union("ids", "pivots")).alias("ids")).filter("size(ids) > 1")
    )


def around_groups(nodes: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Divide nodes of which at most half of ``limit`` sets lie outside the largest group in ``known``.

    Returns their parts and the rows of all other nodes. Each part has a share of the group and all the
    other sets, so only members of the group may never meet. A node that is a single group has no parts.
    """
    groups = nodes.groupBy("node", "known").count().groupBy("node").agg(
        F.max_by("known", "count").alias("largest"), F.max("count").alias("n"), F.sum("count").alias("count")
    )
    groups = staged(groups.filter(F.col("count") - F.col("n") <= limit // 2), "groups")
    shares = F.ceil(F.col("n") * 2 / limit).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), shares).cast("int"))
    share = F.explode(F.when(F.col("known") == F.col("largest"), own).otherwise(F.sequence(F.lit(0), shares - 1)))
    parts = nodes.join(groups.filter("count > n"), "node").select("node", "id", share.alias("share"))
    return parts.select(F.xxhash64("node", "share").alias("node"), "id"), nodes.join(groups.select("node"), "node", "left_anti")


def small_nodes(
    sets: DataFrame, threshold: float, missed: float, limit: int, depth: int, broadcast_rows: int,
    connect: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Branch trees until nodes have at most ``limit`` sets; returns each distinct list ``ids``.

    The first trees hold all sets, and are enough for sets that reach small nodes in ``SHALLOW`` steps.
    The others go through further trees, as many as the longest way to a small node calls for. Nodes
    that are still larger after ``depth`` steps are cut into blocks, and every two blocks are compared,
    so that no pair is left out.

    ``connect`` gets lists of sets from nodes that stay large, and returns ``id`` and ``root`` of those it
    finds connected. Sets with one root need not meet again, which ends most nodes of near copies.
    """
    sets = sets.withColumn("known", F.col("id"))
    small, roots, planted, reached = [], sets, 0, min(SHALLOW, depth)
    while planted < (trees := trees_needed(threshold, reached, missed)):
        frontier = roots.withColumn("node", F.explode(F.sequence(F.lit(planted + 1), F.lit(trees)).cast("array<bigint>")))
        for step in range(1, depth + 1):
            rows = staged(branch(frontier, threshold), "branches")
            several = F.min("known") < F.max("known")
            sizes = rows.groupBy("node").agg(F.count("*").alias("count"), several.alias("several"))
            sizes = staged(sizes.filter("several").drop("several"), "sizes")
            small.append(rows.join(sizes.filter(F.col("count") <= limit), "node").select("node", "id"))
            large = sizes.filter(F.col("count") > limit)
            if large.isEmpty():
                break
            left = rows.join(large, "node")
            if step == depth:
                blocks = F.ceil(F.col("count") * 2 / limit).cast("int")
                own, k = F.pmod(F.xxhash64("id"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
                pairs = left.withColumn("own", own).withColumn("k", k)
                small.append(pairs.select(F.xxhash64("node", F.least("own", "k"), F.greatest("own", "k")).alias("node"), "id"))
            else:
                left = _small(left.select("node", "id"), broadcast_rows)
                if step == SHALLOW and not planted:
                    roots = sets.join(_small(left.select("id").distinct(), broadcast_rows), "id")
                    for turn in range(2 if connect else 0):  # the second turn connects groups of different nodes
                        members = left.join(roots.select("id", "known"), "id").select("node", F.col("known").alias("id"))
                        found = connect(beside_pivots(members.distinct(), limit, broadcast_rows, turn))
                        roots = roots.join(found.withColumnRenamed("id", "known"), "known", "left")
                        roots = staged(roots.select("id", "signature", F.coalesce("root", "known").alias("known")), "roots")
                    sets = roots
                if connect and step >= SHALLOW:
                    parts, left = around_groups(left.join(sets.select("id", "known"), "id"), limit)
                    small.append(parts)
                    left = _small(left.select("node", "id"), broadcast_rows)
                    if left.isEmpty():
                        break
                frontier = sets.join(left, "id")
        planted, reached = trees, max(reached, step)
    lists = small[0]
    for more in small[1:]:
        lists = lists.unionByName(more)
    return lists.groupBy("node").agg(F.array_sort(F.collect_set("id")).alias("ids")).select("ids").distinct()


def groups_within(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[list[int]]:
    """Connected groups of two or more among ``n`` items.

    ``linked(i, others)`` tells which others item ``i`` is linked to. Items already reached are never
    compared again, so a group of near copies takes few comparisons.
    """
    left, found = np.arange(n), []
    while len(left):
        group, left, at = [int(left[0])], left[1:], 0
        while at < len(group) and len(left):
            hit = linked(group[at], left)
            group.extend(left[hit].tolist())
            left, at = left[~hit], at + 1
        if len(group) > 1:
            found.append(group)
    return found


def _small(rows: DataFrame, most: int) -> DataFrame:
    """Written rows, to be broadcast if there are at most ``most`` and joined by shuffling if not."""
    rows = staged(rows, "members")
    return F.broadcast(rows) if rows.count() <= most else rows


def within_lists(
    lists: DataFrame, data: DataFrame, compare: Callable[[list[bytes]], list[list[int]]], broadcast_rows: int
) -> DataFrame:
    """Apply ``compare`` to the data of each list's members; returns the groups found as ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, members, found = None, [], [], []
        for batch in batches:
            for key, i, value in zip(*(batch.column(c).to_pylist() for c in ("list", "id", "data"))):
                if key != current:
                    found += [[ids[k] for k in g] for g in compare(members)]
                    current, ids, members = key, [], []
                ids.append(i)
                members.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], names=["ids"])
            found = []
        found = [[ids[k] for k in g] for g in compare(members)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], names=["ids"])

    members = _small(lists.select(F.xxhash64("ids").alias("list"), F.explode("ids").alias("id")), broadcast_rows)
    return (
        members.join(data, "id").select("list", "id", "data").repartition("list")
        .sortWithinPartitions("list", "id").mapInArrow(run, "ids array<bigint>")
    )


def likely_groups(threshold: float) -> Callable[[list[bytes]], list[list[int]]]:
    """Groups whose signatures agree often enough that a link is possible."""

    def compare(members: list[bytes]) -> list[list[int]]:
        tokens = np.frombuffer(b"".join(members), np.uint32).reshape(-1, POSITIONS)
        return groups_within(len(members), lambda i, others: (tokens[others] == tokens[i]).mean(1) >= threshold - LIKELY)

    return compare


def linked_groups(threshold: float) -> Callable[[list[bytes]], list[list[int]]]:
    """Groups linked by the similarity of their full shingle sets."""
    percent = round(100 * threshold)

    def compare(members: list[bytes]) -> list[list[int]]:
        sets = [np.frombuffer(m, np.uint64) for m in members]
        sizes = np.array([len(s) for s in sets], np.int64)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            hit = np.zeros(len(others), bool)
            near = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
            for part in np.array_split(near, 1 + int(sizes[others[near]].sum()) // 1_000_000):
                if len(part):
                    flat = np.concatenate([sets[k] for k in others[part]])
                    at = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
                    starts = np.concatenate([[0], np.cumsum(sizes[others[part]])[:-1]])
                    common = np.add.reduceat((sets[i][at] == flat).astype(np.int64), starts)
                    hit[part] = 100 * common >= percent * (sizes[i] + sizes[others[part]] - common)
            return hit

        return groups_within(len(members), linked)

    return compare


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id of its component) for every end of a link except the roots.

    ``links`` has ``a`` > ``b``. Each round points every id's neighbours at the smallest id it knows,
    first the larger neighbours, then the smaller ones, until all components are stars.
    """
    links, before = staged(links.distinct(), "links"), None
    while before != (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        links = (
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        links = staged(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        lower = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5, missed: float = 1e-4,
    node_limit: int = 2000, max_depth: int = 12, broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Per row of ``docs``, the group of near duplicates it belongs to.

    Words lie between ASCII white space, lower-cased in A-Z. ``threshold`` has two decimals;
    ``missed`` is the accepted chance that a link at the threshold is not found. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included), ``kept`` (whether the row is that document) and ``text_key`` (for joining back to texts). A text without words has an empty set
    and no links. Rows with a null id take part in links but never name a group that has an id;
    rows repeated in full get equal results. ``broadcast_rows`` bounds the rows of ids (16 to 24 bytes
    each) broadcast to fetch signatures and texts of likely pairs; more are joined by shuffling.
    """
    rows = staged(shingle_documents(docs, shingle_words), "shingles")
    sets = staged(
        rows.filter("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.min("signature").alias("signature")
        ).select(F.monotonically_increasing_id().alias("id"), "*"), "sets",
    )
    signatures = sets.select("id", "signature")
    texts = docs.select(text_key(text_of()).alias("text_key"), text_of().cast("binary").alias("text"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(shingle_words)
        for batch in batches:
            data = [shingle(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(data, pa.binary())], names=["id", "data"])

    def links_within(lists: DataFrame) -> DataFrame:
        """Links ``a`` > ``b`` that connect the members of each list as far as their full sets do."""
        data = signatures.withColumnRenamed("signature", "data")
        likely = staged(within_lists(lists, data, likely_groups(threshold), broadcast_rows).distinct(), "likely")
        ids = _small(likely.select(F.explode("ids").alias("id")).distinct(), broadcast_rows)
        wanted = _small(sets.join(ids, "id").select("id", "text_key"), broadcast_rows)
        full = staged(
            texts.join(wanted, "text_key").select("id", "text")
            .dropDuplicates(["id"]).mapInArrow(shingles, "id bigint, data binary"), "full-sets",
        )
        groups = within_lists(likely, full, linked_groups(threshold), broadcast_rows)
        return groups.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).filter("a > b")

    early = []  # links between near copies that the trees could not part

    def connect(lists: DataFrame) -> DataFrame:
        early.append(staged(connected_components(links_within(staged(lists, "pivots"))), "early"))
        return early[-1]

    lists = staged(small_nodes(signatures, threshold, missed, node_limit, max_depth, broadcast_rows, connect), "nodes")
    links = links_within(lists)
    for found in early:
        links = links.unionByName(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    roots = connected_components(links)
    members = sets.join(roots, "id", "left").select("set_key", "first_id", F.coalesce("root", "id").alias("root"))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(members.join(names, "root").select("set_key", "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "set_key", "text_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5) -> DataFrame:
    """One document of each group of near duplicates, with all columns: the one with the smallest id.

    Rows that share their ``doc_id`` and text are one document. Without any id in a group, all of its
    rows stay.
    """
    gone = near_duplicates(docs, threshold, shingle_words).filter(~F.col("kept"))
    gone = staged(gone.select(F.col("doc_id").alias("gone_id"), "text_key").distinct(), "near-copies")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_key(text_of()).alias("key"))
    same = (F.col("key") == F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("gone_id"))
    return rows.join(gone, same, "left_anti").select("row.*")
