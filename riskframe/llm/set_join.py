"""Exact joins of word-shingle sets by Jaccard similarity.

1. Sets that may be alike are brought together: a set is cut into more parts, by
   hash, than two similar enough sets have differences. So such sets share a whole part.
2. In a group, each shingle has a list of the sets that hold it, by position; a set's
   shingles are ordered with rare ones first. The search for a set's answers reads the
   lists of its first shingles, and of each only the block with low positions.
3. The answers of a set that is alike to one already searched are derived from that
   one's: its common shingles with each candidate change only by the few shingles in
   which the two sets differ. Candidates that these cannot lift are skipped.

Groups that exceed a block are searched block by block. Then one set per block stands
for it, and only sets that are still apart from the largest class meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import components
from riskframe.llm.near_dups import node_of, shingle_sets
from riskframe.llm.storage import likely_rows, prepare, stored, stored_alone
from riskframe.llm.text_hash import mix

#: Shingles of a group that one task compares at once.
SHINGLES_PER_BLOCK = 500_000
#: Sets of each block that are compared with those of the other blocks first.
SPOKESMEN = 8


@cache
def _size_classes(percent: int) -> np.ndarray:
    """The smallest size of each class; sets in classes further apart than one are never linked."""
    lowest = [1]
    while lowest[-1] < 1 << 40:
        lowest.append(max(lowest[-1] * 3 // 2, lowest[-1] * 100 // percent) + 1)
    return np.array(lowest)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if they are linked but not equal. ``shingles`` is sorted."""
    classes, size = _size_classes(percent), len(shingles)
    keys = [np.zeros(0, np.uint64)]
    for c in range(*(np.searchsorted(classes, [size, size * 100 // percent], "right") + [-1, 0])) if size else ():
        most = int(classes[c + 1] - 1) * (100 - percent) // percent
        if not most:
            continue
        spare = (most > 1) + most // 64  # a set with more empty parts than these has keys for them, too
        parts = most + 1 + spare
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        place, content = part[starts], np.add.reduceat(mix(shingles), starts)
        if parts - len(starts) > spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), place)
            place, content = np.concatenate([place, empty]), np.concatenate([content, np.zeros_like(empty)])
        keys.append(mix(content + mix(place + np.uint64(c + 1 << 40))))
    return np.concatenate(keys)


def _shared_in_batch(nodes: np.ndarray, keys: list[np.ndarray]) -> tuple[pa.ListArray, pa.ListArray]:
    """Each set's keys that no earlier set of the batch has, and the earlier sets that have its other keys."""
    owner, flat = np.repeat(np.arange(len(keys)), list(map(len, keys))), np.concatenate([np.zeros(0, np.uint64), *keys])
    _, first, which = np.unique(flat, return_index=True, return_inverse=True)
    new = first[which] == np.arange(len(flat))
    pairs = np.unique(np.stack([owner[~new], owner[first[which[~new]]]], 1), axis=0)
    pairs = pairs[nodes[pairs[:, 0]] != nodes[pairs[:, 1]]]
    bounds = np.arange(len(keys) + 1)
    return (pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[new], bounds), pa.int32()), pa.array(flat[new].astype(np.int64))),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], bounds), pa.int32()), pa.array(nodes[pairs[:, 1]])))


class _Lists:
    """Sets of one group with a position-ordered list of sets for each shingle."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.cuts = np.concatenate([[0], np.cumsum(self.sizes)])
        _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.shingles = rank[number]
        self.shingles = self.shingles[np.lexsort((self.shingles, owner))]
        position = np.arange(len(owner)) - self.cuts[owner]
        self.width = int(self.sizes.max()) + 1
        places = self.shingles * self.width + position
        order = np.argsort(places)
        self.places, self.owners = places[order], owner[order]
        self.mark = np.zeros(len(count), bool)

    def of(self, one: int) -> np.ndarray:
        return self.shingles[self.cuts[one]:self.cuts[one + 1]]

    def _read(self, shingles: np.ndarray, positions: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets in the lists of ``shingles`` at lower positions than this, and the lists' lengths."""
        start, end = (np.searchsorted(self.places, shingles * self.width + p) for p in (0, positions))
        length = end - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return self.owners[at], length

    def enough(self, common: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        return 100 * common >= percent * (self.sizes[one] + self.sizes[others] - common)

    def answers(self, one: int, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets still ``left`` that a set linked to ``one`` may be linked to, and their shingles in common with ``one``.

        Distances add up, so these are at most twice as far from ``one`` as linked sets.
        """
        wide, size, own = max(1, 2 * self.percent - 100), int(self.sizes[one]), self.of(one)
        prefix = own[:size - -(-wide * size // 100) + 1]
        others = np.unique(self._read(prefix, min(self.width, size * (100 - wide) // wide + 1))[0])
        others = others[left[others] & (others != one)]
        others = others[(100 * self.sizes[others] >= wide * size) & (wide * self.sizes[others] <= 100 * size)]
        if not len(others):
            return others, others
        length = self.sizes[others]
        at = np.repeat(self.cuts[others] - np.cumsum(length) + length, length) + np.arange(length.sum())
        self.mark[own] = True
        common = np.add.reduceat(self.mark[self.shingles[at]], np.cumsum(length) - length, dtype=np.int64)
        self.mark[own] = False
        near = self.enough(common, one, others, wide)
        return others[near], common[near]

    def derived(self, one: int, known: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Shingles that ``one`` has in common with ``others``, from those of the ``known`` set; -1 for those out of reach."""
        mine, its = self.of(one), self.of(known)
        self.mark[its] = True
        added = mine[~self.mark[mine]]
        self.mark[its] = False
        out = np.full(len(others), -1)
        reach = self.enough(np.minimum(common + len(added), self.sizes[others]), one, others, self.percent)
        if reach.any():
            self.mark[mine] = True
            gone = its[~self.mark[its]]
            self.mark[mine] = False
            plus, minus = (np.bincount(self._read(s, self.width)[0], minlength=len(self.sizes)) for s in (added, gone))
            out[reach] = (common + plus[others] - minus[others])[reach]
        return out


def linking_edges(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets into their classes, at most one for each set."""
    lists, edges = _Lists(sets, percent), []
    left = np.ones(len(sets), bool)
    for first in range(len(sets)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting:
            known = waiting.pop()
            others, common = lists.answers(known, left)
            near = lists.enough(common, known, others, percent)
            members, others, common = others[near], others[~near], common[~near]
            edges += [(known, int(m)) for m in members]
            left[members] = False
            for m in members:
                if not len(others):
                    break
                near = lists.enough(lists.derived(m, known, others, common), m, others, percent)
                edges += [(int(m), int(o)) for o in others[near]]
                waiting += others[near].tolist()
                left[others[near]] = False
                others, common = others[~near], common[~near]
    return edges


def _links(members: DataFrame, percent: int, *keys: str) -> DataFrame:
    """Links ``(a, b)`` within each group of ``members (node, shingles)`` that shares ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, a, b = batch.column(0), [], []
            offsets, rows = groups.offsets.to_numpy(), groups.values
            nodes = rows.field("node").to_numpy()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                sets = [np.frombuffer(s, np.uint64) for s in rows.field("shingles").slice(start, end - start).to_pylist()]
                for x, y in linking_edges(sets, percent):
                    a.append(nodes[start + x])
                    b.append(nodes[start + y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    lists = members.groupBy(*keys).agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
    return lists.where(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long")


def _links_across_blocks(members: DataFrame, inside: DataFrame, percent: int) -> DataFrame:
    """Links that are missing after the search within blocks: ``members (component, node, blocks, block, shingles)``."""
    def named(edges: DataFrame) -> DataFrame:
        found = components(edges).withColumnRenamed("component", "_label")
        return (members.select("component", "node", "blocks", "block").join(found, "node", "left")
                .withColumn("label", F.coalesce("_label", "node")).drop("_label"))

    labels = stored(named(inside))
    sizes = labels.groupBy("component", "block", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component", "block").agg(F.max(F.struct("n", "label")).alias("top")).select("component", "block", "top.label")
    order = Window.partitionBy("component", "block").orderBy(F.xxhash64("node"))
    speaking = (labels.join(largest, ["component", "block", "label"]).withColumn("_nth", F.row_number().over(order))
                .where(F.col("_nth") <= SPOKESMEN).select("node"))
    between = stored(_links(members.join(stored(speaking), "node")
                            .withColumn("_group", F.floor(F.col("block") * SPOKESMEN / 2048)), percent, "component", "_group"))
    labels = stored(named(inside.union(between)))
    sizes = labels.groupBy("component", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "label")).alias("top")).select("component", F.col("top.label").alias("_top"))
    apart = stored(labels.join(largest, "component").where("label <> _top").select("component", "node", "blocks"))
    counts = apart.groupBy("component").agg(F.count("*").alias("apart"))
    totals = labels.groupBy("component").agg(F.count("*").alias("all"), F.first("blocks").alias("blocks"))
    rounds = stored(totals.join(counts, "component").select(
        "component", "blocks", F.ceil(F.col("apart") * F.col("blocks") / F.col("all")).alias("rounds")))
    everyone = members.drop("blocks", "block").join(rounds, "component")
    first = everyone.join(apart.select("node"), "node", "left_semi").select(
        "component", "node", "shingles", F.pmod(F.xxhash64("node"), "rounds").alias("_i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("_j"))
    second = everyone.select(
        "component", "node", "shingles", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)).alias("_i"),
        F.pmod(F.xxhash64("node", F.lit(1)), "blocks").alias("_j"))
    return between.union(_links(first.union(second), percent, "component", "_i", "_j"))


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by shingle sets that overlap by at least ``percent`` per cent.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links. All links count: none is found by chance only. Words are what white
    space separates, with A-Z taken as a-z; a text of fewer than ``words`` words
    has its whole sequence as its one shingle. NULL, empty and blank texts have
    no shingles and link to nothing. Repeated rows keep a row each. A row
    without ``doc_id`` links to nothing and has no ``component_id``.
    ``percent`` is above 50.
    """
    prepare(docs.sparkSession)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, keys = [], [], []
            for s, known in zip(shingle_sets(batch.column(1), words), batch.column(0).is_valid().to_pylist()):
                size.append(len(s))
                node.append(node_of(s))
                keys.append(part_keys(s, percent) if known else s[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.int64()),
                 *_shared_in_batch(np.array(node, np.int64), keys)], ["doc_id", "n_shingles", "node", "keys", "linked"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            same = pa.array([node_of(s) == n for s, n in zip(found, batch.column("node").to_pylist())], pa.bool_())
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array([s.tobytes() for s in found], pa.binary())],
                                             [*rest, "shingles"]).filter(same)

    def grouped() -> DataFrame:
        signed = stored(docs.select("doc_id", "text").mapInArrow(
            signatures, "doc_id long, n_shingles long, node long, keys array<long>, linked array<long>"))
        usable = signed.where("doc_id is not null and n_shingles > 0")
        # a key has at most one set of each batch here, however frequent it is
        in_order = Window.partitionBy("key").orderBy("node")
        chained = (usable.select("node", F.explode("keys").alias("key"))
                   .select(F.col("node").alias("a"), F.lag("node").over(in_order).alias("b")).where("a <> b"))
        groups = components(chained.union(usable.select("node", F.explode("linked"))))
        return signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")

    # the keys take as much room as the texts: they are deleted as soon as the groups are known
    rows = stored_alone(grouped)
    nodes = stored(rows.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("component").alias("component")))

    def with_sets(chosen: DataFrame) -> DataFrame:
        return likely_rows(docs.select("doc_id", "text"), "doc_id", chosen.select("doc_id")).join(chosen, "doc_id").drop("doc_id").mapInArrow(
            sets, "component long, node long, blocks long, block long, shingles binary")

    def linked_classes() -> DataFrame:
        members = nodes.where("component is not null")
        blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).alias("blocks"))
        placed = stored(members.join(blocks, "component").select(
            "component", "node", "doc_id", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")))
        links = stored(_links(with_sets(placed), percent, "component", "block"))
        large = placed.where("blocks > 1")
        if not large.isEmpty():
            links = stored(links.union(_links_across_blocks(stored(with_sets(large)), links, percent)))
        return components(links)

    classes = stored_alone(linked_classes)
    owned = classes.join(nodes.select("node", "doc_id"), "node")
    smallest = owned.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = (nodes.join(owned.select("node", "component").join(smallest, "component"), "node", "left")
             .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
