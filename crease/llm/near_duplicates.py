"""Near duplicates: an exact join of documents on the Jaccard similarity of their word shingles.

Two documents link when the sets of their five-word shingles have a Jaccard
similarity of at least 0.8. Sets of sizes r and s can then differ in at most
(r + s) / 9 shingles. The hash range is cut into segments, more of them for
larger sets, and every set into the subsets that fall into the segments. If two
sets differ in at most d shingles, at most d of the subsets differ, so two
linked sets have an equal subset among the d + 1 that come first in any fixed
order. Each set indexes that many subsets, cheapest first: subsets seen in few
documents before common ones, and larger ones before smaller. Small sets, whose
subsets are few, index all subsets and also every subset less one shingle.
Sets that share an indexed subset are candidates; groups of candidates are then
compared exactly, shingle by shingle. In a large table, chains of candidates
connect ever more sets; such chains are cut into the sets that share subsets.
Pages of one template can still form a large group although none are similar.
Large groups are therefore cut again into those whose sets share some of their
rarest shingles, as similar sets must.

Documents with equal sets count as one set throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.shingles import mix, shingle_sets
from crease.llm.tables import connected, stored

WIDTH = 5
SMALL = 16          # sets on levels below this also index subsets less one shingle
FINE = 64           # levels below this have four segments for each shingle
COMMON = 400_000    # how many of the most common subsets or shingles are known when ordering by cost
BLOCK = 1024        # most sets compared in one go
SLICE = 2000        # documents hashed at a time
COUNTED = 1 << 21   # shingles counted at a time


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, shingles, where each set begins, and a fingerprint of each set."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE):
            part = batch.slice(first, SLICE)
            values, begins = shingle_sets(part.column("text"), WIDTH)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(7)), dtype=np.uint64)])
            yield part.column("doc_id"), values, begins, mix(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)


def _subsets(values: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Subset hashes by owning set, their sizes, and how many each owner has to index.

    A set of size n belongs to level L, the power of two with L <= n < 2L, and
    also to the level below if a set from there can be similar to it.
    """
    n = np.diff(begins)
    own = 1 << np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)
    for level, chosen, partner in ((own, n >= 4, n * 5 // 4), (own // 2, (n >= 5) & (n * 4 <= 5 * (own - 1)), own - 1)):
        owner = np.flatnonzero(chosen)
        if not len(owner):
            continue
        size = n[owner]
        element = np.repeat(begins[owner] - np.cumsum(size) + size, size) + np.arange(size.sum())
        held, of, at = values[element], np.repeat(owner, size), level[owner]
        parts = np.where(at < FINE, 4 * at, at).astype(np.uint64)
        place = ((held >> np.uint64(32)) * np.repeat(parts, size)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (place[1:] != place[:-1])]))
        salt = (place + (np.repeat(at, size).astype(np.uint64) << np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        total, many = np.add.reduceat(held, starts), np.diff(np.append(starts, len(held)))
        need = (n + partner) // 9 + 1
        yield mix(total + salt[starts]), of[starts], many, need, level[of[starts]] < SMALL
        less = np.repeat((many > 1) & (level[of[starts]] < SMALL), many)
        if less.any():
            hashes = mix(np.repeat(total, many)[less] - held[less] + salt[less])
            yield hashes, of[less], np.ones(len(hashes), np.int64), need, np.ones(len(hashes), bool)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the subsets that many documents of the task share."""
    seen = []
    for ids, values, begins, prints in _slices(batches):
        seen += [subsets[0] for subsets in _subsets(values, begins)]
        yield pa.record_batch({"doc_id": ids.cast(pa.int64()), "n_shingles": np.diff(begins), "print": prints,
                               "common": pa.nulls(len(ids), pa.int64())})
    if seen:
        found, times = np.unique(np.concatenate(seen), return_counts=True)
        top = np.argsort(-times, kind="stable")[: COMMON // 20]
        top = top[times[top] > 2]
        yield pa.record_batch({"doc_id": pa.nulls(len(top), pa.int64()), "n_shingles": times[top],
                               "print": pa.nulls(len(top), pa.int64()), "common": found[top].view(np.int64)})


def _most_common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes counted most often in ``common`` and ``times``, ascending, and the cost of each from 1 to 31."""
    found = (counts.groupBy("common").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "common").limit(COMMON).toPandas())
    hashes = found["common"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    cost = np.minimum(31, np.log2(found["times"].to_numpy(float) + 1) * 2).astype(np.uint64)
    return hashes[order], cost[order]


def _costs(common: np.ndarray, cost: np.ndarray):
    """Function that looks up the cost of hashes; those not known to be common cost 0."""
    maybe = np.zeros(1 << 20, bool)
    maybe[common & np.uint64((1 << 20) - 1)] = True

    def look_up(hashes: np.ndarray) -> np.ndarray:
        rank = np.zeros(len(hashes), np.uint64)
        if len(common):
            ask = np.flatnonzero(maybe[hashes & np.uint64((1 << 20) - 1)])
            at = np.minimum(np.searchsorted(common, hashes[ask]), len(common) - 1)
            rank[ask] = np.where(common[at] == hashes[ask], cost[at], 0)
        return rank

    return look_up


def _indexer(common: np.ndarray, cost: np.ndarray, buckets: int):
    """Task function that gives each bucket the subsets indexed there and the sets that own them."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = _costs(common, cost)
        for _, values, begins, prints in _slices(batches):
            first = np.zeros(len(prints), bool)
            first[np.unique(prints, return_index=True)[1]] = True
            for hashes, of, many, need, whole in _subsets(values, begins):
                rank = look_up(hashes)
                key = ((of.astype(np.uint64) << np.uint64(48)) | (rank << np.uint64(43))
                       | ((15 - np.minimum(many, 15)).astype(np.uint64) << np.uint64(39)) | (hashes >> np.uint64(25)))
                order = np.argsort(key)
                of, hashes, rank, whole = of[order], hashes[order], rank[order], whole[order]
                count = np.bincount(of, minlength=len(prints))
                place = np.arange(len(of)) - (np.cumsum(count) - count)[of]
                if np.any((count < need) & (count > 0) & ~np.isin(np.arange(len(count)), of[whole])):
                    raise ValueError("a set fills too few segments of the hash range to be searched exactly")
                keep = (whole | (place < need[of])) & first[of]
                hashes, owner, rank = hashes[keep], prints[of[keep]], rank[keep]
                # subsets known to be common need no test for company, so their owners are spread evenly
                bucket = np.where(rank > 0, -1 - (owner.view(np.uint64) % np.uint64(buckets)).astype(np.int64),
                                  (hashes % np.uint64(buckets)).astype(np.int64))
                order = np.argsort(bucket, kind="stable")
                bucket, hashes, owner = bucket[order], hashes[order], owner[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
                ends = np.append(cuts[1:], len(bucket))
                yield pa.record_batch({
                    "bucket": pa.array(bucket[cuts], pa.int64()),
                    "subsets": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    "owners": pa.array([owner[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})

    return index


def _meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Tie the owners of each subset to the smallest of them; common subsets are passed on."""
    subsets = np.concatenate([np.frombuffer(x, np.int64) for x in rows["subsets"]])
    owners = np.concatenate([np.frombuffer(x, np.int64) for x in rows["owners"]])
    if key[0] < 0:
        return pd.DataFrame({"subset": subsets, "a": owners, "b": owners})
    order = np.lexsort((owners, subsets))
    subsets, owners = subsets[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], subsets[1:] != subsets[:-1]]))
    least = np.repeat(owners[starts], np.diff(np.append(starts, len(owners))))
    pairs = pd.DataFrame({"a": owners, "b": least})[owners != least].drop_duplicates()
    return pairs.assign(subset=None)[["subset", "a", "b"]]


def _wanted_cells(prints: DataFrame, cells: int = 1 << 20) -> np.ndarray:
    """Which cells the fingerprints in the column ``print`` fall into, so that tasks can pass over most other sets."""
    wanted = np.zeros(cells, bool)
    wanted[[r[0] for r in prints.select(F.pmod("print", F.lit(cells)).cast("int")).distinct().collect()]] = True
    return wanted


def _chosen(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Fingerprints and shingles of the distinct sets that fall into a wanted cell."""
    for _, values, begins, prints in _slices(batches):
        found, first = np.unique(prints, return_index=True)
        chosen = wanted[found % len(wanted)]
        yield found[chosen], [values[begins[k]: begins[k + 1]] for k in first[chosen]]


def _sets(wanted: np.ndarray):
    """Task function that returns the sets whose fingerprint falls into a wanted cell."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, sets in _chosen(batches, wanted):
            yield pa.record_batch({"print": prints, "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})

    return collect


def _shingle_counts(wanted: np.ndarray):
    """Task function that counts the shingles that several of the wanted sets share."""

    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        top = np.argsort(-times, kind="stable")[: COMMON // 20]
        top = top[times[top] > 2]
        return pa.record_batch({"common": found[top].view(np.int64), "times": times[top]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, sets in _chosen(batches, wanted):
            for shingles in sets:
                held.append(shingles)
                size += len(shingles)
                if size >= COUNTED:
                    yield counts(held)
                    held, size = [], 0
        if held:
            yield counts(held)

    return count


def _rarest(wanted: np.ndarray, common: np.ndarray, cost: np.ndarray):
    """Task function that returns the fifth of each wanted set's shingles that come first by cost, and one more."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = _costs(common, cost)
        for prints, sets in _chosen(batches, wanted):
            rare = [x[np.lexsort((x, look_up(x)))[: len(x) // 5 + 1]].view(np.int64) for x in sets]
            yield pa.record_batch({"print": prints, "n_shingles": pa.array(map(len, sets), pa.int64()),
                                   "rare": pa.array(rare, pa.list_(pa.int64()))})

    return collect


def _groups(ties: DataFrame) -> DataFrame:
    """Groups of sets to compare with each other: ``node`` and the group's ``root``.

    A tie leads from a set ``a`` to the smallest set ``b`` that owns the same
    key, so all owners of a key are tied to one ``b``. Connected sets form one
    group. Where chains of ties connect more than a block, the sets tied to the
    same ``b`` form a group instead: a set is then copied once for each of its
    ties, and not once for each block of a cluster that grows with the table.
    """
    ties = stored(ties.distinct(), "ties")
    clusters = stored(connected(ties), "clusters")
    chained = clusters.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK).select("root")
    chained = stored(clusters.join(chained, "root", "left_semi"), "chained")
    if chained.isEmpty():
        return clusters
    centres = ties.where("a <> b").join(chained.select(F.col("node").alias("b")), "b", "left_semi")
    stars = centres.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        centres.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
    return clusters.join(chained.select("root").distinct(), "root", "left_anti").select("node", "root").unionByName(stars)


def _finer(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Groups in which those of more than a block are cut into sets that share rare shingles.

    Take two linked sets of sizes r <= s, both in the order of cost. They share
    at least 8/9 of r and 4/5 of s, so the first shingle they share is among
    the first r // 9 + 1 of the smaller and s // 5 + 1 of the larger set. Sets
    that so meet stay together. The shingles of a template are common and come
    last, so they tie no pages that differ in more than that.
    """
    large = groups.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK).select("root")
    prints = stored(groups.join(large, "root", "left_semi").select(F.col("node").alias("print")).distinct(), "large-groups")
    if prints.isEmpty():
        return groups
    wanted = _wanted_cells(prints)
    common, cost = _most_common(texts.mapInArrow(_shingle_counts(wanted), "common long, times long"))
    rare = stored(texts.mapInArrow(_rarest(wanted, common, cost), "print long, n_shingles long, rare array<long>")
                  .join(prints, "print", "left_semi").dropDuplicates(["print"])
                  .select("print", "n_shingles", F.posexplode("rare").alias("place", "shingle"))
                  .select("print", "shingle", F.expr("place <= n_shingles div 9").alias("early")), "rare-shingles")
    first = (rare.groupBy("shingle").agg(F.min("print").alias("b"), F.max("early").alias("early"), F.count("*").alias("sets"))
             .where("early and sets > 1").select("shingle", "b"))
    finer = _groups(rare.join(first, "shingle").select(F.col("print").alias("a"), "b"))
    return groups.join(large, "root", "left_anti").select("node", "root").unionByName(finer).distinct()


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Position of the first set of each set's group, where groups are joined by links."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(code))
    begins = ends - np.bincount(code)
    group = np.arange(len(sets))
    upto = np.cumsum(sizes)
    for k in range(1, len(sets)):
        mine = code[upto[k] - sizes[k]: upto[k]]
        many = ends[mine] - begins[mine]
        place = np.repeat(begins[mine] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(holders[place], minlength=len(sets))[:k]
        near = np.flatnonzero(100 * shared >= 80 * (sizes[:k] + sizes[k] - shared))
        if len(near):
            joined = np.unique(np.append(group[near], group[k]))
            group[np.isin(group, joined)] = joined[0]
    return group


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each block of candidates, as ties to the first set of the linked group."""
    out = []
    for _, block in rows.groupby(["root", "left", "right"], sort=False):
        nodes = block["print"].to_numpy()
        group = linked_groups([np.frombuffer(x, np.uint64) for x in block["shingles"]])
        out.append(pd.DataFrame({"a": nodes, "b": nodes[group]})[nodes != nodes[group]])
    return pd.concat(out)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest document id that links reach. A document without text or words
    has no shingles and stands alone; one with fewer than five words has its
    whole word sequence as its one shingle. Repeated rows of one id give
    repeated rows. An empty table gives an empty one.
    """
    texts = docs.select("doc_id", "text")
    measured = stored(texts.mapInArrow(_measure, "doc_id long, n_shingles long, print long, common long"), "sets")
    each = measured.where("common is null").drop("common")
    common, cost = _most_common(measured.where("common is not null").select("common", F.col("n_shingles").alias("times")))
    buckets = max(64, each.count() // 1000)

    found = stored(texts.mapInArrow(_indexer(common, cost, buckets), "bucket long, subsets binary, owners binary")
                   .groupBy("bucket").applyInPandas(_meet, "subset long, a long, b long"), "candidates")
    shared = found.where("subset is not null").select("subset", "a").distinct()
    first = shared.groupBy("subset").agg(F.min("a").alias("b"))
    ties = found.where("subset is null").select("a", "b").unionByName(shared.join(first, "subset").select("a", "b"))
    clusters = stored(_finer(texts, stored(_groups(ties), "groups")), "groups")

    # documents with the same set are compared once; large groups are compared block against block
    chunk = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK))
    last = (F.ceil(F.col("size") / BLOCK) - 1).cast("long")
    members = (clusters.join(clusters.groupBy("root").agg(F.count("*").alias("size")), "root")
               .select(F.col("node").alias("print"), "root", chunk.alias("chunk"), last.alias("last")))
    members = stored(members, "members")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    blocks = (texts.mapInArrow(_sets(_wanted_cells(members)), "print long, shingles binary").dropDuplicates(["print"]).join(members, "print")
              .select("print", "shingles", "root", "chunk", other.alias("other"))
              .select("print", "shingles", "root", F.least("chunk", "other").alias("left"),
                      F.greatest("chunk", "other").alias("right"))
              .withColumn("task", F.pmod(F.xxhash64("root", "left", "right"), F.lit(buckets))))
    links = blocks.groupBy("task").applyInPandas(_compare, "a long, b long")
    roots = stored(connected(links), "groups")

    grouped = each.join(roots, (F.col("print") == F.col("node")) & (F.col("n_shingles") > 0), "left")
    grouped = grouped.withColumn("group", F.coalesce("root", "print"))
    least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "group", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of every group, the one with the smallest id stays.

    All columns are kept. Of rows with one id and one text, one stays. Rows
    without an id cannot be told apart, so all of them stay.
    """
    found = near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = stored(found, "kept")
    single = docs.join(kept, "doc_id", "left_semi").select(docs.columns)
    if kept.where("rows > 1").limit(1).count():
        single = single.dropDuplicates(["doc_id", "text"])
    return single.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
