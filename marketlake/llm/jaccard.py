"""Exact Jaccard self-join of texts on word n-grams, joined into components.

Two texts that link differ in few n-grams. Cut the space of n-gram hashes into more slices than they can
differ in, and some slices must be equal in both; so texts of one size band that have that many equal
slices are candidates, and no linked pair is missed. To find them, the sets of a slice are first counted against
its first set only, which joins nearly all copies of a text; then what these groups have in common is counted pair by
pair in slices that few of them have. Groups that could link by common slices alone are joined without counting. So the
pairs grow with the number of texts, however many share a slice. Candidates are compared in tiles ordered by size: first each block
of a family of candidates with a few visitors that go to all its blocks, then, only in families that are
not yet one group, what belongs to different groups. In a tile each
set has a hashed bitmap: a bit that only one side has stands for an n-gram that only it has, so bit
counts bound the overlap from above, and only pairs within the bound have their sorted n-gram arrays
intersected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import components, each_tile, gathered
from marketlake.llm.steps import stored
from marketlake.llm.words import WordHasher, mix, windows

_BLOCK_ROWS = 1024
_VISITORS = 32
_CROWD = 8
_BAND = 1.3


def _shingle_sets(texts: pa.Array, width: int, hasher: WordHasher):
    """Sorted distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    for _, words in hasher.batches(texts):
        grams = windows(words.hashes, width)
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            else:
                yield windows(words.hashes[a:b], b - a) if b > a else grams[:0]


def _band_ends(largest: int) -> list[int]:
    ends = [5]
    while ends[-1] < largest:
        ends.append(int(ends[-1] * _BAND) + 1)
    return ends


def set_slices(grams: np.ndarray, share: int) -> tuple[np.ndarray, int]:
    """Hashes of the slices of a set, and how many of them any set that it links with has too, at least.

    A band's slices are cut for its largest sets, which differ in at most ``most`` n-grams if they link.
    There are some more slices than that, and at least as many are equal. A set whose partners may lie in
    the next band is cut for that band too. Empty slices say little and are left out while others must be equal.
    """
    size, found, needed = len(grams), [], []
    ends = _band_ends(size * 100 // share)
    band = next(i for i, end in enumerate(ends) if size <= end)
    for b in range(band, len(ends)):
        most = 2 * ends[b] * (100 - share) // (100 + share)
        if most == 0:
            continue
        spare = most // 8 + 2
        step = (1 << 64) // (most + spare)
        edges = np.searchsorted(grams, np.arange(most + spare, dtype=np.uint64) * np.uint64(step))
        counts = np.diff(edges, append=size)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(grams, dtype=np.uint64)])
        totals = sums[edges + counts] - sums[edges]
        keep = np.flatnonzero(counts)
        tag = np.uint64(b << 32)
        found.append(mix(mix(totals[keep]) + tag + keep.astype(np.uint64)))
        empty = len(counts) - len(keep)
        needed.append(max(1, spare - empty))
        if empty >= spare:
            found.append(mix(np.array([tag], dtype=np.uint64)))  # all equal slices may be empty ones
    return (np.concatenate(found), min(needed)) if found else (grams[:0], 1)


def linked_sets(
    sets: list[np.ndarray], share: int, groups: np.ndarray | None = None, blocks: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that connect what links connect: pairs already joined by others are not compared.

    ``groups`` numbers what is joined from the start. With ``blocks``, only sets of different blocks are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    bits = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes) + 1)), 9, 15))
    maps = np.zeros((len(sets), bits), dtype=bool)
    for row, i in enumerate(order):
        maps[row, (sets[i] & np.uint64(bits - 1)).astype(np.int64)] = True
    maps = np.packbits(maps, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)) if groups is None else groups[order], []
    for row, i in enumerate(order):
        upto = int(np.searchsorted(sizes, sizes[row] * 100 // share, side="right"))
        apart = group[row + 1 : upto] != group[row]
        if blocks is not None:
            apart &= blocks[order[row + 1 : upto]] != blocks[i]
        others = row + 1 + np.flatnonzero(apart)
        if not len(others):
            continue
        only_here = np.bitwise_count(maps[row] & ~maps[others]).sum(axis=1, dtype=np.int64)
        only_there = np.bitwise_count(maps[others] & ~maps[row]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(sizes[row] - only_here, sizes[others] - only_there)
        able = (100 + share) * overlap >= share * (sizes[row] + sizes[others])
        able_at = others[able][np.argsort(-overlap[able] / sizes[others[able]], kind="stable")]
        for other in able_at.tolist():
            if group[other] == group[row]:
                continue
            a, b = sets[i], sets[order[other]]
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int(np.count_nonzero(b[at] == a))
            if 100 * shared >= share * (len(a) + len(b) - shared):
                links.append((i, order[other]))
                group[group == group[other]] = group[row]
    return links


def _content_key(grams: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(np.sum(grams, dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _sliced(documents: DataFrame, width: int, share: int) -> DataFrame:
    def sliced(batches):
        hasher = WordHasher(lower=True)
        for batch in batches:
            sizes, keys, slices, needed = [], [], [], []
            for grams in _shingle_sets(batch.column(1), width, hasher):
                sizes.append(len(grams))
                keys.append(_content_key(grams) if len(grams) else None)
                found, need = set_slices(grams, share) if len(grams) else (grams, 1)
                slices.append(found)
                needed.append(need)
            ends = np.cumsum([0, *map(len, slices)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(slices).view(np.int64)))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, keys, needed)), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "needed", "slices"])

    return documents.mapInArrow(sliced, "doc_id long, n_shingles long, node long, needed long, slices array<long>")


def _shared_slices(batches):
    """Slices that several sets have, each with the slice's first set, from rows sorted by slice and node."""
    first, told, last = np.zeros((3, 0), np.int64), False, (None, None)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([first, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
        kept = first.shape[1]
        starts = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
        lead = np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))
        repeated = np.concatenate([[False], (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)])  # equal texts are one set
        repeated[kept] |= tuple(rows[:2, kept].tolist()) == last
        later = np.flatnonzero(~repeated & (rows[1] != rows[1, lead]))
        leads = np.unique(lead[later])
        shown = leads[1:] if told and len(leads) and leads[0] == 0 else leads
        told = bool(len(leads) and leads[-1] == lead[-1]) or (told and lead[-1] == 0)
        first, last = rows[:, lead[-1], None], tuple(rows[:2, -1].tolist())
        at, of = np.concatenate([shown, later]), np.concatenate([shown, lead[later]])
        columns = [*rows[:, at], rows[1, of], np.maximum(rows[2, at], rows[2, of])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["slice", "node", "needed", "lead", "both_need"])


def _candidates(sets: DataFrame) -> DataFrame:
    """Families of sets that share as many slices as linked sets do: columns ``node`` and ``component``.

    In the second pass the first set of a slice stands for its whole group, so copies that met different first
    sets before meet the same one.
    """
    rows, hooks = sets.select(F.explode("slices").alias("slice"), "node", "needed"), []
    for _ in range(2):
        rows = rows.repartition("slice").sortWithinPartitions("slice", "node")
        shared = stored(rows.mapInArrow(_shared_slices, "slice long, node long, needed long, lead long, both_need long"))
        near = shared.filter("node != lead").groupBy("lead", "node").agg(F.count("*").alias("n"), F.min("both_need").alias("needed"))
        groups = components(near.filter("n >= needed").select("lead", "node"))
        hooks.append(groups.filter("node != component"))
        rows = shared.join(groups.select(F.col("node").alias("member"), "component"), F.col("node") == F.col("member"), "left")
        rows = rows.groupBy("slice", F.coalesce("component", "node").alias("node")).agg(F.min("needed").alias("needed"))
    return components(_met(stored(rows)).union(hooks[0]).union(hooks[1]))


def _met(rows: DataFrame) -> DataFrame:
    """Links ``u`` and ``v`` that connect all nodes that may have as many slices in common as they need.

    Only slices that few nodes have are counted pair by pair; of the common ones, a pair shares at most as many as
    either node has. A pair that shares only common slices needs that many of them, so the nodes that have enough
    are hung on one node per slice. Both give a few links per row, however many nodes have a slice.
    """
    sizes = rows.groupBy(F.col("slice").alias("of")).agg(F.count("*").alias("nodes")).filter("nodes > 1")
    sized = stored(rows.join(sizes, F.col("slice") == F.col("of")).drop("of"))
    common = sized.groupBy(F.col("node").alias("member")).agg(F.count_if(F.col("nodes") > _CROWD).alias("common"), F.min("needed").alias("least"))
    known = stored(sized.join(common, F.col("node") == F.col("member")).drop("member"))
    rare = known.filter(F.col("nodes") <= _CROWD)
    ends = [rare.select("slice", F.col("node").alias(n), F.col("least").alias(f"{n}_least"), F.col("common").alias(f"{n}_common")) for n in "uv"]
    pairs = ends[0].join(ends[1], "slice").filter("u < v").groupBy("u", "v")
    pairs = pairs.agg(F.count("*").alias("n"), F.min(F.greatest("u_least", "v_least")).alias("needed"), F.min(F.least("u_common", "v_common")).alias("common"))
    able = known.filter((F.col("nodes") > _CROWD) & (F.col("common") >= F.col("least")))
    heads = able.groupBy(F.col("slice").alias("of")).agg(F.min("node").alias("u"))
    hung = able.join(heads, F.col("slice") == F.col("of")).select("u", F.col("node").alias("v")).filter("u != v")
    return pairs.filter("n + common >= needed").select("u", "v").union(hung)


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and few others, found without moving a text.

    The ids' hashes are marked in a bitmap of 8 MB, however many there are.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << 26))
    marks = ids.groupBy(F.shiftright(slot("first_id"), 15).alias("page")).agg(F.bitmap_construct_agg(slot("first_id") % (1 << 15)).alias("marks"))
    rows = texts.withColumn("at", slot("doc_id")).join(F.broadcast(marks), F.shiftright("at", 15) == F.col("page"))
    byte = "cast(conv(hex(substring(marks, cast(at % 32768 div 8 as int) + 1, 1)), 16, 10) as int)"
    return rows.filter(f"shiftright({byte}, cast(at % 8 as int)) & 1 = 1").select("doc_id", "text")


def _blocks(members: DataFrame) -> DataFrame:
    """Families of candidates cut into blocks; about 32 rows of the first block visit all others too."""
    counted = members.groupBy(F.col("cluster").alias("of")).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / _BLOCK_ROWS).cast("int")
    slot = F.pmod(F.xxhash64("node"), blocks * _VISITORS).cast("int")
    visited = F.when(slot == 0, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.floor(slot / _VISITORS).cast("int")))
    dealt = members.join(counted, F.col("cluster") == F.col("of")).select(*members.columns, F.explode(visited).alias("low"))
    return dealt.select("*", F.col("low").alias("high"), F.col("low").alias("block"), F.col("node").alias("joined"))


def _apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Tiles in which all rows meet that are in one family of several blocks, but not in one group so far.

    The rows of a family's largest group need not meet each other; they meet the blocks of all others.
    """
    groups = joined.select(F.col("node").alias("member"), "component")
    rows = members.join(groups, F.col("node") == F.col("member"), "left")
    rows = rows.select(*members.columns, F.coalesce("component", "node").alias("joined"))
    sizes = rows.groupBy(F.col("cluster").alias("of"), "joined").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("of").agg(F.sum("n").alias("n"), F.max(F.struct("n", "joined")).alias("top"))
    sizes = sizes.filter((F.col("n") > _BLOCK_ROWS) & (F.col("top.n") < F.col("n")))
    largest = F.col("joined") == F.col("top.joined")
    others = F.ceil((F.col("n") - F.col("top.n")) / _BLOCK_ROWS).cast("int")
    more = F.ceil(F.col("top.n") / _BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.when(largest, more).otherwise(others)).cast("int")
    block = F.when(largest, own + others).otherwise(own)
    met = F.sequence(F.lit(0), F.when(largest, others - 1).otherwise(others + more - 1))
    dealt = rows.join(sizes, F.col("cluster") == F.col("of")).select(*rows.columns, block.alias("block"), F.explode(met).alias("met"))
    return dealt.select(*members.columns, F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "joined")


def _compared(width: int, share: int):
    """Links within the texts of a tile, between its two blocks if it has two."""

    def compared(tile: pa.Table) -> pa.RecordBatch | None:
        hasher, wanted = WordHasher(lower=True), tile.column("node").to_numpy()
        sets = list(_shingle_sets(tile.column("text").combine_chunks(), width, hasher))
        # Another text may have the same id.
        own = [i for i, grams in enumerate(sets) if len(grams) and _content_key(grams) == wanted[i]]
        sets, nodes = [sets[i] for i in own], wanted[own]
        if not sets:
            return None
        groups = np.unique(tile.column("joined").to_numpy()[own], return_inverse=True)[1]
        blocks = tile.column("block").to_numpy()[own] if tile.column("low")[0] != tile.column("high")[0] else None
        links = linked_sets(sets, share, groups, blocks)
        if not links:
            return None
        return pa.RecordBatch.from_arrays([pa.array(nodes[list(x)]) for x in zip(*links)], names=["u", "v"])

    return compared


def jaccard_components(
    documents: DataFrame,
    width: int = 4,
    share: int = 85,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Groups of texts connected by links of at least ``share`` percent common word n-grams.

    Words are compared with A to Z in lower case. A text's set holds its distinct runs of ``width``
    words, or all its words as one if it has fewer. Returns per row ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included. Null texts and texts
    without a word have an empty set and link with nothing. Rows without an id keep a null component
    unless they link with a row that has one. Repeated rows link with each other; other columns are
    ignored and an empty table gives no rows.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = stored(_sliced(texts, width, share))
    candidates = _candidates(sets)
    first = sets.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    members = stored(candidates.join(first, "node").select("node", F.col("component").alias("cluster"), "first_id"))
    compared = each_tile("cluster", _compared(width, share))

    def in_tiles(dealt: DataFrame, ids: DataFrame) -> DataFrame:
        return gathered(dealt.join(_likely(texts, ids), F.col("doc_id") == F.col("first_id")).drop("doc_id", "first_id"), "cluster")

    links = stored(in_tiles(_blocks(members), members).mapInArrow(compared, "u long, v long"))
    joined = components(links)
    apart = stored(_apart(members, joined))
    if not apart.isEmpty():
        more = stored(in_tiles(apart, apart).mapInArrow(compared, "u long, v long"))
        joined = components(links.union(more))
    joined = joined.withColumnRenamed("node", "member")
    grouped = sets.join(joined, F.col("node") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("group")
    )
    least = grouped.filter("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("least_id"))
    return grouped.join(least, F.col("group") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id")
    )
