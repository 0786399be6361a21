"""Groups of near-equal texts: chosen-path set similarity join over word shingles.

1. Each text becomes a set of hashed shingles, with a small minwise sketch. Texts with equal
   sets are folded into one.
2. Ten independent trees branch the texts by a selected minwise token. A node with few texts is
   compared exhaustively by sketch; a larger one branches again by three more tokens, at most
   twice, and what is still large then is a dense group of copies and compared in pairs of
   blocks. Two texts at the threshold share a node of one tree with probability 0.8, so ten
   trees miss one such pair in ten million at the first level.
3. Texts that may be linked, directly or through others, form a family. Only their full sets
   are fetched, and only these decide: a link needs the exact similarity. A large family is
   compared in pairs of blocks, so that no task holds all of it.

Only links that connect something new are written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tokens import text_slices
from geotrend.llm.words import LOWER_ASCII, SPACED, Words, give_back_memory, mix, run_hashes, runs_within, split_words, text_buffer
from geotrend.session import scratch_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

TREES = 10
BRANCHES = 3
LEVELS = 2
NODE_TEXTS = 4096
SKETCH_BYTES = 64
#: Share of equal sketch bytes that makes a pair worth an exact look: five deviations below the threshold.
SKETCH_SHARE = 0.55
BLOCK_TEXTS = 4096
BUCKET_TEXTS = 2000
#: Nodes that may be sent to all tasks (16 bytes each).
_FEW_NODES = 1_000_000
_HELD_PAIRS = 1_000_000
#: Bits that tell which texts a step needs.
ID_SLOTS = 1 << 25

_SEEDS = mix(np.arange(1, TREES + SKETCH_BYTES + 1, dtype=np.uint64))


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one after the other, and the texts' offsets.

    A text with fewer words than a shingle has one, made of all its words.
    """
    counts = words.counts
    at = runs_within(words.first, length)
    shingles, owner = run_hashes(words.hashes, length)[at], np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = counts[short].astype(np.uint64)
    for k in range(length - 1):
        has = counts[short] > k
        whole[has] = mix(whole[has] * np.uint64(0x9E3779B97F4A7C15) ^ words.hashes[words.first[short[has]] + k])
    shingles, owner = np.concatenate([shingles, whole]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _split(texts: pa.Array) -> Words:
    return split_words(*text_buffer(texts), SPACED, LOWER_ASCII)


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, size and 128-bit hash of each text's set, its tokens for the trees' roots and its sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, 2 << 20):
            shingles, offsets = shingle_sets(_split(texts), length)
            sizes = np.diff(offsets)
            filled, starts = sizes > 0, offsets[:-1][sizes > 0]
            sums = np.zeros((2, len(sizes)), np.uint64)
            least = np.zeros((len(_SEEDS), len(sizes)), np.uint64)
            if len(starts):
                sums[0, filled] = np.add.reduceat(shingles, starts)
                sums[1, filled] = np.add.reduceat(mix(shingles), starts)
                for k, seed in enumerate(_SEEDS):
                    least[k, filled] = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
            roots = pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(least[:TREES].T).view(np.int64).ravel()), TREES)
            sketch = (mix(least[TREES:].T) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 roots.cast(pa.list_(pa.int64())), pa.array([x.tobytes() for x in sketch], pa.binary())],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "roots", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, roots array<bigint>, sketch binary"
    )


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder so that later steps don't compute them again."""
    path = scratch_path(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component. links: a, b.

    Alternates two steps on the table of links until it is made of stars: each id's larger
    neighbours, then its smaller ones, are tied to the smallest it knows.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, before = _stored(links.where("a != b").select(*pair("a", "b")).distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a").select(*pair("b", "least")).where("a != b")
        links = _stored(tied.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts of one node whose sketches agree. Rows come sorted by node."""
    held = None

    def links(node: np.ndarray, ids: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        borders = np.append(np.flatnonzero(np.diff(node, prepend=~node[:1])), len(node))
        found = [np.zeros((2, 0), np.int64)]
        sizes = np.diff(borders)
        for size in np.unique(sizes[sizes > 1]).tolist():
            starts = borders[:-1][sizes == size]
            for k in range(1, size):  # the pairs at distance k, of all nodes of this size
                step = max(1, (1 << 18) // (size - k))
                for s in range(0, len(starts), step):
                    a = (starts[s : s + step, None] + np.arange(size - k)).ravel()
                    near = (sketches[a] == sketches[a + k]).sum(1) >= SKETCH_SHARE * SKETCH_BYTES
                    found.append(np.stack([ids[a[near]], ids[a[near] + k]]))
        a, b = _forest(np.concatenate(found, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        node, ids = (batch.column(k).to_numpy() for k in (0, 1))
        sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH_BYTES)
        if held:
            node, ids, sketches = (np.concatenate(x) for x in zip(held, (node, ids, sketches)))
        cut = int(np.searchsorted(node, node[-1])) if len(node) else 0  # the last node may go on
        if cut:
            yield links(node[:cut], ids[:cut], sketches[:cut])
        held = node[cut:], ids[cut:], sketches[cut:]
    if held and len(held[0]):
        yield links(*held)


def _forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same ids connected: each id with the smallest it reaches."""
    ids, places = np.unique(pairs, return_inverse=True)
    a, b = places.reshape(2, -1)
    top = np.arange(len(ids))
    while True:
        low = np.minimum(top[a], top[b])
        before = top.copy()
        np.minimum.at(top, top[a], low)
        np.minimum.at(top, top[b], low)
        np.minimum.at(top, a, low)
        np.minimum.at(top, b, low)
        top = top[top]
        if (top == before).all():
            other = top != np.arange(len(ids))
            return ids[other], ids[top[other]]


def _candidates(texts: DataFrame) -> DataFrame:
    """Links a, b between texts (doc_id, roots, sketch) that may be similar, from all trees."""
    rows = _stored(texts.select(F.posexplode("roots").alias("tree", "token"), "doc_id", "sketch").select(
        F.xxhash64("tree", "token").alias("node"), "doc_id", "sketch"
    ))
    found = None
    for level in range(LEVELS + 1):
        large = _stored(rows.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > NODE_TEXTS))
        n_large = large.count()
        large = F.broadcast(large) if n_large <= _FEW_NODES else large
        small = rows.join(large, "node", "left_anti") if n_large else rows
        links = small.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_nodes, "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        if not n_large:
            return found
        rows = rows.join(large, "node")
        if level == LEVELS:  # a dense group of copies, which no token splits: compared in pairs of blocks
            blocks = F.ceil(F.col("size") / NODE_TEXTS).cast("int")
            rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            pair = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
            pairs = rows.select(pair.alias("node"), "doc_id", "sketch").repartition("node").sortWithinPartitions("node")
            return found.unionByName(pairs.mapInArrow(_compare_nodes, "a bigint, b bigint"))
        # The path so far selects the next tokens, so every text of a node looks at the same ones.
        token = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH_BYTES)).cast("int") + 1
        rows = _stored(
            rows.withColumn("branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES)))).select(
                F.xxhash64("node", "branch", F.substring("sketch", token, F.lit(1))).alias("node"), "doc_id", "sketch"
            )
        )


def _rows_of(docs: DataFrame, ids: DataFrame, others: bool = False) -> DataFrame:
    """The rows of docs whose doc_id may be among the ids (column doc_id), or all others.

    One bit for each remainder of the ids' hashes tells, so few rows come with the wanted ones
    until there are tens of millions, and the texts of the others are never shuffled. The bits
    are at most ``ID_SLOTS / 64`` short rows, however many ids there are.
    """
    slot = lambda rows: F.pmod(F.xxhash64(rows["doc_id"]), F.lit(ID_SLOTS))
    word, bit = lambda slot: F.floor(slot / 64), lambda slot: (slot % 64).cast("int")
    held = ids.where(F.col("doc_id").isNotNull()).select(slot(ids).alias("slot"))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(F.col("slot")))
    bits = F.broadcast(held.groupBy(word(F.col("slot")).alias("word")).agg(F.bit_or(one).alias("bits")))
    found = docs.join(bits, docs["doc_id"].isNotNull() & (word(slot(docs)) == bits["word"]), "left" if others else "inner")
    known = F.coalesce(F.getbit(bits["bits"], bit(slot(docs))), F.lit(0)) == 1
    return found.where(~known if others else known).select(*(docs[c] for c in docs.columns))


def _exact_links(docs: DataFrame, families: DataFrame, length: int, percent: int) -> DataFrame:
    """Links a, b that connect the similar texts of each family (id, component), decided on full sets."""
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    members = families.join(sizes, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("family"), F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("blocks")
    )
    buckets = int(families.count() // BUCKET_TEXTS) + 1

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = shingle_sets(_split(batch.column(1)), length)
            packed = pa.array([shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), packed], ["doc_id", "family", "blocks", "shingles"])
            del shingles, packed
            give_back_memory()

    sets = _rows_of(docs.select("doc_id", "text"), members).join(members, "doc_id").mapInArrow(
        to_sets, "doc_id bigint, family bigint, blocks int, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    sets = sets.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    group = F.struct("family", F.least("own", "other"), F.greatest("own", "other"))
    # Small families share a task's group; a pair of blocks has one of its own.
    bucket = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(buckets))).otherwise(F.xxhash64(group).bitwiseOR(F.lit(1 << 62)))

    def link(table: pa.Table) -> pa.Table:
        part, ids = table["part"].to_numpy(), table["doc_id"].to_numpy()
        order = np.argsort(part, kind="stable")
        sets = table["shingles"].to_pylist()
        found = [np.zeros((2, 0), np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            a, b = similar_texts([np.frombuffer(sets[i], np.uint64) for i in rows], percent)
            found.append(np.stack([ids[rows[a]], ids[rows[b]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return sets.select("doc_id", "shingles", F.xxhash64(group).alias("part"), bucket.alias("bucket")).groupBy("bucket").applyInArrow(
        link, "a bigint, b bigint"
    )


def similar_texts(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets with at least that similarity, each pair decided exactly.

    Sets linked to the first one are connected through it. So only the others have to be
    compared with all, and a group of many copies takes few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    begins = np.cumsum(sizes) - sizes

    def linked(k: int) -> np.ndarray:
        own = token[begins[k] : begins[k] + sizes[k]]
        count = first[own + 1] - first[own]
        ends = np.cumsum(count)
        shared = np.bincount(holders[np.arange(int(count.sum())) + np.repeat(first[own] - ends + count, count)], minlength=len(sets))
        near = (100 * shared >= percent * (sizes[k] + sizes - shared)) & (shared > 0)
        near[k] = False
        return np.flatnonzero(near)

    # The hub's shingles are those that most texts have, so it lies in the largest group.
    hub = int(np.argmax(np.add.reduceat(np.bincount(token)[token], begins) / sizes))
    near = linked(hub)
    pairs, held = [np.stack([np.full(len(near), hub), near])], len(near)
    for k in np.setdiff1d(np.arange(len(sets)), np.append(near, hub)):
        near = linked(k)
        pairs.append(np.stack([np.full(len(near), k), near]))
        held += len(near)
        if held > _HELD_PAIRS:
            pairs = [np.stack(_forest(np.concatenate(pairs, axis=1)))]
            held = pairs[0].shape[1]
    return _forest(np.concatenate(pairs, axis=1))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles and component_id.

    Texts are linked if their sets of shingles have at least that similarity (Jaccard, in
    percent); component_id is the smallest id reachable over links, its own included. Words
    are runs of anything but ASCII blanks, tabs and line ends, without regard to ASCII case. A
    text without words is linked with nothing. Rows that repeat an id count as one text with
    the links of each. A row without an id has no component. Other columns are ignored.
    """
    signed = _stored(_signatures(docs, shingle_words))
    same_set = ["n_shingles", "sum_a", "sum_b"]
    usable = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    distinct = _stored(
        usable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.min(F.struct("roots", "sketch")).alias("signature"))
    )
    families = connected_components(_candidates(distinct.select(F.col("first_id").alias("doc_id"), "signature.roots", "signature.sketch")))
    links = _exact_links(docs, _stored(families), shingle_words, percent)
    # Equal sets are linked too; of these links, only ids that repeat with another text need theirs here.
    repeated = usable.groupBy("doc_id").agg(F.count_distinct(*same_set).alias("texts")).where(F.col("texts") > 1)
    ties = usable.join(repeated, "doc_id").join(distinct, same_set).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links.unionByName(ties))
    first = signed.join(distinct.select(*same_set, "first_id"), same_set, "left")
    first = first.withColumn("id", F.coalesce("first_id", "doc_id"))
    reached = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id"))
    return first.join(groups, "id", "left").select("doc_id", "n_shingles", reached.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of docs, with all their columns, that have the smallest id of their group.

    Of rows that repeat such an id, those with the same text are repeats too, and one stays.
    """
    groups = group_near_duplicates(docs, shingle_words, percent)
    extra = _stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    touched = _stored(extra.unionByName(repeated))
    kept = _rows_of(docs, touched).join(extra, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return _rows_of(docs, touched, others=True).unionByName(kept)
