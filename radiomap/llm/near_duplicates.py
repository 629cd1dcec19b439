"""Exact joins of near-equal texts by the Jaccard similarity of their word shingles.

Shingles have one order for all texts, rare ones first. Two texts that are similar enough share enough of the shingles that
come first in both, so only these are indexed. Rare shingles are indexed singly. Frequent ones would gather long lists, so
the prefix is extended and they are indexed in pairs. Texts that share an index key are verified on their whole sets.

Equal sets count once. Texts are first compared with the smallest text of each key; a key whose texts are all connected by
then needs no more comparisons, so a large group of copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiomap.llm.components import connected
from radiomap.llm.hashing import following, mix, text_blocks, word_hashes
from radiomap.llm.rows import without_keys
from radiomap.session import cut_lineage

#: Cells in which shingles are counted; the table of their frequencies has one byte for each.
CELL_BITS = 22
PART_BITS = 16
#: Bits of the filter that picks the texts to hash again.
FILTER_BITS = 1 << 24
#: Words of 64 parity bits kept for each set, and for those in a likely pair; few bits say little about long texts.
PARITY_WORDS = 8
WIDE_PARITY_WORDS = 256


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its sorted set of shingle hashes."""
    for first, data, offsets in text_blocks(batch.column("text")):
        words, begins = word_hashes(data, offsets)
        shingles = following(words, k)
        for i in range(len(offsets) - 1):
            a, b = begins[i], begins[i + 1]
            if b - a >= k:
                yield first + i, np.unique(shingles[a : b - k + 1])
            elif b > a:
                yield first + i, mix(following(words[a:b], int(b - a)) + np.uint64(b - a))
            else:
                yield first + i, np.zeros(0, np.uint64)


def shingle_frequencies(texts: DataFrame, k: int) -> np.ndarray:
    """For every cell of the hash range, how far its count lies above the average: 0 for rare shingles, then by powers of 2."""
    parts, cells = 1 << (CELL_BITS - PART_BITS), 1 << PART_BITS

    def count(batches):
        counts = np.zeros(parts * cells, np.uint32)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                words, begins = word_hashes(data, offsets)
                shingles = following(words, k)
                # Shingles that span two texts are not counted.
                inside = np.ones(len(shingles), bool)
                for back in range(1, k):
                    across = begins[1:-1] - back
                    inside[across[(across >= 0) & (across < len(shingles))]] = False
                counts += np.bincount((shingles[inside] >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        packed = np.minimum(counts, 65535).astype(np.uint16).reshape(parts, cells)
        yield pa.record_batch({"part": pa.array(range(parts), pa.int32()), "counts": pa.array([zlib.compress(p.tobytes(), 1) for p in packed], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint16)
                sums[part] = sums.get(part, 0) + counts.astype(np.uint64)
        # One byte a cell is enough for an order: quarter powers of two.
        yield pa.record_batch({
            "part": pa.array(list(sums), pa.int32()), "total": pa.array([float(s.sum()) for s in sums.values()], pa.float64()),
            "counts": pa.array([np.floor(4 * np.log2(1.0 + s)).astype(np.uint8).tobytes() for s in sums.values()], pa.binary()),
        })

    counted = texts.select("text").mapInArrow(count, "part int, counts binary").repartition(parts, "part")
    rows = counted.mapInArrow(add, "part int, total double, counts binary").collect()
    mean = sum(r.total for r in rows) / (parts * cells)
    levels = np.floor(np.log2(1 + 2 ** (np.arange(256) / 4) / (2 * (1 + mean)))).astype(np.uint8)
    out = np.zeros((parts, cells), np.uint8)
    for r in rows:
        out[r.part] = levels[np.frombuffer(r.counts, np.uint8)]
    return out.reshape(-1)


def index_keys(s: np.ndarray, level: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of a set of two or more: sets that are similar by ``percent``, but not equal, share one of them.

    Of ``n`` members, at most ``n - ceil(n * percent / 100)`` are missing from a similar set. The prefix is so long that
    a rare shingle, or two frequent ones of one group, are left when that many are missing. The number of groups follows
    the power of two below ``n``; a set close below the next power is indexed by that one's groups too, so similar sets
    always have a grouping in common.
    """
    n = len(s)
    if n < 2:
        return s[:0]
    needed = n - -(-n * percent // 100) + 1
    order = np.lexsort((s, level))
    s = s[order]
    rare = int(np.count_nonzero(level == 0))
    if rare >= needed:
        return s[:needed]
    keys, frequent = [s[:rare]], s[rare:]
    band = n.bit_length() - 1
    for b in (band, band + 1)[: 1 + (100 * n >= percent << (band + 1))]:
        group = frequent % np.uint64(max(1, (1 << b) // 8))
        first = np.zeros(len(group), bool)
        first[np.unique(group, return_index=True)[1]] = True
        # A group loses one member before it must leave a pair.
        end = int(np.searchsorted(np.cumsum(~first), needed - rare)) + 1
        by_group = np.argsort(group[:end], kind="stable")
        members, group = frequent[:end][by_group], group[:end][by_group]
        for apart in range(1, end):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            keys.append(mix((members[:-apart][same] * np.uint64(3) + members[apart:][same]) ^ np.uint64(b)))
    return np.unique(np.concatenate(keys))


def parity(s: np.ndarray, words: int) -> np.ndarray:
    """Whether an odd number of members falls on each of ``64 * words`` places. Sets differ by as many members at least."""
    odd = np.bincount((s % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def profiles(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """For each text: the size and digest of its set, its index keys, and bits that bound how much two sets differ.

    ``row`` is a number of its own for every row, also for those that share an id.
    """
    spark = texts.sparkSession
    levels = spark.sparkContext.broadcast(shingle_frequencies(texts, k))

    def profile(batches):
        for batch in batches:
            rows, sizes, digests, keys, parities = [], [], [], [], []
            for i, s in _sets(batch, k):
                rows.append(i)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                keys.append(index_keys(s, levels.value[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)], percent).view(np.int64))
                parities.append(parity(s, PARITY_WORDS))
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows, pa.int64())),
                "n": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)]))),
                "parity": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * PARITY_WORDS, pa.int32()), pa.array(np.concatenate([*parities, np.zeros(0, np.int64)]))),
            })

    found = texts.mapInArrow(profile, "id long, n long, digest binary, keys array<long>, parity array<long>")
    return cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))


def with_bits(sets: DataFrame) -> DataFrame:
    """The parity bits as plain columns ``p0, p1, ...``, which a join can compare."""
    return sets.select(*[c for c in sets.columns if c != "parity"], *[F.get("parity", F.lit(i)).alias(f"p{i}") for i in range(PARITY_WORDS)])


def may_link(percent: int) -> Column:
    """Whether sizes and parity bits leave it open that sets ``a`` and ``b`` are similar enough."""
    counts = [F.bit_count(F.col(f"p{i}_a").bitwiseXOR(F.col(f"p{i}_b"))) for i in range(PARITY_WORDS)]
    differ = sum(counts[1:], counts[0])
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & ((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def compared(pairs: DataFrame, texts: DataFrame, k: int, form: Callable[[np.ndarray], np.ndarray], similar: Callable[[np.ndarray, np.ndarray, int], bool]) -> DataFrame:
    """The pairs ``a, b`` for which ``similar`` holds on the ``form`` of both sets and the sum of their sizes.

    Only texts in these pairs are hashed again; a filter of fixed size finds nearly only these, and the joins are exact.
    """
    slots = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.pmod("id", F.lit(FILTER_BITS)).alias("slot"))
    slots = slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toArrow()
    present = np.zeros(FILTER_BITS // 32, np.int64)
    present[slots.column("word").to_numpy()] = slots.column("bits").to_numpy()
    present = texts.sparkSession.sparkContext.broadcast(present.astype(np.uint32))

    def formed(batches):
        for batch in batches:
            slot = batch.column("id").to_numpy() % FILTER_BITS
            batch = batch.filter(pa.array((present.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1))
            found = [(i, len(s), form(s).tobytes()) for i, s in _sets(batch, k)]
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array([i for i, _, _ in found], pa.int64())),
                "n": pa.array([n for _, n, _ in found], pa.int64()),
                "set": pa.array([s for _, _, s in found], pa.binary()),
            })

    def compare(batches):
        for batch in batches:
            sides = zip(batch.column("set_a"), batch.column("set_b"), batch.column("both").to_pylist())
            keep = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), both) for a, b, both in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = cut_lineage(texts.mapInArrow(formed, "id long, n long, set binary"))
    side = lambda name: sets.select(*[F.col(c).alias(f"{c}_{name}") for c in sets.columns])
    full = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))
    return cut_lineage(full.select("a", "b", "set_a", "set_b", (F.col("n_a") + F.col("n_b")).alias("both")).mapInArrow(compare, "a long, b long"))


def verified(pairs: DataFrame, known: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough, by comparing the whole sets.

    Sizes and parity bits first rule out most pairs: the sets differ in at least as many members as parities. More parity bits
    rule out most of the others, so whole sets, which are larger than their texts, are kept for few texts besides similar ones.
    """
    bits = with_bits(known.select("id", "n", "parity"))
    side = lambda name: bits.select(*[F.col(c).alias(f"{c}_{name}") for c in bits.columns])
    likely = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b")).where(may_link(percent))
    likely = cut_lineage(likely.select("a", "b").distinct())

    def may_be_similar(a, b, both):
        return (100 + percent) * int(np.bitwise_count(a ^ b).sum()) <= (100 - percent) * both

    def are_similar(a, b, both):
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= percent * (both - common)

    likely = compared(likely, texts, k, lambda s: parity(s, WIDE_PARITY_WORDS), may_be_similar)
    return compared(likely.distinct(), texts, k, lambda s: s, are_similar)


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``doc_id, n_shingles, component_id``, one per document.

    Two documents are linked when the Jaccard similarity of their sets of ``k``-word shingles is at least ``percent`` %
    (more than 50). A component is named by its smallest key. A text of fewer than ``k`` words is one shingle; texts without
    words, and null ones, are linked with nothing. Rows without a key are left out; rows that share a key count as one
    node. An empty table gives an empty result.
    """
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text")).where("id is not null")
    known = profiles(texts, k, percent)
    classes = cut_lineage(known.where("n > 0").groupBy(F.col("digest").alias("class")).agg(F.min(F.struct("id", "row")).alias("first")))
    # Index keys are the bulk of what is known. Rows whose set another one stands for are dropped where they lie.
    copies = known.join(classes, F.col("digest") == F.col("class")).where("row <> first.row").select("row")
    firsts = without_keys(known.where("n > 0"), "row", copies).select("id", "n", "keys", "parity")
    same_key = Window.partitionBy("index_key")
    postings = firsts.select("id", F.explode("keys").alias("index_key"))
    shared = cut_lineage(postings.select("index_key", "id", F.min("id").over(same_key).alias("least"), F.max("id").over(same_key).alias("most")).where("least < most").drop("most"))
    links = verified(shared.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct(), firsts, texts, k, percent)

    # Keys whose texts are not all connected yet: the other pairs that they hold, between different groups.
    names = connected(links)
    open_rows = shared.select("index_key", "id").join(with_bits(firsts.select(F.col("id").alias("set_id"), "n", "parity")), F.col("id") == F.col("set_id"))
    open_rows = open_rows.join(names, F.col("id") == F.col("node"), "left").withColumn("name", F.coalesce("component", "id")).drop("set_id", "node", "component")
    open_rows = open_rows.withColumns({"low": F.min("name").over(same_key), "high": F.max("name").over(same_key)}).where("low < high").drop("low", "high")
    side = lambda name: open_rows.select(*[F.col(c).alias(f"{c}_{name}") for c in open_rows.columns])
    rest = side("a").join(side("b"), (F.col("index_key_a") == F.col("index_key_b")) & (F.col("name_a") < F.col("name_b")) & may_link(percent))
    more = verified(rest.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), firsts, texts, k, percent)
    names = connected(links.unionAll(more))

    classes = classes.join(names, F.col("first.id") == F.col("node"), "left").select("class", F.coalesce("component", "first.id").alias("name"))
    return known.select("id", "n", "digest").join(classes, F.col("digest") == F.col("class"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("name", "id").alias("component_id"),
    )


def without_copies(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents without those that another one of their group stands for; the smallest key of a group stays."""
    return without_keys(docs, key, groups.where("component_id <> doc_id").select("doc_id"))
