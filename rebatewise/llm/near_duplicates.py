"""Groups of near-duplicate documents: an exact Jaccard join of 5-word shingle sets.

Two documents link when their sets share at least 75% of their union.  Linked
sets then differ in few shingles, so if the universe of shingles is divided
into enough segments, at least one segment must be equal in both (pigeonhole):

* The size band of a set fixes the number of segments.  A set whose partners
  can reach the next band is also indexed there.
* A set may differ from a partner in D shingles at most, so D + 1 of its
  segments suffice.  Each set takes its cheapest: segments that hold a rare
  shingle come before those made of frequent ones (boilerplate, shared
  passages).  The cost of a segment depends on its content alone, so equal
  segments are chosen alike by both sides.
* A set with too few segments in use also indexes every segment without one of
  its shingles (the one-deletion neighbourhood), which finds segments that
  differ by one; where even that is too little, it indexes each shingle alone.

Sets that share a segment are verified exactly.  First each set is compared
only with the centre of its segment, the set that shares most with others.
This connects groups of thousands of near copies without comparing all pairs.
What is still unconnected is then compared pair by pair, so no link between
groups is lost.  Two bounds, which never exclude a link, spare most of these
pairs: the shingles that a set shares with no other open set, and a sketch of
two bits or more a shingle that tells in how many shingles two sets differ at
least.  So sets that have only a passage in common, or too many edits each, are
not read again to be compared.

Texts are lower-cased in A-Z.  A document with fewer than five words has its
word sequence as its only shingle; one without words links to nothing.  Rows
that repeat a document id count as one document with the links of all its
texts.  Rows without an id link to nothing.  Extra columns are ignored.

Texts count as equal if two independent 64-bit hashes of their shingle sets
are.  The first alone stands for a text in the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.hashing import as_long, mix, shingle_sets, slices
from rebatewise.llm.memory import tidy
from rebatewise.llm.tables import read, stored
from rebatewise.operators.graph import connected_components

# A link needs 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
BAND_RATIO = 8
FREQUENT_SHINGLES = 1_000_000
PARITY_WORDS = 8
OWN_PARTS = 4
# How many texts an indexing task remembers, to index copies once.
REMEMBERED_TEXTS = 200_000
CHECK_SALT = 0x9E3779B97F4A7C15


def _text_keys(hashes: np.ndarray, first: np.ndarray, salt: int = 0) -> np.ndarray:
    """One hash for each whole set; each ``salt`` gives another one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, set_check, parity) per row, and (shingle, n_docs) of those that different texts of a batch share."""

    @tidy
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_key", "set_check", "parity", "shingle", "n_docs"]
        for batch in batches:
            sizes, keys, checks, sketches, every = [], [], [], [], []
            for _, raw, ends in slices(batch.column(1)):
                hashes, first = shingle_sets(raw, ends)
                sizes.append(np.diff(first))
                keys.append(_text_keys(hashes, first))
                checks.append(_text_keys(hashes, first, CHECK_SALT))
                bits, start = parities(hashes, first)
                sketches.append(pa.ListArray.from_arrays(pa.array(start, pa.int32()), as_long(bits)))
                every.append(hashes)
            none = pa.nulls(batch.num_rows, pa.int64())
            rows = [batch.column(0).cast(pa.int64()), pa.array(np.concatenate(sizes))]
            rows += [as_long(np.concatenate(keys)), as_long(np.concatenate(checks))]
            yield pa.RecordBatch.from_arrays([*rows, pa.concat_arrays(sketches), none, none], names)
            # Copies of a text say nothing about how common its shingles are, so only the first one counts.
            _, distinct = np.unique(np.concatenate(keys), return_index=True)
            first_copy = np.isin(np.arange(batch.num_rows), distinct)
            ordered = np.sort(np.concatenate(every)[np.repeat(first_copy, np.concatenate(sizes))])
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
            counts = np.diff([*starts, len(ordered)]) if len(starts) else starts
            repeated = counts > 1
            none = pa.nulls(int(repeated.sum()), pa.int64())
            no_list = pa.nulls(len(none), pa.list_(pa.int64()))
            rows = [none, none, none, none, no_list, as_long(ordered[starts[repeated]]), pa.array(counts[repeated])]
            yield pa.RecordBatch.from_arrays(rows, names)

    columns = "doc_id long, n_shingles long, set_key long, set_check long, parity array<long>, shingle long, n_docs long"
    return docs.mapInArrow(profile, columns)


def _frequent(profiles: DataFrame) -> np.ndarray:
    """The most frequent shingles of the corpus in ascending order, a table of bounded size that only sets costs."""
    counts = profiles.where("shingle is not null").groupBy("shingle").agg(F.sum("n_docs").alias("n"))
    # As Arrow, the table is selected by a task and arrives as 8 bytes a shingle.
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toArrow()
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def _is_frequent(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(hashes), bool)
    return frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes


def _neighbourhood(shingles: np.ndarray, segment: np.ndarray, content: np.ndarray, needed: int) -> list[np.ndarray]:
    """Signatures of a set with too few segments: all segments, and each without one of its shingles."""
    held, index, size = np.unique(segment, return_inverse=True, return_counts=True)
    signatures = [mix(content)]
    signatures.append(mix(content[index] - mix(shingles))[size[index] > 1])
    if len(held) + (size > 1).sum() < needed:
        signatures.append(mix(shingles + np.uint64(1)))
    return signatures


def signatures(hashes: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signature, row) for shingle sets, such that any two that link share a signature."""
    size = np.diff(first)
    band = np.zeros(len(size), np.int64)
    while (more := size >= BAND_RATIO ** (band + 1)).any():
        band += more
    reaches = 100 * size >= SIMILARITY * BAND_RATIO ** (band + 1)
    found = [_band_signatures(hashes, first, np.where(size > 0, band, -1), frequent)]
    if reaches.any():
        found.append(_band_signatures(hashes, first, np.where(reaches, band + 1, -1), frequent))
    return np.concatenate([s for s, _ in found]), np.concatenate([r for _, r in found])


def _band_signatures(hashes: np.ndarray, first: np.ndarray, band: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each row within ``band``; rows with band -1 have none."""
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    kept = band[row] >= 0
    hashes, row = hashes[kept], row[kept]
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = np.maximum(BAND_RATIO ** (band + 1) // 2, 1).astype(np.uint64)
    # Shingles are sorted, so a segment is a range of them.
    segment = ((hashes >> np.uint64(32)) * count[row]) >> np.uint64(32)
    new = np.ones(len(hashes), bool)
    new[1:] = (row[1:] != row[:-1]) | (segment[1:] != segment[:-1])
    starts = np.flatnonzero(new)
    owner = row[starts]
    place = mix(segment[starts] * np.uint64(64) + band[owner].astype(np.uint64))
    content = np.add.reduceat(mix(hashes), starts) + place
    common = np.logical_and.reduceat(_is_frequent(hashes, frequent), starts)
    signature = mix(content)
    # A partner differs in a third of the set at most.
    needed = (100 - SIMILARITY) * size // SIMILARITY + 1
    segments = np.bincount(owner, minlength=len(size))
    order = np.argsort(signature)
    order = order[np.argsort((owner[order] * 2 + common[order]).astype(np.uint32), kind="stable")]
    begins = np.concatenate([[0], np.cumsum(segments)])
    rank = np.arange(len(order)) - begins[owner[order]]
    enough = segments >= needed
    chosen = order[(rank < needed[owner[order]]) & enough[owner[order]]]
    found, rows = [signature[chosen]], [owner[chosen]]
    for r in np.flatnonzero(~enough & (segments > 0)):
        low, high = np.searchsorted(row, (r, r + 1))
        own = slice(begins[r], begins[r + 1])
        more = np.concatenate(_neighbourhood(hashes[low:high], segment[low:high], content[own], needed[r]))
        found.append(more)
        rows.append(np.full(len(more), r))
    return np.concatenate(found), np.concatenate(rows)


def _signature_rows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(signature, set_key) of every text; copies that meet in a task are indexed once."""

    @tidy
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, raw, ends in slices(batch.column(0)):
                hashes, first = shingle_sets(raw, ends)
                keys, size = _text_keys(hashes, first), np.diff(first)
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= [key not in seen for key in keys.tolist()]
                # A forgotten text is only indexed again.
                if len(seen) > REMEMBERED_TEXTS:
                    seen.clear()
                seen.update(keys[new].tolist())
                first = np.concatenate([np.zeros(1, np.int64), np.cumsum(size[new])])
                signature, row = signatures(hashes[np.repeat(new, size)], first, frequent)
                yield pa.RecordBatch.from_arrays([as_long(signature), as_long(keys[new][row])], ["signature", "set_key"])

    return docs.select("text").mapInArrow(index, "signature long, set_key long")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The (src, dst) of ``pairs`` whose texts link."""
    # Written first, so that Spark knows their size when it plans the joins and moves no text that has no partner.
    pairs = stored(pairs, "near_duplicates")
    paired = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    docs = docs.join(paired, "doc_id", "left_semi")
    text = docs.select(F.col("doc_id").alias("src"), F.col("text").alias("src_text"))
    other = docs.select(F.col("doc_id").alias("dst"), F.col("text").alias("dst_text"))

    @tidy
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                yield part.select(["src", "dst"]).filter(pa.array(_links(part.column("src_text"), part.column("dst_text"))))

    return pairs.join(text, "src").join(other, "dst").mapInArrow(verify, "src long, dst long")


def _links(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Whether the texts of each row link."""
    sizes, shared = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    sets = []
    for texts in (left, right):
        parts = [(base, *shingle_sets(raw, ends)) for base, raw, ends in slices(texts, 1 << 40)]
        sizes += np.concatenate([np.diff(first) for _, _, first in parts])
        rows = np.concatenate([base + np.repeat(np.arange(len(first) - 1), np.diff(first)) for base, _, first in parts])
        sets.append(mix(np.concatenate([h for _, h, _ in parts]) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        owner = rows
    both = np.isin(sets[1], sets[0])
    shared += np.bincount(owner[both], minlength=len(left))
    return (shared > 0) & (100 * shared >= SIMILARITY * (sizes - shared))


def _own_shingles(texts: DataFrame) -> DataFrame:
    """(own_key, own): how many shingles, at least, each set of ``texts`` shares with none of the others.

    Only shingles in one of ``OWN_PARTS`` parts of the hash range are counted: a lower bound is enough to rule a link out.
    """

    @tidy
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, ends in slices(batch.column(0)):
                hashes, first = shingle_sets(raw, ends)
                keys = np.repeat(_text_keys(hashes, first), np.diff(first))
                counted = hashes % np.uint64(OWN_PARTS) == 0
                yield pa.RecordBatch.from_arrays([as_long(keys[counted]), as_long(hashes[counted])], ["set_key", "shingle"])

    rows = texts.mapInArrow(explode, "set_key long, shingle long")
    alone = rows.groupBy("shingle").agg(F.min("set_key").alias("own_key"), F.max("set_key").alias("last"))
    return alone.where("own_key = last").groupBy("own_key").agg(F.count(F.lit(1)).alias("own"))


def parities(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, start of each row among them): at least two bits a shingle, each set if an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    size = np.diff(first)
    length = np.full(len(size), PARITY_WORDS, np.int64)
    while (short := length * 32 < size).any():
        length[short] *= 2
    start = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
    row = np.repeat(np.arange(len(size)), size)
    words = np.zeros(start[-1], np.uint64)
    place = start[row] + (hashes & (length[row] - 1).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(words, place, np.uint64(1) << (hashes >> np.uint64(58)))
    return words, start


def short_parity(parity: Column) -> Column:
    """``parity`` folded to ``PARITY_WORDS`` words, which still differ in no more bits than the sets in shingles."""

    def fold(_: Column, i: Column) -> Column:
        every = F.filter(parity, lambda _, j: j % PARITY_WORDS == i)
        return F.aggregate(every, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))

    return F.transform(F.slice(parity, 1, PARITY_WORDS), fold)


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two parities differ; one of double length is folded first."""

    def folded(x: Column, other: Column) -> Column:
        n = F.size(other)
        halves = F.zip_with(F.slice(x, F.lit(1), n), F.slice(x, n + 1, n), lambda low, high: low.bitwiseXOR(high))
        return F.when(F.size(x) > n, halves).otherwise(x)

    def differing(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y))

    every = F.aggregate(F.zip_with(folded(a, b), folded(b, a), differing), F.lit(0), lambda total, n: total + n)
    # Most parities are short, and plain expressions are many times faster than functions over arrays.
    short = sum((differing(F.get(a, F.lit(i)), F.get(b, F.lit(i))) for i in range(1, PARITY_WORDS)), differing(F.get(a, F.lit(0)), F.get(b, F.lit(0))))
    return F.when(F.size(a) + F.size(b) == 2 * PARITY_WORDS, short).otherwise(every)


def may_link(a: str, b: str) -> Column:
    """Whether the sizes and parities of two sets, in columns with these prefixes, leave room for a link."""
    m, n = F.col(f"{a}_size"), F.col(f"{b}_size")
    differing = differing_bits(F.col(f"{a}_parity"), F.col(f"{b}_parity"))
    close = 100 * F.least(m, n) >= SIMILARITY * F.greatest(m, n)
    return close & ((100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (m + n))


def _groups(edges: DataFrame) -> DataFrame:
    return stored(connected_components(edges), "near_duplicates")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row; the component is the smallest id that links lead to."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(_profiles(docs), "near_duplicates")
    rows = profiles.where("shingle is null").drop("shingle", "n_docs")
    known = rows.where("n_shingles > 0 and doc_id is not null")
    sets = known.groupBy("set_key", "set_check").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("parity").alias("parity")
    )
    # Both sides of the join read one shuffle of the index.  The signatures that several texts have are few; shuffled
    # again, they can be broadcast if small, and adaptive execution can split a frequent signature if not.
    indexed = _signature_rows(docs.where("doc_id is not null"), _frequent(profiles)).repartition("signature")
    found = indexed.groupBy("signature").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count(F.lit(1)).alias("n"))
    found = found.where("low < high").select("signature", "n").repartition("signature")
    shared = stored(indexed.join(found, "signature").select("signature", "set_key", "n").distinct(), "near_duplicates")
    weights = shared.groupBy("set_key").agg(F.sum("n").alias("weight"))
    centres = shared.join(weights, "set_key").groupBy("signature").agg(F.max(F.struct("weight", "set_key")).alias("centre"))

    def by_id(pairs: DataFrame) -> DataFrame:
        """Pairs of set keys as ordered pairs of document ids, without those whose sizes or parities rule a link out."""
        for key, side in (("a", "left"), ("b", "right")):
            pairs = pairs.join(sets.select(F.col("set_key").alias(key), *(F.col(c).alias(f"{side}_{c}") for c in ("first_id", "size", "parity"))), key)
        pairs = pairs.where(may_link("left", "right"))
        src, dst = F.least("left_first_id", "right_first_id"), F.greatest("left_first_id", "right_first_id")
        return pairs.select(src.alias("src"), dst.alias("dst")).where("src < dst").distinct()

    copies = known.join(sets, ["set_key", "set_check"]).where("doc_id > first_id").select(F.col("first_id").alias("src"), F.col("doc_id").alias("dst"))
    nearest = shared.join(centres, "signature").select(F.col("centre.set_key").alias("a"), F.col("set_key").alias("b")).distinct()
    groups = _groups(copies.unionByName(_verified(by_id(nearest), docs)))
    # Sets that share a signature but are not connected yet.
    placed = sets.join(groups, sets["first_id"] == groups["vertex"], "left").select(
        "set_key", "size", "first_id", F.coalesce("component", "first_id").alias("component")
    )
    members = shared.select("signature", "set_key").join(placed, "set_key")
    mixed = members.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_sets = stored(members.join(mixed.where("low < high").select("signature"), "signature"), "near_duplicates")
    texts = docs.join(open_sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id").select("text")
    own = _own_shingles(texts)
    # Two sets can differ in (size + other size) * (100 - S) / (100 + S) shingles; their own ones are among these.
    room = (100 - SIMILARITY) * F.col("size") - (100 + SIMILARITY) * F.coalesce("own", F.lit(0))
    open_sets = open_sets.join(own, open_sets["set_key"] == own["own_key"], "left").withColumn("room", room)
    # The short form is compared for every pair in a segment, the full one for each remaining pair once.
    parity = sets.select(F.col("set_key").alias("parity_key"), short_parity(F.col("parity")).alias("parity"))
    open_sets = stored(open_sets.join(parity, open_sets["set_key"] == parity["parity_key"]), "near_duplicates")
    # Of two sets that may link, at least one has room left by itself.
    columns = ("set_key", "component", "size", "room", "parity")
    left = open_sets.where("room >= 0").select("signature", *(F.col(c).alias(f"left_{c}") for c in columns))
    right = open_sets.select("signature", *(F.col(c).alias(f"right_{c}") for c in columns))
    apart = left.join(right, "signature").where(
        "left_component != right_component and left_room + right_room >= 0 and (left_set_key < right_set_key or right_room < 0)"
    )
    apart = apart.where(may_link("left", "right")).select(F.col("left_set_key").alias("a"), F.col("right_set_key").alias("b")).distinct()
    late = stored(_verified(by_id(apart), docs), "near_duplicates")
    if not late.isEmpty():
        groups = _groups(groups.select(F.col("component").alias("src"), F.col("vertex").alias("dst")).unionByName(late))
    component = F.coalesce("component", "doc_id").alias("component_id")
    return rows.join(groups, rows["doc_id"] == groups["vertex"], "left").select("doc_id", "n_shingles", component)


def one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs``, that with the smallest id, with its columns unchanged.

    Rows that share an id or have none are told apart by their texts: they are grouped like all others, rank after
    rows with an id of their own, and of those with equal id and text one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    unclear = rows.groupBy(F.col("id").alias("unclear_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 or unclear_id is null")
    # Written first, so that Spark knows how few they are and moves no text to find them.
    unclear = stored(unclear, "near_duplicates")
    by_text = F.shiftrightunsigned(F.xxhash64("id", "text"), 2) + F.lit(1 << 62)
    keyed = rows.join(unclear, rows["id"].eqNullSafe(unclear["unclear_id"]), "left").select(
        "row", "text", F.when(F.col("n").isNull(), F.col("id")).otherwise(by_text).alias("doc_id"), F.col("n").isNull().alias("is_clear")
    )
    later = near_duplicate_groups(keyed).where("component_id < doc_id").select(F.col("doc_id").alias("later_id")).distinct()
    kept = keyed.join(later, F.col("doc_id") == F.col("later_id"), "left_anti")
    others = kept.where("not is_clear").dropDuplicates(["doc_id"])
    return kept.where("is_clear").select("row.*").unionByName(others.select("row.*"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
