"""Groups the spelling variants of words: a word, the words one edit away, and the common form it stands for.

One edit changes few letter counts, so two near words have count vectors at a
squared distance of 2 at most.  The vocabulary is dealt into blocks by length
and by how many letters of three classes a word has; an edit leads to the same
or an adjacent block only.  Matrix products of the count vectors of adjacent
blocks give all squared distances at once, and the few close pairs are compared
letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
COMMON_TIMES = 10
BLOCK_CHARS = 2_000_000
TILE_CELLS = 1 << 21
_CLASSES = ("aest", "inorh")  # each about a third of the letters of running text; all others are the last third
_BUCKETS = 32
_MEMBER = "key string, part int, base boolean, word string, n long"
_NEAR = "word string, n_near long, form string, form_n long"


def word_counts(docs: DataFrame, min_length: int = 7, text_col: str = "text") -> DataFrame:
    """(word, n): how often every run of at least ``min_length`` letters occurs; only A-Z are lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch[0]:
                seen.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > 500_000:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(docs[text_col]).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _members(words: DataFrame) -> DataFrame:
    """Every word in its own block and in those of shorter or lower-sorted blocks that an edit can lead to."""
    word = F.col("word")
    size = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in _CLASSES]
    size.append(F.length(word) - size[0] - size[1])
    kinds = range(len(size))

    def block(*change: int):
        return F.concat_ws(",", *(size[k] + change[k] for k in kinds))

    moves = [[(k == to) - (k == of) for k in kinds] for of, to in permutations(kinds, 2) if of < to]
    keys = [block(0, 0, 0), *(block(*move) for move in moves), *(block(*(-(k == of) for k in kinds)) for of in kinds)]
    own = words.groupBy(keys[0].alias("key")).agg(F.sum(F.length("word")).alias("chars"))
    # At most one row for every BLOCK_CHARS characters of the vocabulary.
    large = own.where(F.col("chars") > BLOCK_CHARS).select("key", F.ceil(F.col("chars") / BLOCK_CHARS).cast("int").alias("parts"))
    members = words.select("word", "n", F.posexplode(F.array(*keys)).alias("place", "key"))
    members = members.join(F.broadcast(large), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    mine = (F.col("place") == 0) & (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part"))
    return members.select("key", "part", mine.alias("base"), (F.col("place") == 0).alias("inside"), "word", "n")


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    rows, places = np.nonzero(codes)
    cells = rows * _BUCKETS + codes[rows, places] % _BUCKETS
    return np.bincount(cells, minlength=len(codes) * _BUCKETS).reshape(-1, _BUCKETS).astype(float)


def close_pairs(base: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two sets of letter counts at a squared distance of 2 at most.

    Rows are grouped by a few sums of their counts, and only groups at most that far apart are multiplied.
    """
    sums = np.arange(_BUCKETS)[:, None] % 7 == np.arange(7)
    groups = []
    for counts in (base, other):
        kind, group = np.unique(counts @ sums, axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        groups.append((kind, order, np.searchsorted(group.ravel()[order], np.arange(len(kind) + 1))))
    (kinds, order, start), (other_kinds, other_order, other_start) = groups
    # With these columns a product of two rows is their squared distance.
    one, squares = np.ones((len(base), 1)), (base * base).sum(1, keepdims=True)
    left = np.hstack([-2 * base, one, squares])[order]
    right = np.hstack([other, (other * other).sum(1, keepdims=True), np.ones((len(other), 1))])[other_order]
    if max(left.max(initial=0), right.max(initial=0)) < 1 << 20:
        left, right = left.astype(np.float32), right.astype(np.float32)
    for g, kind in enumerate(kinds):
        adjacent = np.flatnonzero(((other_kinds - kind) ** 2).sum(1) <= 2)
        if not len(adjacent):
            continue
        columns = np.concatenate([np.arange(other_start[k], other_start[k + 1]) for k in adjacent])
        step = max(1, TILE_CELLS // len(columns))
        for at in range(start[g], start[g + 1], step):
            stop = min(at + step, start[g + 1])
            a, b = np.nonzero(left[at:stop] @ right[columns].T < 2.5)
            yield order[a + at], other_order[columns[b]]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letter codes differ by exactly one replaced letter or, if ``long`` is wider, one inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return head + tail >= short.shape[1]


def _near_in_block(table: pa.Table) -> pa.Table:
    """Near words of a block's own words, counted and with the commonest one, for both words of each pair."""
    table = table.sort_by("word")
    words, n = np.array(table["word"].to_pylist()), table["n"].to_numpy()
    base, inside = table["base"].to_numpy(), table["inside"].to_numpy()
    codes = words.view(np.uint32).reshape(len(words), -1)
    length = np.char.str_len(words)
    counts = _letter_counts(codes)
    mine = np.flatnonzero(base)
    pairs = [np.zeros((2, 0), np.int64)]
    for size in np.unique(length) if len(mine) else ():
        others, own = np.flatnonzero(length == size), length[mine[0]]
        for a, b in close_pairs(counts[mine], counts[others]):
            a, b = mine[a], others[b]
            once = ~inside[b] | (a < b)  # two words of one block meet twice
            a, b = a[once], b[once]
            step = max(1, (TILE_CELLS << 2) // int(size))
            for at in range(0, len(a), step):
                x, y = a[at : at + step], b[at : at + step]
                near = one_edit_apart(codes[x, :own], codes[y, :size])
                pairs.append(np.stack([x[near], y[near]]))
    a, b = np.concatenate(pairs, 1)
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    found, first, count = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    return pa.table({"word": pa.array(words[found], pa.string()), "n_near": count, "form": pa.array(words[best], pa.string()),
                     "form_n": n[best]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): for every word that has words one edit away, their number and the commonest.

    Equally common ones are taken in order of their code points.
    """
    found = _members(words).groupBy("key", "part").applyInArrow(_near_in_block, _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of ``forms`` (word, form).

    Every round doubles the steps taken.  A form is ten times as common as its word, so there are 18 steps at most.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(reached.join(ahead, "root", "left").select("word", "root", "further"), "spelling_variants")
        reached = further.select("word", F.coalesce("further", "root").alias("root"))
        if further.where(F.col("further").isNotNull()).isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    Words are runs of at least ``min_length`` letters, lower-cased in A-Z, that occur ``min_count`` times or more.
    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter.  ``form`` is the commonest of
    them if it is ten times as common as the word, else null, and ``root`` is where following the forms ends.

    Null texts hold no words, repeated rows count each time, texts are read whole, and other columns are ignored.  Tables
    without words give no rows.
    """
    words = stored(word_counts(docs, min_length, text_col).where(F.col("n") >= min_count), "spelling_variants")
    near = stored(near_words(words), "spelling_variants")
    common = F.col("form_n") >= COMMON_TIMES * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
