"""Grouping of spelling variants by a bit-sliced position index.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  For every position and letter the index has a bitset over the
vocabulary: the words with that letter there.  A word walks through it letter by
letter and keeps three bitsets: the words that agree so far, those that differ
by one replaced letter, and those that have one letter more and so agree with
the position after.  A step is a few operations on machine words, each of which
serves 64 words of the vocabulary and, in numpy, many searching words.

One index over a large vocabulary would take time in proportion to its square.
But near words agree on all letters of their first or of their second half, so
words are dealt out by the hash of either half, and each part has an index of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import groups_of
from tidemark.session import stage

#: Letters that one index should hold.
PART_LETTERS = 1 << 14

_AT_ONCE = 512


def one_edit_pairs(letters: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that are one edit apart, by their rows.

    Rows of ``letters`` are words of ``length`` code points or one more, ended
    by a zero if shorter; ``sizes`` has their lengths.  The first of a pair has
    ``length`` letters, the second has as many or one more, so pairs of equal
    length come in both directions."""
    n, width = letters.shape
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(n, width)
    slots = np.arange(width) * len(alphabet)
    inside = np.arange(width) < sizes[:, None]
    known, row = np.unique((slots + codes)[inside], return_inverse=True)
    columns = -(-n // 64) * 64

    def bitsets(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)

    flags = np.zeros((len(known) + 1, columns), dtype=bool)
    flags[row, np.nonzero(inside)[0]] = True
    index = bitsets(flags)
    ends = np.zeros((2, columns), dtype=bool)
    ends[0, :n], ends[1, :n] = sizes == length, sizes == length + 1
    same, more = bitsets(ends)

    def lookup(key: np.ndarray) -> np.ndarray:
        """The bitset's row; the last one is empty."""
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        return np.where(known[at] == key, at, len(known))

    one, two = [], []
    asks = np.flatnonzero(sizes == length)
    for some in np.split(asks, range(_AT_ONCE, len(asks), _AT_ONCE)):
        here = lookup(slots[:length] + codes[some, :length])
        after = lookup(slots[1:length + 1] + codes[some, :length])
        equal = np.full((len(some), columns // 64), ~np.uint64(0))
        replaced, longer = np.zeros_like(equal), equal.copy()
        for i in range(length):
            agree = index[here[:, i]]
            replaced = (replaced & agree) | (equal & ~agree)
            equal &= agree
            longer = (longer & index[after[:, i]]) | equal
        found = (replaced & same) | (longer & more)
        asking, word = np.nonzero(found)
        bits = np.unpackbits(found[asking, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, bit = np.nonzero(bits)
        one.append(some[asking[hit]])
        two.append(word[hit] * 64 + bit)
    return np.concatenate(one), np.concatenate(two)


def _nearest(group: pa.Table) -> pa.RecordBatch | None:
    """For each word of a part its number of near words that share its half,
    and the most frequent of them."""
    length, by_end, low, high = (group.column(name)[0].as_py() for name in ("length", "by_end", "low", "high"))
    words = group.column("word").to_pylist()
    sizes = np.array([len(word) for word in words])
    letters = np.zeros((len(words), length + 1), dtype=np.uint32)
    letters[np.arange(length + 1) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    one, two = one_edit_pairs(letters, sizes, length)
    half, block = group.column("half").to_numpy(), group.column("block").to_numpy()
    keep = half[one] == half[two]
    if by_end:
        # Words that agree at the beginning as well have met there.
        keep &= (letters[one, :length // 2] != letters[two, :length // 2]).any(axis=1)
    if low != high:
        keep &= block[one] != block[two]
    one, two = one[keep], two[keep]
    if not len(one):
        return None
    longer = sizes[two] > length
    one, two = np.append(one, two[longer]), np.append(two, one[longer])
    n, place = group.column("n").to_numpy(), np.empty(len(words), dtype=np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[two], -n[two], one))
    own, first, near = np.unique(one[order], return_index=True, return_counts=True)
    best = two[order][first]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in own]), pa.array(near), pa.array([words[i] for i in best]), pa.array(n[best])],
        names=["word", "near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one edit away from each, and the most frequent of
    them.  ``words`` has distinct values of ``word`` with their number ``n``.

    The result has ``word``, ``n_near``, ``form`` (ties go to the first in
    code-point order) and ``form_n``, for words with near ones."""
    size = F.length("word")
    least = words.agg(F.min(size)).first()[0] or 0
    # A pair is sought under the length of its shorter word.
    length = F.explode(F.filter(F.array(size, size - 1), lambda n: n >= least))
    begin = F.floor(F.col("length") / 2).cast("int")
    halves = F.inline(F.array(
        F.struct(F.lit(False).alias("by_end"), F.xxhash64(F.substring("word", F.lit(1), begin)).alias("half")),
        F.struct(F.lit(True).alias("by_end"), F.xxhash64(F.expr("right(word, length - length div 2)")).alias("half"))))
    counts = stage(words.select(length.alias("length")).groupBy("length").count()
                   .select("length", F.ceil(F.col("count") * (F.col("length") + 1) / PART_LETTERS).alias("parts")))
    met = (words.select("word", "n", length.alias("length")).join(counts, "length")
           .select("word", "n", "length", "parts", halves)
           .withColumn("part", F.pmod("half", "parts")).drop("parts"))
    # A half that very many words share makes its part too large; it is cut into
    # blocks, and each pair of blocks is searched on its own.
    group = ["length", "by_end", "part"]
    blocks = stage(met.groupBy(*group).count().where("count > 1").select(
        *group, F.ceil(F.col("count") * (F.col("length") + 1) / (4 * PART_LETTERS)).alias("blocks")))
    group += ["low", "high"]
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (met.join(blocks, group[:3]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*group[:3], F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "half", "word", "n")
             .repartition(n, *group).sortWithinPartitions(*group))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in groups_of(batches, tuple(group)):
            found = _nearest(part.combine_chunks())
            if found:
                yield found

    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (pairs.mapInArrow(search, "word string, near long, form string, form_n long")
            .groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``.  Each
    round doubles the steps that a row has taken."""
    links = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stage(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def group_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Group the spelling variants among all ``word`` rows.

    Words of at least ``least_letters`` code points that occur at least
    ``least_count`` times take part.  A word's ``form`` is the most frequent of
    its near words if that occurs at least ``times`` as often, else null;
    ``root`` is the last form that follows.  The result has a row per word:
    ``word``, ``form``, ``root``, its number ``n``, ``n_near`` (its near words)
    and ``form_n``.  Null words are left out, case and accents count, and an
    empty table gives no rows.
    """
    known = stage(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count))
    near = near_words(known)
    joined = stage(known.join(near, "word", "left").withColumn("holds", F.col("form_n") >= times * F.col("n")))
    roots = _last_forms(joined.where("holds"))
    return joined.join(roots, "word", "left").select(
        "word", F.when(F.col("holds"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("holds"), F.col("form_n")).alias("form_n"))
