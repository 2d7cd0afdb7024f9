"""URL allow and block lists, answered by a cascade of Bloom filters.

A Bloom filter gives no false negatives but some false positives.  A cascade
removes them for a known universe of keys: level 1 encodes the listed keys,
level 2 the other keys of the universe that level 1 lets through, level 3 the
listed keys that level 2 lets through, and so on until a level makes no
mistakes.  Walking the levels then answers exactly for every key of the
universe.  Here the universe is every key that any URL of the table can match,
so the table is judged in one pass without a join.

A rule is a host and a path prefix.  Its key is the two joined, like
``example.org/news/``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stage

#: Rules of a curated web crawl: (host, path prefix, verdict).
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: A filter travels to every task, so the list it encodes has a limit: 20
#: million keys take under 60 MB at the densest level.
MAX_LISTED = 20_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; empty for null and where there is no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as above."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The rules as a table of host, path and verdict."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
            for h, p, v in rules]
    if not rows:
        return spark.range(0).select(*(F.lit("").alias(c) for c in ("host", "path", "verdict")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def _positions(key: Column, level: dict) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level["seed"] + i)), F.lit(level["bits"]))
            for i in range(level["hashes"])]


def _encode(keys: DataFrame, n: int, share: float, seed: int) -> dict:
    """A Bloom filter over the ``n`` keys that lets through about ``share`` of
    other keys.  Its bits are one row of 64-bit words, kept as a table."""
    hashes = max(1, round(-math.log2(share)))
    bits = 64 * max(1, math.ceil(n * hashes / math.log(2) / 64))
    level = {"seed": seed, "hashes": hashes, "bits": bits}
    at = F.explode(F.array(*_positions(F.col("key"), level)))
    words = (keys.select(at.alias("at"))
             .groupBy(F.expr("at div 64").alias("id"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("word")))
    every = keys.sparkSession.range(bits // 64).join(words, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word"))))
    level["table"] = stage(every.agg(ordered.getField("word").alias("words")))
    return level


def _passes(key: Column, words: Column, level: dict) -> Column:
    found = F.lit(True)
    for at in _positions(key, level):
        word = F.get(words, F.floor(at / F.lit(64)).cast("int"))
        found = found & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
    return found


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[dict]:
    """The levels that tell the ``listed`` keys from all others of the
    ``universe``; both tables have one column ``key`` of distinct values.  An
    empty list needs no level."""
    n = listed.count()
    if n == 0:
        return []
    others = universe.join(listed, "key", "left_anti")
    rest = others.count()
    # The first level may let through about as many other keys as are listed;
    # later levels then halve what is left, which keeps their total smallest.
    share = min(0.5, math.sqrt(2) * n / max(rest, 1))
    levels, inside, outside = [], listed, others
    while n:
        level = _encode(inside, n, share, seed=1000 * len(levels))
        levels.append(level)
        wrong = (outside.withColumn("words", level["table"].select("words").scalar())
                 .where(_passes(F.col("key"), F.col("words"), level)).select("key"))
        inside, outside = stage(wrong), inside
        n, share = inside.count(), 0.5
        if len(levels) > 100:
            raise RuntimeError("two keys have equal hashes; change the seeds")
    return levels


def _member(key: Column, levels: list[dict], prefix: str) -> Column:
    """Whether a key of the universe is listed: the first level that rejects
    it decides, and a key that passes all belongs to what the last encodes."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        passes = _passes(key, F.col(f"{prefix}{i}"), levels[i])
        answer = F.when(~passes, F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def _listed_rules(candidates: Column, levels: list[dict], verdict: str, prefix: str) -> Column:
    """The candidates that are keys of the list, with its verdict."""
    listed = F.filter(candidates, lambda c: _member(c["key"], levels, prefix))
    return F.transform(listed, lambda c: F.struct(c["length"], c["host_length"],
                                                  F.lit(verdict).alias("verdict"), c["key"]))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  The result has a row per row of ``pages`` with its id, ``host``,
    ``path``, ``rule`` (the key of the rule, or null) and ``verdict`` (the
    rule's, or ``default`` where none fits).  Null, empty and malformed URLs
    have an empty host and fit no rule.  Of equally long rules the one with the
    longer host wins, and ``block`` wins over ``allow`` for the same key.
    Other columns of ``pages`` are ignored, so their names cannot clash.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    rules = rules.withColumn("key", F.concat("host", "path"))
    # The shapes of the rules, as labels in the host and characters in the
    # path, are all that a URL has to be cut into.
    shapes = [tuple(r) for r in rules.select(F.size(F.split("host", "\\.")), F.length("path"))
              .distinct().collect()]
    keys = [F.when((F.col("host") != "") & (F.length("path") >= p)
                   & (F.size(F.split("host", "\\.")) >= n),
                   F.struct((F.length(suffix) + p).alias("length"), F.length(suffix).alias("host_length"),
                            F.concat(suffix, F.substring("path", 1, p)).alias("key")))
            for n, p in sorted(shapes) for suffix in [F.substring_index("host", ".", -n)]]
    candidates = F.array_compact(F.array(*keys)) if keys else None
    if candidates is None:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    universe = stage(urls.select(F.explode(candidates.getField("key")).alias("key")).distinct())

    judged, fitting = urls.withColumn("candidates", candidates), []
    for verdict in ("allow", "block"):
        listed = stage(rules.where(F.col("verdict") == verdict).select("key").distinct())
        # One row holds a level's bits, so a long list is dealt out to several cascades.
        parts = max(1, math.ceil(listed.count() / MAX_LISTED))
        for part in range(parts):
            own = lambda key: F.pmod(F.xxhash64(key, F.lit(77)), F.lit(parts)) == part
            levels = build_cascade(universe.where(own(F.col("key"))), listed.where(own(F.col("key"))))
            for i, level in enumerate(levels):
                judged = judged.withColumn(f"{verdict}{part}_{i}", level["table"].select("words").scalar())
            if levels:
                here = F.col("candidates") if parts == 1 else F.filter("candidates", lambda c: own(c["key"]))
                fitting.append(_listed_rules(here, levels, verdict, f"{verdict}{part}_"))
    best = F.array_max(F.concat(*fitting))
    return (judged.withColumn("best", best)
            .select(id_col, "host", "path", F.col("best.key").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def filter_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge every crawled page's URL by the crawl rules."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge_urls(pages, rule_table(spark, CRAWL_RULES))
