"""Judging URLs by rules on host and path, with a cascade of Bloom filters.

A rule names a host and the start of a path. The keys of a URL are its host and
parent domains, each with the starts of its path that are as long as some rule's.
The first level of a cascade holds the rules' keys. The next level holds the keys of
the corpus that the first lets through wrongly, the third the rules' keys that the
second holds wrongly, and so on until none is wrong. Every key of the corpus then
gets its exact answer from a few bit tests, with no join against the rules. The
size of the filters follows the number of rules, not that of the URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage, release

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASHES = 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` (A-Z lower-cased) and path up to ``?`` or ``#``; empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host suffix with every start of the path of one of ``lengths`` characters, longest key first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)),
                      lambda p: p.isNotNull())
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.struct(
        (-F.length(s) - F.length(p)).alias("order"), (-F.length(s)).alias("host_order"), F.concat(s, p).alias("key")))))
    return F.transform(F.array_sort(F.array_distinct(keys)), lambda k: k["key"])


class Level:
    """A Bloom filter as an array of 64-bit words that column expressions can test."""

    def __init__(self, keys: DataFrame, count: int, bits_per_key: float, number: int) -> None:
        self.words = max(1, -(-int(count * bits_per_key) // 64))
        self.number = number
        spots = keys.select(F.explode(F.array(*self._spots(F.col("key")))).alias("at"))
        rows = (spots.groupBy(F.expr("at DIV 64").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, CAST(at % 64 AS INT))")).alias("bits")).collect())
        values = [0] * self.words
        for row in rows:
            values[row["word"]] = row["bits"]
        self.array = F.lit(values).cast("array<bigint>")

    def _spots(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(1000 * self.number + i), key), F.lit(self.words * 64)) for i in range(HASHES)]

    def holds(self, key: Column) -> Column:
        tests = [F.getbit(F.get(self.array, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
                 for at in self._spots(key)]
        return reduce(lambda a, b: a & b, tests)


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe`` (tables with a column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside = listed.select("key").distinct()
        outside = universe.join(inside, "key", "left_anti")
        self.levels: list[Level] = []
        while (count := inside.count()) > 0:
            level = Level(inside, count, 16.0, len(self.levels))
            self.levels.append(level)
            wrong = cut_lineage(outside.where(level.holds(F.col("key"))))
            release(outside)
            inside, outside = wrong, inside
        release(inside, outside)

    def holds(self, key: Column) -> Column:
        """True if the key passes an odd number of levels before one that does not hold it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.holds(key), answer).otherwise(F.lit(level.number % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``(host, path, verdict)`` with verdict ``allow`` or ``block``. A rule
    fits its host and all subdomains if the URL's path starts with the rule's. Of the
    rules that fit, the longest (host and path together, then host) decides; if a rule
    is listed with both verdicts, ``block`` does. Without a rule, ``rule`` is null and
    the verdict is ``default``. Null URLs and those without ``://`` have an empty host
    and path, which no rule with a host fits. Columns of the input with these names are replaced.
    """
    listed = cut_lineage(rules.where("host IS NOT NULL AND path IS NOT NULL")
                         .select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict"))
    lengths = sorted(r["n"] for r in listed.select("n").distinct().collect())
    host, path = host_and_path(F.col(url_col))
    split = pages.withColumns({"host": host, "path": path})
    if not lengths:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    universe = cut_lineage(split.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct())
    blocked = Cascade(listed.where("verdict = 'block'"), universe)
    allowed = Cascade(listed.where("verdict = 'allow'"), universe)
    fitting = F.filter(keys, lambda k: blocked.holds(k) | allowed.holds(k))
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    return split.withColumn("rule", F.get(fitting, F.lit(0))).withColumn("verdict", verdict)
