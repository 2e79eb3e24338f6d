"""Allow and block rules for URLs, tested through cascades of Bloom filters.

A rule is a host and a path, such as ``example.com/en/``; the keys of a URL are all
rules that would fit it. The keys of all pages are known, so a filter can be made
exact for them. The first level encodes the listed keys; some other keys pass it by
mistake, and the second level encodes those; it may catch listed keys, which the third
level encodes, and so on until nobody is mistaken. A cascade takes some 1.5 bits per
listed key for each doubling of the keys per listed one, so its size follows from the
list of rules and hardly from the number of pages. Pages are then judged row by row,
without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.store import stored

#: Rules of the default list: (key, verdict).
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.expr(f"substring(`{url}`, nullif(locate('://', `{url}`), 0) + 3)"), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _keys(rules: DataFrame) -> Column:
    """All rules that would fit ``host`` and ``path``, longest first.

    Only as many host labels, path parts and characters are tried as the rules have.
    """
    labels, parts, length = rules.agg(
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))),
        F.max(F.size(F.split("key", "/")) - 1),
        F.max(F.length("key")),
    ).first()
    return F.expr(f"""
        array_sort(array_distinct(flatten(transform(
            filter(transform(sequence(1, {parts or 1}), i -> concat(substring_index(path, '/', i), '/')), p -> startswith(path, p)),
            p -> filter(transform(sequence(1, {labels or 1}), j -> concat(substring_index(host, '.', -j), p)), k -> length(k) <= {length or 0})
        ))), (a, b) -> CASE WHEN length(a) != length(b) THEN length(b) - length(a) WHEN a < b THEN -1 WHEN a > b THEN 1 ELSE 0 END)
    """)


def _places(key: str, level: int, hashes: int, size: int) -> str:
    return f"transform(sequence(1, {hashes}), i -> pmod(xxhash64({level}, i, {key}), {size}L))"


def _holds(bits: str, places: str) -> str:
    return f"forall({places}, b -> getbit({bits}[CAST(b DIV 64 AS INT)], CAST(b % 64 AS INT)) = 1)"


def _filter(keys: DataFrame, level: int, hashes: int, size: int) -> DataFrame:
    """One row with the filter's bits as an array of 64-bit numbers."""
    ones = keys.select(F.explode(F.expr(_places("key", level, hashes, size))).alias("b"))
    ones = ones.select(F.expr("b DIV 64").alias("at"), F.expr("shiftleft(1L, CAST(b % 64 AS INT))").alias("bits"))
    blank = keys.sparkSession.range(size // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("bits"))
    words = ones.union(blank).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return stored(words.agg(F.array_sort(F.collect_list(F.struct("at", "bits"))).alias("words")).select(F.col("words.bits").alias("bits")))


def cascade(keys: DataFrame) -> list[tuple[DataFrame, int, int]]:
    """Filter levels that tell exactly which of the distinct ``key`` rows are ``listed``: bits, hashes and size of each."""
    levels: list[tuple[DataFrame, int, int]] = []
    listed, others = keys.where("listed"), keys.where("NOT listed")
    while n_listed := listed.count():
        n_others = others.count()
        hashes = max(1, math.ceil(math.log2(max(1, n_others) / n_listed)))
        size = 64 * math.ceil(1.45 * hashes * n_listed / 64 + 1)
        level = len(levels)
        levels.append((_filter(listed, level, hashes, size), hashes, size))
        mistaken = others.withColumn("bits", levels[-1][0].scalar()).where(_holds("bits", _places("key", level, hashes, size)))
        listed, others = stored(mistaken.drop("bits")), listed
    return levels


def _listed(levels: Sequence[tuple[DataFrame, int, int]], name: str) -> str:
    """SQL for whether the cascade lists key ``k``; its levels are columns called by the name and their number."""
    found = "false"
    for level in reversed(range(len(levels))):
        found = f"({_holds(f'{name}{level}', _places('k', level, *levels[level][1:]))} AND NOT {found})"
    return found


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the pages; columns of those names are replaced.

    ``rules`` has the columns ``key`` and ``verdict`` (allow or block). A key is a host
    and a path that ends with a slash; it fits that host and all hosts below it, for
    paths that start like its own. The longest rule wins, of rules repeated with both
    verdicts the block. Pages that no rule fits, null URLs among them, get no rule and
    the ``default`` verdict.
    """
    host, path = host_and_path(url)
    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in added]
    tried = _keys(rules)
    known = pages.select(host.alias("host"), path.alias("path")).select(F.explode(tried).alias("key"), F.lit(None).cast("boolean").alias("block"))
    known = known.union(rules.select("key", F.col("verdict") == "block"))
    known = stored(known.groupBy("key").agg(F.bool_or("block").alias("block")))
    row, listed = F.struct(*kept).alias("row"), {}
    rows = pages.select(row, host.alias("host"), path.alias("path"))
    for name in ("allow", "block"):
        levels = cascade(known.select("key", F.coalesce(F.col("block") == (name == "block"), F.lit(False)).alias("listed")))
        rows = rows.withColumns({f"{name}{i}": bits.scalar() for i, (bits, _, _) in enumerate(levels)})
        listed[name] = _listed(levels, name)
    rows = rows.withColumn("keys", tried)
    rule = F.expr(f"get(filter(keys, k -> {listed['allow']} OR {listed['block']}), 0)")
    verdict = F.expr(f"transform(array(rule), k -> CASE WHEN k IS NULL THEN '{default}' WHEN {listed['block']} THEN 'block' ELSE 'allow' END)[0]")
    return rows.withColumn("rule", rule).withColumn("verdict", verdict).select("row.*", *added)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the default rules say about each page."""
    return judged(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"), spark.createDataFrame(RULES, "key string, verdict string")).drop("url")
