"""Manifest, phrase counts and URL rules against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyforge.llm import collocations, merkle, url_rules


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, at):
    for nodes in levels[:-1]:
        yield (nodes[at - 1], "") if at % 2 else ("", nodes[at + 1] if at + 1 < len(nodes) else "")
        at //= 2


@pytest.mark.parametrize("link_levels", [1, 3])
def test_manifest_proves_every_row(spark, link_levels):
    rows = [(i, "x" * i, ["en", "de", None, "", "é"][min(4, i % 7)], "node") for i in range(60)] + [(60, None, "one", "n")]
    rows += [(5, "again", "é", "n"), (5, "again", "é", "n"), (None, "no key", "en", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, node string")
    changed = merkle.row_digest("doc_id", merkle.F.when(merkle.F.col("doc_id") == 9, "y").otherwise(merkle.F.col("text")))
    got = merkle.audited(docs.withColumn("now", changed), merkle.row_digest("doc_id", "text"), found="now", link_levels=link_levels)

    leaf = lambda r, text=None: _sha(*("-" if v is None else f"{len(str(v))}:{v}" for v in (r[0], text or r[1])))
    trees = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(r[2], []).append(r)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    levels = {n: _levels([leaf(r) for r in trees[n]]) for n in names}
    top = _levels([levels[n][-1][0] for n in names])
    expected = []
    for place, name in enumerate(names):
        for at, r in enumerate(trees[name]):
            path = [*_siblings(levels[name], at), *_siblings(top, place)]
            folded = leaf(r, "y" if r[0] == 9 else None)
            for before, after in path:
                folded = _sha(before, folded, after)
            proof = _sha(*(s for pair in path for s in pair))
            expected.append((r[0], leaf(r), levels[name][-1][0], top[-1][0], proof, folded, r[0] != 9))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got.collect()) == order(expected)


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert merkle.audited(docs, merkle.row_digest("doc_id", "text")).count() == 0


def test_collocations(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefgh") * rng.randrange(1, 3)
    texts = [" ".join(rng.choice([word(), "New York", "new york city hall", "a.b", "x\ty", ",", "\r\n"]) for _ in range(rng.randrange(80))) for _ in range(120)]
    texts += ["ÉCOLE  École " * 9, None, "", " . ", "same " * 5000]
    rows = [(t, [None, "und", "en"][i % 3], 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string, size int")
    counts = {"und": Counter(), "en": Counter()}
    for text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    expected = set()
    for lang, found in counts.items():
        total = sum(a for p, a in found.items() if len(p) == 1)
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= 10}
        inner = lambda p: {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
        gone = {q for p, a in frequent.items() for q in inner(p) if 100 * a >= 90 * found[q]}
        for p in frequent.keys() - gone:
            score, k = min((1000 * found[p] * total // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            expected.add((lang, " ".join(p), found[p], found[p[:k]], found[p[k:]], total, score))
    got = collocations.collocations(docs, max_words=4, min_count=10, covered=90)
    assert len(expected) > 50 and sorted(map(tuple, got.collect())) == sorted(expected)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_that_begin_alike_are_kept_apart():
    slots = np.array([[1, 5], [1, 4], [1, 5], [0, 9]], np.uint64)
    merged, counts = collocations._merged(slots, np.array([1, 2, 3, 4]))
    assert merged.tolist() == [[0, 9], [1, 4], [1, 5]] and counts.tolist() == [4, 2, 4]
    assert (collocations._permuted(collocations._permuted(slots)) == slots).all()


def _verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for key, verdict in rules:
        name, start = key.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((-len(key), key, verdict != "block"))
    _, rule, allow = min(fits, default=(0, None, True))
    return host, path, rule, "allow" if allow else "block"


def test_url_rules(spark):
    rng = random.Random(9)
    name = lambda: ".".join(rng.choice("abcde") * rng.randrange(1, 4) for _ in range(rng.randrange(1, 4)))
    urls = [f"http{rng.choice(['', 's'])}://{name().upper()}{rng.choice(['', '/', '/en/', '/en', '/en/a/b?c=/d/', '?x', '#/en/'])}" for _ in range(1500)]
    urls += [None, "", "a.b/en/", "://", "http:///en/", "http://a//en/", "http://.a./", "http://a/" + "en/" * 20000, urls[0], "x://É.a/en/"]
    rules = [(f"{name()}/{rng.choice(['', 'en/', 'en/a/'])}", rng.choice(["allow", "block"])) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "old", 3) for i, u in enumerate(urls)], "page_id long, url string, rule string, keys int")
    listed = spark.createDataFrame(rules, "key string, verdict string")
    got = {r.page_id: r for r in url_rules.judged(pages, listed).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == _verdict(url, rules), url
        assert got[i]["keys"] == 3
    assert url_rules.judged(pages.limit(0), listed).count() == 0
    free = url_rules.judged(pages, listed.limit(0), default="block")
    assert free.where("rule IS NULL AND verdict = 'block'").count() == len(urls)


def test_filter_cascade_is_exact(spark):
    keys = spark.range(20000).selectExpr("concat('k', id) AS key", "id % 9 = 0 AS listed")
    levels = url_rules.cascade(keys)
    rows = keys.withColumns({f"f{i}": bits.scalar() for i, (bits, _, _) in enumerate(levels)})
    found = merkle.F.expr(f"transform(array(key), k -> {url_rules._listed(levels, 'f')})[0]")
    assert len(levels) > 2 and rows.where(found != merkle.F.col("listed")).count() == 0
