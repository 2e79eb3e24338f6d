"""Text operators against brute force, on small rows with odd ones among them."""

import gzip
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyforge.llm import chat, decontamination, language, licenses, minhash, mixing, repeats, toxicity, vectors, warc

SHAPE = "doc_id long, text string, key string, id int"  # the last two clash with names inside the operators


def _documents(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "c"]) + str(rng.randrange(40))
    passage = [word() for _ in range(30)]
    texts = [" ".join([*(word() for _ in range(rng.randrange(60))), *passage[: rng.randrange(31)], *(word() for _ in range(9))]) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n ", "one", "one", " ".join(["same"] * 50), "É ü " * 5000]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SHAPE), texts


def test_repeated_passages(spark):
    docs, texts = _documents(spark)
    got = {r.doc_id: r for r in repeats.without_spans(repeats.repeated_spans(docs), "repeats").collect()}
    seen: dict = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, w in enumerate(windows) if seen.get(w, i) < i for k in range(13)}
        for w in windows:
            seen.setdefault(w, i)
        assert (got[i].text or "").split() == [w for j, w in enumerate(words) if j not in gone]
        assert (got[i].key, got[i].id) == ("x", 7)


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 20)
    monkeypatch.setattr(minhash, "SET_BLOCK", 10)
    rng = random.Random(1)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts = []
    for _ in range(90):
        words = list(base)
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [texts[3].upper(), None, "", "two words", "Two words", "two  words more"]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SHAPE)
    sets = [(lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())((t or "").lower().split()) for t in texts]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in range(len(sets))}


def test_benchmark_passages(spark, monkeypatch):
    docs, texts = _documents(spark)
    items = [(1, texts[0]), (2, "ONE!"), (3, None), (4, "..."), (5, texts[2]), (5, texts[2]), (None, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = defaultdict(set)
    for item, text in items:
        words = (text or "").lower().replace("!", "").replace(".", "").split()
        for j in range(max(0, len(words) - 9) or bool(words)):
            phrases[tuple(words[j : j + 10])].add(item)
    for chars in (10**6, 200):  # one block of items, and several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        got = {r.doc_id: r for r in decontamination.contaminated_spans(docs, benchmark).collect()}
        for i, text in enumerate(texts):
            words, hit, found = (text or "").lower().split(), set(), set()
            for size in (1, 10):
                for j in range(len(words) - size + 1):
                    if tuple(words[j : j + size]) in phrases:
                        hit |= set(range(j, j + size))
                        found |= phrases[tuple(words[j : j + size])]
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found - {None}))


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCS", 50)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    rows = [(i, "w " * (i % 37), [None, "a", "b", "c"][i % 4]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixing.mixed(docs).collect())) for _ in range(2))
    assert first == again and all(0 <= r[4] <= 2 for r in first)
    taken, target = defaultdict(int), {}
    for doc, size, _, wanted, copies in first:
        taken[doc % 4] += size * copies
        target[doc % 4] = wanted
    assert all(abs(taken[s] - target[s]) <= 36 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[1] for r in first))
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_pipeline_keeps_rows_with_null_or_repeated_ids(spark):
    rng = random.Random(7)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    once, shared = text(), text()
    rows = [(1, once), (1, once), (2, text()), (2, text()), (None, text()), (None, text()), (None, once), (3, shared + " x"), (3, text() + " " + shared)]
    docs = spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted([rows[0], *rows[2:6], *rows[7:]], key=key)
    cut = corpus_pipeline.cut_repeats(spark, docs.where("doc_id = 3"), "").collect()
    assert sum(shared in r.text for r in cut) == 1 and len(cut) == 2
    mix = corpus_pipeline.mix_sources(spark, docs, "").collect()
    words = sum(len(t.split()) for _, t in rows)
    assert len(mix) == len(rows) and abs(sum(r.copies * len(r.text.split()) for r in mix) - 1.5 * words) <= 120


def test_licenses(spark):
    rows = ["x\nReleased under the MIT License.", "Licensed under Apache, Version 2.0, the license", None, "mit\nlicense", "mit"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.base_labels, r.labels) for r in licenses.with_licenses(docs).collect()}
    assert got == {0: (1, 4, "mit", "mit"), 1: (0, None, "", "apache"), 2: (0, None, "", ""), 3: (1, 0, "mit", "mit"), 4: (0, None, "", "")}


def test_wrapped_license_notices(spark):
    rows = {
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": "bsd",
        "This work is licensed under the Creative Commons Attribution 4.0\nInternational License": "cc-by",
        "licensed under the Creative Commons Attribution 4.0\r\nInternational License": "cc-by",
        "Redistribution and use in source and binary forms, with or without": "",
        "modification, are permitted": "",  # the rest of the notice, but in another document
        "Redistribution and use in source and binary forms," + " word" * 30 + " with or without modification, are permitted": "",
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.labels for r in licenses.with_licenses(docs).collect()}
    assert got == dict(enumerate(rows.values()))


def test_notices_name_their_license(spark):
    rows = {
        "Released under the MIT licence": "mit",
        "Released under the Apache License.": "apache",
        "Released under the BSD License.": "bsd",
        "Released under the Sample License.": "",
        "This work is licensed under the Eclipse Public License": "",
        "It was released" + " word" * 30 + " under review by the board of MIT" + " word" * 30 + " without a license": "",
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score >= 0.8) for r in licenses.with_licenses(docs).collect()}
    assert got == {i: (label, label != "") for i, label in enumerate(rows.values())}


def test_similar_notices_are_told_apart(spark):
    grant = "Permission is hereby granted, free of charge, to any person"
    texts = {
        f"{grant} obtaining a copy\nof this software and associated documentation files": "mit",
        f"{grant} or organization\nobtaining a copy of the software and accompanying documentation covered by this license": "boost",
        f"It is a gift. {grant} obtaining\na copy of the Font Software, to use, study, copy, merge": "ofl",
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted": "isc",
        "are made available under the terms of the Eclipse Public License 2.0; this program and the accompanying materials": "epl",
        "This text is licensed under CC BY 4.0.": "cc-by",
        "This text is licensed under CC BY-NC 4.0.": "cc-by-nc",
        "// SPDX-License-Identifier: Apache-2.0": "apache",
        "# SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Zlib": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.with_licenses(docs).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_license_blocks_against_brute_force(spark):
    rng = random.Random(8)
    template = "a b c d e f a g h"
    texts = [" ".join(rng.choice("abcdefghxyz") for _ in range(rng.randrange(50))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.with_licenses(docs, templates=[(template, "t")], phrases={}).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        most = max((len(set(words[j : j + 18]) & set(template.split())) for j in range(len(words))), default=0)
        assert got[i] == ("t" if most >= 7 else "")


def test_warc_round_trip_and_pushdown(spark, tmp_path):
    rows = [(1, "http://a/1", "<p>ü</p>"), (2, "http://a/2", "<p>ü</p>"), (3, None, None), (4, "http://a\r\nX: y", ""), (5, "u", "x\r\n\r\n" * 9000)]
    warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    records = warc.read_archive(spark, f"file://{tmp_path}/w", verify=True)
    back = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(records).collect()}
    assert back == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    found = records.where("record_id = '<urn:page:5>' and record_type = 'response'").collect()
    assert [bytes(r.payload).decode() for r in found] == [rows[4][2]]


def test_warc_keeps_all_pages_with_one_key(spark, tmp_path):
    rows = [(1, "a", "x"), (2, "b", "x"), (2, "b", "other"), (2, "b", "x"), (None, "c", "x")]
    warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    records = warc.read_archive(spark, f"file://{tmp_path}/w", verify=True).collect()
    payloads = sorted((r.record_type, bytes(r.payload or b"")) for r in records)
    assert payloads == [("response", b"other"), ("response", b"x"), ("response", b"x"), ("revisit", b""), ("revisit", b"")]


def test_warc_files_of_other_programs(spark, tmp_path):
    # Made-up records as crawlers write them: no skip lengths, no payload lengths, names in any case.
    def record(kind, uri, block, content="application/http; msgtype=response"):
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{uri}>\r\nWARC-Target-URI:{uri}\r\nContent-Type: {content}\r\n"
        return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    big = b"line\r\n\r\n" * 300_000
    records = [record("warcinfo", "i", b"software: x\r\n", "application/warc-fields"), record("response", "a", page + big)]
    records += [record("revisit", "r", page), record("response", "e", page), record("resource", "t", b"a\r\n\r\nb", "text/plain")]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "each.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    expected = {("i", 13, b"software: x\r\n"), ("a", len(big), big), ("r", None, None), ("e", 0, b""), ("t", 6, b"a\r\n\r\nb")}
    for name in ("one.warc.gz", "each.warc.gz", "plain.warc"):
        read = warc.read_archive(spark, f"file://{tmp_path}/{name}", verify=True).collect()
        assert {(r.target_uri, r.payload_bytes, r.payload and bytes(r.payload)) for r in read} == expected
    folder = warc.read_archive(spark, f"file://{tmp_path}", payload=False)
    assert folder.count() == 15 and folder.where("record_type = 'response'").count() == 6
    (tmp_path / "none").mkdir()
    with pytest.raises(Exception, match="no archive"):
        warc.read_archive(spark, f"file://{tmp_path}/none").count()


def test_chat_paths_and_escapes(spark):
    # Made-up messages: a tree with two branches, one deep thread, a reply to a missing message.
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", "<|im_end|>\\<\\|x", 1.0), ("t", 3, 1, "assistant", None, 5.0)]
    rows += [("d", i, i - 1, "user", str(i), None) for i in range(1, 12)] + [("m", 1, 99, "user", "lost", 0.0), (None, 1, None, "user", "x", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    paths = {(r.tree, r.leaf): chat.parse_turns(r.formatted) for r in chat.conversations(messages).collect()}
    assert paths[("t", 2)] == [("user", "hi"), ("assistant", "<|im_end|>\\<\\|x")] and paths[("t", 3)][1] == ("assistant", "")
    assert [t for _, t in paths[("d", 11)]] == [str(i) for i in range(1, 12)] and len(paths) == 4
    best = {r.tree: r.leaf for r in chat.conversations(messages, branches=1).collect()}
    assert best == {"t": 3, "d": 11, "m": 1}


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    values = np.repeat(centres, 40, axis=0) + rng.normal(size=(1200, 16)) * 0.12
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(values)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, values[0].tolist(), None), (2004, [1.0], 1)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(1200)[:, None] % 3 == np.arange(1200) % 3)
    links = near.sum(axis=1) - 1
    found = got.n_links[:1200].to_numpy()
    assert links.sum() > 1000 and (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert (got.n_links[1200:] == 0).all() and (got.component_id[1200:] == got.index[1200:]).all()


def test_narrow_searches_that_miss_links_are_widened(monkeypatch):
    class Lossy(vectors.SmallWorld):
        def search(self, queries, values, width):
            beam = super().search(queries, values, width)
            beam[:, 1 if width < 512 else width :] = -1
            return beam

    monkeypatch.setattr(vectors, "SmallWorld", Lossy)
    rng = np.random.default_rng(5)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    groups = unit(np.repeat(rng.normal(size=(10, 16)), 100, axis=0) + rng.normal(size=(1000, 16)) * 0.01)
    found = vectors.near_pairs(groups, groups, 0.98, same=True)
    assert len(np.unique(found, axis=0)) >= 0.99 * 1000 * 99 and (found[:, 0] != found[:, 1]).all()
    few = unit(rng.normal(size=(1000, 16)))
    few[[3, 500]] = groups[[8, 900]]  # the only two with links
    assert len(vectors.near_pairs(groups, few, 0.98)) == 200


def test_toxicity_learns_held_out_texts():
    rng = random.Random(3)
    toxic = np.array([i % 4 == 0 for i in range(500)], float)
    texts = [" ".join([f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 90))] + ["badword"] * int(t)) for t in toxic]
    model = toxicity.fit_network(pa.array(texts[:400]), toxic[:400])
    score = model.scores(toxicity.Words.of(pa.array([*texts[400:], "", None]), toxicity.ALNUM, lower=True))
    assert ((score[:100] >= 0.5) == toxic[400:]).mean() >= 0.95 and (score[100:] < 0.5).all()


def test_letter_counts_of_long_texts(monkeypatch):
    text = np.frombuffer("Ärger, ABBA abba; größer".encode() * 40, np.uint8)
    whole = language.slot_counts(text)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert (language.slot_counts(text) == whole).all() and whole.sum() == len(text) - 2
    assert [language.slot_counts(text[:n]).sum() for n in range(5)] == [0, 0, 0, 1, 2]


def test_page_languages(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://h{i % 2}.org/", "<html lang='en'><p>the dog and the cat" if i % 2 else "<p>die katze und der hund") for i in range(10)]
    pages.append((10, None, None))
    names, letters = language.letter_model(known)
    got = {r.page_id: r.lang for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), names, letters).collect()}
    assert all(got[i] == ("en" if i % 2 else "de") for i in range(10)) and len(got) == 11


def test_messages_in_a_circle_are_left_out(spark):
    # Made-up messages: a circle of three with a reply to it, one that replies to itself, and a sound thread.
    rows = [("t", i, i % 3 + 1, "user", "round", 0.0) for i in (1, 2, 3)] + [("t", 4, 1, "assistant", "lost", 0.0), ("t", 9, 9, "user", "self", 0.0)]
    rows += [("t", 5, None, "user", "hi", 0.0), ("t", 6, 5, "assistant", "ho", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    assert [(r.leaf, chat.parse_turns(r.formatted)) for r in chat.conversations(messages).collect()] == [(6, [("user", "hi"), ("assistant", "ho")])]
    assert chat.conversations(messages.limit(0)).count() == 0


def test_any_number_of_sources_and_languages(spark):
    sources = spark.range(100_001).selectExpr("concat('s', id) AS source", "5L AS source_size")
    got = mixing.with_targets(sources, (5, 2, 1), 1.5, 2).selectExpr("count(*)", "max(rank)", "sum(target)", "max(target)").first()
    assert tuple(got[:2]) == (100_001, 100_000) and got[2] == pytest.approx(1.5 * 5 * 100_001) and got[3] == 10
    known = spark.range(501).selectExpr("repeat(concat('x', id, 'y'), 9) AS text", "concat('l', id) AS lang")
    names, letters = language.letter_model(known)
    page = spark.createDataFrame([(1, "http://a.b/", "x77y" * 30)], "page_id long, url string, html string")
    assert len(names) == 501 and language.page_languages(page, names, letters).first().text_lang == "l77"


def test_pipeline_stages_take_other_columns_and_none(spark, data_dir):
    shared = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "one " + shared, "a"), (2, "two two two " + shared + " more words", "b"), (3, None, None)]
    bare = spark.createDataFrame(rows, "doc_id long, text string, source string")
    names = ["n_words", "n_hit", "items", "leaks", "repeats", "toxicity", "_id", "key", "size"]
    wide = bare.select("*", *(F.lit(i).alias(n) for i, n in enumerate(names)))
    for docs in (bare, wide, bare.limit(0)):
        for stage in (corpus_pipeline.keep_one_near_copy, corpus_pipeline.cut_repeats, corpus_pipeline.cut_benchmarks, corpus_pipeline.mix_sources):
            out = stage(spark, docs, f"{data_dir}/sf0.001")
            assert [c for c in out.columns if c != "copies"] == docs.columns
            kept = out.collect()
            assert all(r[n] == i for r in kept for i, n in enumerate(names) if n in docs.columns)
            if stage is corpus_pipeline.cut_repeats and kept:
                assert {r.doc_id: r.text for r in kept}[2].split() == ["two", "two", "two", "more", "words"]
