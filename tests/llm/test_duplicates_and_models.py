"""Deduplication, benchmark search and the trained models against plain Python on odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tessera.llm import decontamination, jaccard_join, license_scan, line_templates, quality_classifier, suffix_dedup
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, documents, corpus, no_documents):
    sets = {r[0]: shingles(r[1]) for r in corpus}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = jaccard_join.near_duplicates(spark, documents).collect()
    assert len(rows) == len(corpus)
    assert all(tuple(r) == (r.doc_id, len(sets[r.doc_id]), find(r.doc_id)) for r in rows)
    kept = jaccard_join.one_per_group(spark, documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(d) for d in sets})
    assert jaccard_join.near_duplicates(spark, no_documents).count() == 0


def test_groups_that_share_a_key(spark):
    # Two groups of near copies and single texts, all with one long passage in common.
    rng = random.Random(5)
    passage = sentence(rng, 60)
    texts = []
    for copies in (45, 40, 1, 1, 1):
        own = sentence(rng, 45).split()
        for _ in range(copies):
            texts.append(" ".join([passage, *own, sentence(rng, rng.randrange(1, 4))]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    least = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(sets):
            least[i] = min(least[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark, table).collect()} == dict(enumerate(least))


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(9)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b + " end"), (3, b), (4, c), (4, c + " end"), (None, c), (5, None), (5, None), (6, "")]
    kept = jaccard_join.one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "")[:60]) for r in kept) == [(1, a[:60]), (2, b[:60]), (4, c[:60]), (5, ""), (6, "")]


def test_every_similar_pair_shares_a_key():
    rng = np.random.default_rng(1)
    for size in [1, 2, 3, 4, 7, 8, 15, 16, 40, 63, 64, 120, 130, 500, 1100]:
        for _ in range(20):
            large = rng.integers(1, 1 << 62, size, dtype=np.uint64)
            common = large[: size - int(rng.integers(0, max(1, size // 7 + 1)))]
            small = np.concatenate([common, rng.integers(1, 1 << 62, max(0, int(size / 8.1)), dtype=np.uint64)])
            if 100 * len(common) < 75 * (len(large) + len(small) - len(common)):
                continue
            keys = []
            for s in (large, small):
                band = int(np.log2(len(s)))
                levels = {band} | ({band + 1} if 4 * len(s) >= 3 * (2 << band) else set())
                keys.append({k for b in levels for k in jaccard_join.segment_keys(s, np.zeros(len(s), np.int64), b, 0)[0].tolist()})
            assert keys[0] & keys[1]


def test_repeated_strings_are_removed(spark, documents, corpus, no_documents):
    seen, expected = set(), {}
    for doc, text, *_ in sorted({r[0]: r for r in corpus}.values()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        rest = bytes(c for c, g in zip(data, gone) if not g)
        expected[doc] = (doc, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest(), rest)
    rows = suffix_dedup.remove_repeats(spark, documents).collect()
    assert len(rows) == len(corpus)
    assert all((*r[:5], bytes(r.kept)) == expected[r.doc_id] for r in rows)
    assert suffix_dedup.remove_repeats(spark, no_documents).count() == 0


def test_repeated_rows_lose_only_what_stands_earlier(spark):
    rng = random.Random(8)
    once, shared = sentence(rng, 80), sentence(rng, 60)
    rows = [(1, once), (1, once), (2, shared), (2, shared), (3, "new words " + shared), (3, "new words " + shared)]
    found = suffix_dedup.remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == [(1, once)] * 2 + [(2, shared)] * 2 + [(3, "new words ")] * 2


def test_texts_under_one_id_are_documents_of_their_own(spark):
    rng = random.Random(14)
    alone, shared = sentence(rng, 40), sentence(rng, 40)
    texts = [(1, alone), (1, f"{shared} and one end"), (2, shared), (None, shared + " x"), (None, sentence(rng, 50)), (None, None)]
    found = suffix_dedup.remove_repeats(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    kept = {hashlib.sha256(t.encode()).hexdigest() for t in (alone, f"{shared} x", texts[4][1], "")}
    assert {r.kept_sha256 for r in found if not r.n_removed} == kept
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found if r.n_removed) in ([(1, "and one end"), (2, "")], [(1, "nd one end"), (2, "")])


def test_shuffled_texts_are_packed(spark, monkeypatch):
    rng = random.Random(21)
    shared = sentence(rng, 60)
    texts = [(1, f"{shared} \u00fc"), (2, f"{sentence(rng, 900)} {shared}"), (3, ""), (4, None), (5, f"x{shared[:150]}")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = [sorted(map(tuple, suffix_dedup.remove_repeats(spark, documents).collect()))]
    monkeypatch.setattr(suffix_dedup, "BROADCAST_SPANS", -1)
    found.append(sorted(map(tuple, suffix_dedup.remove_repeats(spark, documents).collect())))
    assert found[0] == found[1] and sum(r[2] > 0 for r in found[0]) == 2

    long = documents.where("doc_id = 2").selectExpr("doc_id AS id", "0L AS version", "text")
    row = suffix_dedup._joined(long, long.select("id", "version"), 1, "inner").first()
    assert row.size == len(texts[1][1]) and len(row.text) < 0.7 * row.size


def test_string_classes():
    rng = np.random.default_rng(2)
    data = np.concatenate([np.tile(rng.integers(97, 99, 130, dtype=np.uint8), 5), np.full(300, 97, np.uint8)])
    starts = np.arange(len(data) - 99)
    group = suffix_dedup.equal_strings(data, starts)
    strings = [data[s : s + 100].tobytes() for s in starts]
    first = {}
    for s, g in zip(strings, group.tolist()):
        assert first.setdefault(s, g) == g
    assert len(set(group.tolist())) == len(set(strings))


def test_boilerplate_lines(spark, documents, corpus, no_documents):
    cleaned = line_templates.drop_boilerplate(spark, documents)
    assert cleaned.columns == documents.columns
    rows = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.count() == len(corpus)
    texts = {r[0]: r[1] for r in corpus}
    holders = {}
    for doc in sorted(texts):
        for line in (texts[doc] or "").split("\n"):
            holders.setdefault(line, []).append(doc)
    recurs = {line for line, docs in holders.items() if len(set(docs)) >= (2 if len(line.split()) >= 50 else 10) and len(line.split()) >= 3}
    assert len(recurs) > 3
    for doc, text in texts.items():
        assert rows[doc] == (text and "\n".join(x for x in text.split("\n") if x not in recurs or holders[x][0] == doc))
    assert line_templates.drop_boilerplate(spark, no_documents).count() == 0


def test_long_lines_recur_from_the_second_document_on(spark):
    rng = random.Random(10)
    long, short = sentence(rng, 55) + " 17", sentence(rng, 20)
    texts = [f"{long}\n{short}", f"own words\n{long}\n{short}", long.replace(" 17", " 18"), long]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = line_templates.boilerplate_lines(spark, table).collect()
    assert sorted((r.id, r.lines) for r in lines) == [(1, [1]), (3, [0])]


def test_repeated_rows_are_one_document(spark):
    rng = random.Random(13)
    line, other = sentence(rng, 20), sentence(rng, 20)
    # One document delivered twelve times, and ten different texts under one id or none.
    rows = [(1, f"{line}\nown words")] * 12 + [(2, line)] + [(7 if i % 2 else None, f"{other}\ntext {'x' * i}") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [r.text for r in line_templates.drop_boilerplate(spark, table).collect()]
    assert sum(line in t for t in texts) == 13
    assert sum(other in t for t in texts) == 1 and len(texts) == len(rows)


def test_variable_fields_share_a_template(spark):
    # Made-up log lines that differ in a number and in one name.
    names = "anna ben carl dora emil frida gustav hanna ivan jana karl lena".split()
    rows = [(i, f"own words {n}\nsession {i} opened for user {n} on the main gateway after the usual checks") for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    lines = line_templates.boilerplate_lines(spark, table).collect()
    assert sorted((r.id, r.lines) for r in lines) == [(i, [1]) for i in range(1, len(names))]


def test_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, 12 + 4 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "too short")]
    reworded = items[9][1].split()
    reworded[3:40:9] = ["other"] * len(reworded[3:40:9])
    texts = [sentence(rng, 200) + " " + text + " " + sentence(rng, 90) for _, text in items[:12]]
    texts += [" ".join([sentence(rng, 77), *reworded, sentence(rng, 50)]), None, "", *[sentence(rng, 400) for _ in range(30)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(12)} | {(12, 9)}
    assert decontamination.drop_leaked(docs, benchmark).count() == len(texts) - 13
    no_ids = docs.selectExpr("IF(doc_id % 2 = 0, NULL, 7) AS doc_id", "text")
    assert decontamination.drop_leaked(no_ids, benchmark).count() == len(texts) - 13
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_verbatim_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, rng.randrange(15, 60))) for i in range(4500)]
    texts = [(i, f"{sentence(rng, rng.randrange(40))} {text} {sentence(rng, 30)}") for i, text in items]
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id").count() == len(items)


def test_quality_scores_on_held_out_documents(spark, documents, no_documents):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 80) if i % 3 else " ".join(f"BUY{rng.randrange(99)}!!" for _ in range(60))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    machine = quality_classifier.fit(table, labels)
    scored = quality_classifier.score_quality(table, machine).where("held_out").collect()
    assert len(scored) > 100
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in scored) >= 0.98 * len(scored)
    odd = quality_classifier.score_quality(documents, machine).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.score_quality(no_documents, machine).count() == 0


def test_pair_sum_identity():
    data = np.frombuffer(b"some words and some more words 12", np.uint8)
    x = quality_classifier.vectors(data, np.array([0, len(data)]), np.array([-1]))
    weights = np.random.default_rng(0).normal(size=(quality_classifier.INPUTS, 1 + quality_classifier.FACTORS))
    terms = weights[x.index] * x.value[:, None]
    pairs = sum(terms[i, 1:] @ terms[j, 1:] for i in range(len(terms)) for j in range(i))
    assert np.isclose(quality_classifier.Machine(0.5, weights).sums(x)[0][0], 0.5 + terms[:, 0].sum() + pairs, rtol=1e-4)


def test_licence_notices(spark, documents):
    rng = random.Random(5)
    texts = [
        "Some text.\nReleased under the MIT License.\nMore text.",
        "This work is licensed under the GNU General Public License, version 3.",
        sentence(rng, 300) + " Licensed under the Apache License, Version 2.0. " + sentence(rng, 5),
        "My driving license was renewed in the morning.", None, "", sentence(rng, 50),
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = license_scan.NoticeModel(spark, documents)
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(spark, table, model).collect()}
    assert {(0, "mit"), (1, "gpl-3.0")} <= found
    assert not {d for d, _ in found} - {0, 1, 2}


def test_wrapped_licence_notices(spark, documents):
    rng = random.Random(12)
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        f"{sentence(rng, 40)}\nReleased under the MIT License.\n{sentence(rng, 40)}\nAll rights reserved.",
        "Published under CC BY 4.0.",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(spark, table, license_scan.NoticeModel(spark, documents)).collect()}
    assert found == {(0, "bsd"), (1, "mpl-2.0"), (2, "gpl-3.0"), (3, "mit"), (3, "proprietary"), (4, "cc-by")}
