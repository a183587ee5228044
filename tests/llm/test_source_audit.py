"""The vocabulary audit of sources against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows: list[tuple], least: int) -> list[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count: Counter) -> dict[str, int]:
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // size for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(whole[t] - p[s][t], t.encode(), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            found += [(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))]
            found += [(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(terms)[:50])]
    return found


def rows(spark, documents: list[tuple]):
    numbered = [(i, *d, None) for i, d in enumerate(documents)]
    return spark.createDataFrame(numbered, "doc_id long, text string, lang string, source string, term string").repartition(4)


@pytest.mark.parametrize("block, run, shard", [(128, 10**6, 50_000), (3, 500, 40)])
def test_source_divergence(spark, monkeypatch, block, run, shard):
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", block)
    monkeypatch.setattr(source_audit, "SHARD_TERMS", shard)
    rng = random.Random(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)] + ["É", "é", "Ünder", "x😀y", "WAA"]
    documents = [(None, "en", "a"), ("", "en", "empty"), ("only once", "fr", None), (None, None, None), ("12 34 --", "fr", "b")]
    for i in range(300):
        picked = rng.choices(words, [1 / (k + 1 + i % 7) for k in range(len(words))], k=rng.randrange(60))
        documents.append((rng.choice([" ", "-", "\x00", "7"]).join(picked), rng.choice(["en", "de", None]), f"s{i % 8}"))
    documents += documents[40:60]
    table = rows(spark, documents)
    found = [tuple(r) for r in source_audit.source_divergence(spark, table, 10).collect()]
    assert sorted(found) == sorted(expected(documents, 10))


def test_runs_are_cut_by_memory(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_audit, "RUN_POSTINGS", 3)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 2, "source": ["a", "b"], "text": ["b a b", "c"]})
    runs = list(source_audit._sorted_runs([batch, batch]))
    assert [r["term"].to_pylist() for r in runs] == [["a", "b", "c"], ["a", "b", "c"], ["", ""]]
    assert runs[0]["n"].to_pylist() == [1, 2, 1]


def test_no_documents(spark, no_documents):
    assert source_audit.source_divergence(spark, no_documents).count() == 0
