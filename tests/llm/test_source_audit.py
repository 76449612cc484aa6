"""The comparison of sources against a plain recount."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from lakeshape.llm import source_audit


def recount(rows, least, top):
    """Both tables by their definition; rows are (lang, source, text)."""
    terms = defaultdict(Counter)
    documents = defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        terms[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    pairs, favoured = set(), set()
    for lang in documents:
        kept = sorted(term for term, n in documents[lang].items() if n >= least)
        groups = {source: counts for (of, source), counts in terms.items() if of == lang}

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        whole = sum(groups.values(), Counter())
        for source, counts in groups.items():
            far = [(-sum(abs(share(counts, t) - share(other, t)) for t in kept), name.encode()) for name, other in groups.items() if name != source]
            more = [(share(whole, t) - share(counts, t), t.encode()) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
            pairs |= {(lang, source, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(far), 1)}
            favoured |= {(lang, source, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(more), 1) if rank <= top}
    return pairs, favoured


def test_sources_compare_as_in_a_plain_recount(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "TERMS_AT_ONCE", 20)
    rng = np.random.default_rng(5)
    words = ["Über", "the", "THE", "sea", "a1b", "x_y", "don't", "é", "日本", "\x7f", "z" * 40]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, rng.integers(0, 12)))
        rows.append((["en", "de", None][i % 3], ["a", "b", "É", None][rng.choice(4, p=[0.6, 0.2, 0.1, 0.1])], text))
    rows += [("en", "empty", None), ("en", "empty", ""), ("fr", "one", "seul"), ("fr", "two", "seul"), ("it", "one", "solo"), rows[0], rows[0]]
    schema = "lang string, source string, text string, term string, n int, rank int"  # names that the result has as well
    documents = spark.createDataFrame([(*row, "x", 1, 1) for row in rows], schema)
    pairs, terms = source_audit.compare_sources(documents, least_documents=10, top_terms=3)
    columns = ["lang", "source", "item", "value", "rank"]
    found = [[tuple(row) for row in table.select(columns).collect()] for table in (pairs, terms)]
    want = recount(rows, least=10, top=3)
    assert [len(some) for some in found] == [len(some) for some in want] and tuple(map(set, found)) == want
    assert [table.count() for table in source_audit.compare_sources(documents.limit(0))] == [0, 0]
