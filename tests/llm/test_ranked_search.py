"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from spendscope.llm import ranked_search
from spendscope.llm.ranked_search import rank_documents
from tests.llm.conftest import odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return Counter(re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in TERM.findall(text or ""))


def plain_ranking(docs, items, top=10):
    held = [(doc_id, plain_terms(text)) for doc_id, text in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    n_docs, n_words = len(held), sum(words.total() for _, words in held)
    freqs = Counter(term for _, words in held for term in words)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, words in held:
            m = 25 + 75 * words.total() * n_docs // n_words
            score = 0
            for term, times in plain_terms(text).items():
                if tf := words[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freqs[term] + 1)))
                    score += times * weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i + 1, None if no_id else doc_id, -score) for i, (score, no_id, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def ranking(spark, docs, items):
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    return sorted(map(tuple, found.collect()), key=str)


def corpus(n, words, seed):
    draw = random.Random(seed)
    names = [f"t{int(draw.paretovariate(0.7)) % words}" for _ in range(50_000)]
    return [(i * 7 % n, " ".join(draw.choices(names, k=draw.randrange(1, 60)))) for i in range(n)]


def copied_corpus():
    """Random documents, a third of them copies of one."""
    docs = corpus(2500, 3000, 1)
    return docs + [(10_000 - i, docs[5][1]) for i in range(1200)]


def some_items(docs):
    return [(i, text) for i, (_, text) in enumerate(corpus(25, 3000, 2))] + [(90, docs[5][1]), (91, "t1 t1 T1, t2"), (92, "unheard")]


def test_equals_scoring_everything(spark):
    docs = copied_corpus()
    assert ranking(spark, docs, some_items(docs)) == plain_ranking(docs, some_items(docs))


def test_searches_that_split_often(monkeypatch):
    """Blocks of 600 documents, searched in intervals down to 4."""
    for name, value in (("BLOCK_DOCS", 600), ("SHORT", 4), ("TAKEN", 3)):
        monkeypatch.setattr(ranked_search, name, value)
    docs = copied_corpus()
    items = [x for x in some_items(docs) if x[0] != 92]
    held = [Counter(ranked_search.terms(text)) for _, text in docs]
    freqs = Counter(term for words in held for term in words)
    vocabulary = {term: at for at, term in enumerate(freqs)}
    weights = np.array([math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for n in freqs.values()])
    batch = pa.record_batch({"doc_id": [x for x, _ in docs], "text": [x for _, x in docs]})
    blocks = [row for block in ranked_search._indexed(iter([batch]), vocabulary) for row in block.to_pylist()]
    assert len(blocks) == 7
    indexes = [ranked_search.BlockIndex(row, weights, len(docs), sum(x.total() for x in held)) for row in blocks]
    found = []
    for item_id, text in items:
        best = []
        for index in indexes:
            best = index.search({vocabulary[x]: n for x, n in Counter(ranked_search.terms(text)).items() if x in vocabulary}, best)
        found += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(best)]
    assert sorted(found, key=str) == plain_ranking(docs, items)


def test_odd_texts(spark, odd_docs, no_docs):
    docs = [(i * 3, text) for i, text in enumerate(odd_texts())]
    items = [(i, text) for i, text in enumerate(odd_texts())]
    benchmark = spark.createDataFrame(items + items[:9], "item_id long, text string")
    assert sorted(map(tuple, rank_documents(odd_docs, benchmark).collect()), key=str) == plain_ranking(docs, [
        x for i, x in enumerate(items) if x not in items[:i]
    ])
    assert rank_documents(no_docs, benchmark).count() == 0
    assert rank_documents(odd_docs, benchmark.where("false")).count() == 0


def test_repeated_documents_and_null_ids(spark):
    docs = [(3, "a b"), (3, "a b"), (None, "a b"), (1, "a b"), (2, "c")]
    assert [x[2] for x in sorted(ranking(spark, docs, [(None, "A!")]), key=lambda x: x[1])] == [1, 3, 3, None]
