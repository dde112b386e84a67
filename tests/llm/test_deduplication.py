"""Line and document deduplication against plain Python."""

from collections import Counter, defaultdict

from spendscope.llm import line_dedup, near_duplicates
from spendscope.llm.shingles import shingles
from tests.llm.conftest import odd_texts, varied

SPACE = " \t\n\x0b\x0c\r"


def expected_lines(docs):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_match_brute_force(odd_docs):
    found = line_dedup.deduplicated_lines(odd_docs, ["doc_id"], batches=6).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected_lines(
        [(i * 3, text) for i, text in enumerate(odd_texts())]
    )


def test_line_dedup_keeps_columns_and_rows_without_id(spark, odd_docs, no_docs):
    unnamed = spark.createDataFrame([(None, "This line of text is shared by many documents.", "en", "x", 1)] * 2, odd_docs.schema)
    out = line_dedup.without_shared_lines(odd_docs.unionByName(unnamed))
    assert out.columns == odd_docs.columns
    assert [r.text for r in out.where("doc_id IS NULL").collect()] == ["This line of text is shared by many documents."] * 2
    assert line_dedup.without_shared_lines(no_docs).count() == 0


def test_texts_under_one_id_lose_only_their_own_lines(spark):
    shared, own = "This line of text is shared by many documents.", "This line of text is in one document alone."
    rows = [(1, f"{shared}\nfirst"), (1, f"{own}\n{shared}"), (2, shared), (3, shared)]
    out = line_dedup.without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, own), (1, "first"), (2, ""), (3, shared)]


def expected_groups(texts):
    sets = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {x: x for x in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {x: (len(sets[x]), root(x)) for x in sets}


def test_groups_match_brute_force(spark, odd_docs):
    chain = [varied(5, 200)]  # each text is near the one before, the ends are far apart
    for i in range(12):
        chain.append([*chain[-1][:i * 12], *varied(50 + i, 12), *chain[-1][i * 12 + 12:]])
    texts = [*((i * 3, t) for i, t in enumerate(odd_texts())), *((1000 + i, " ".join(x)) for i, x in enumerate(chain))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[15] == 1 and not ids[18] and not ids[21] and ids[24] == 1
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_signature_estimates_similarity():
    a, b = varied(8, 900), varied(8, 900)
    b[400:500] = varied(9, 100)
    x, y = shingles(" ".join(a)), shingles(" ".join(b))
    true = len(set(x) & set(y)) / len(set(x) | set(y))
    same = (near_duplicates.signature(x, 1024) == near_duplicates.signature(y, 1024)).mean()
    assert abs(same - true) < 0.08


def test_word_order_counts():
    assert not set(shingles("a b b a c")) & set(shingles("b a a b c"))
