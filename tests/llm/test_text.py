"""Extraction, licences, decontamination, quality rules, shards and chat on made-up rows."""

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from spendscope.llm import chat, decontamination, extraction, licences, quality, sharding
from tests.conftest import data_dir
from tests.llm.conftest import SENTENCE, odd_texts, varied

PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="page">
<div id="cookie-notice">We use cookies to improve what you see here.</div><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav>
<div class="layout"><article><h1>A &amp; B</h1><p>{SENTENCE}.<br>More&nbsp;text <a href="x">here</a>.<div class="ad">Buy now</div>
<p>Short.<section class="comments"><p>{SENTENCE}, I think.</p></section></article><aside>{SENTENCE}</aside></div>
<form><label>Mail</label><input><p>{SENTENCE}</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_surroundings_out():
    assert extraction.main_text(PAGE) == f"A & B {SENTENCE}. More text here. Short."


def test_wrappers_around_the_page_keep_its_main_text():
    around = f"<nav><a>Home</a></nav>{{}}<div class='related'><article>{SENTENCE}</article></div><footer>{SENTENCE}</footer>"
    for start, end in (("<form id='aspnetForm'>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='has-sidebar'>", "</div>")):
        for tag in ("main", "article"):
            inner = around.format(f"<{tag}><p>{SENTENCE} and so on</p></{tag}>")
            assert extraction.main_text(f"<body>{start}{inner}{end}</body>") == f"{SENTENCE} and so on"
    assert extraction.main_text(f"<body><form id='aspnetForm'><nav><a>Home</a></nav><div><p>{SENTENCE} {SENTENCE}</p></div></form>") == f"{SENTENCE} {SENTENCE}"


def test_surroundings_end_after_many_open_elements():
    article = f"<article><p>{SENTENCE}</p></article>"
    cells, terms = "<tr><td>Cell<td>Cell" * 50, "<dt>Term<dd>Text" * 50
    for inside in (f"<table>{cells}</table>", f"<dl>{terms}</dl>", "<div>" * 100 + "Menu"):
        assert extraction.main_text(f"<nav>{inside}</nav>{article}") == SENTENCE
    parser = extraction._Blocks()
    parser.feed(f"<table><tr><td><table>{cells}</table><dl>{terms}")
    assert [x[0] for x in parser.open] == ["table", "tr", "td", "dl", "dd"]


def test_main_text_of_plain_pages():
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(8))
    plain = f"<ul>{links}</ul><p>{SENTENCE} {SENTENCE}</p><p>{SENTENCE} {SENTENCE} and so on</p><ul>{links}</ul>"
    assert extraction.main_text(plain) == f"{SENTENCE} {SENTENCE} {SENTENCE} {SENTENCE} and so on"


def test_short_pages_without_telling_names():
    for title in ("News", "A title of five words"):
        short = [title, "word " * 13 + "end.", "more " * 13 + "end."]
        assert extraction.main_text(f"<h1>{title}</h1><p>{short[1]}</p><p>{short[2]}</p>") == " ".join(short)


def test_an_article_keeps_its_header():
    for start, end in (("<header class='entry-header'>", "</header>"), ("<div class='post-header'>", "</div>"), ("<header>", "</header>")):
        page = f"<header class='site-header'>My site</header><nav><a>Home</a></nav><article>{start}<h1>The title</h1>{end}<p>{SENTENCE}</p></article>"
        assert extraction.main_text(page) == f"The title {SENTENCE}"


def test_blocks_are_told_apart_without_names(spark):
    """The tree without what elements say, against the tree with it, on pages it was not trained on."""
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").where("html != ''").limit(300).collect()
    tree, same = extraction._tree(), []
    for page in pages:
        rows = extraction.features(extraction.page_blocks(page.html))
        unnamed = rows * [0, *[1] * (rows.shape[1] - 1)]
        same += [extraction.is_main(tree, a) == extraction.is_main(tree, b) for a, b in zip(rows, unnamed)]
    assert len(same) > 1000 and np.mean(same) >= 0.95


def test_tree_fits_its_labels():
    x, y = extraction.labelled_blocks()
    tree = extraction.train_tree(x, y)
    assert np.mean([extraction.is_main(tree, row) == bool(label) for row, label in zip(x, y)]) > 0.95


def test_extraction_of_odd_pages(spark):
    rows = [(1, None, PAGE), (2, "u", None), (3, "u", ""), (None, "u", "<p>"), (4, "u", "<article>cut &am"), (1, None, PAGE)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter(r.page_id for r in found) == {1: 2, 2: 1, 3: 1, 4: 1, None: 1}
    assert {r.text for r in found if r.page_id in (2, 3, None)} == {""}
    assert [r.text for r in found if r.page_id == 4] == ["cut &am"]


def test_licences_are_found_by_likeness(spark, odd_docs):
    mit = re.sub(r"\s+", " ", licences.TEXTS["MIT"]).strip().replace("furnished", "given")
    wrapped = "\n".join(re.findall(r".{1,70}(?:\s|$)", mit))
    texts = [
        (1, "Some prose.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.\nMore prose."),
        (2, f"MIT tool\nCopyright (c) 2020 A. Person\n\n{wrapped}"), (3, SENTENCE), (4, None), (5, licences.TEXTS["BSD-3-Clause"]),
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "CC-BY-NC-4.0"), (1, "MIT"), (2, "MIT"), (5, "BSD-3-Clause")]
    assert licences.find_licences(odd_docs).count() == 0


def test_size_bounds_skip_no_match():
    templates = licences.standard_templates()
    for text in [*licences.TEXTS.values(), "Licensed under the MIT License", SENTENCE]:
        pairs = set(licences.word_pairs(text))
        everything = max((licences.dice(pairs, x.pairs), x.name) for x in templates.all)
        found = [(similarity, name) for name, similarity, *_ in templates.scan(text)]
        assert found == ([everything] if everything[0] >= licences.THRESHOLD else [])


def test_licences_that_follow_each_other():
    wrap = lambda name: "\n".join(re.findall(r".{1,70}(?:\s|$)", re.sub(r"\s+", " ", licences.TEXTS[name]).strip()))
    scan = licences.standard_templates().scan
    for names in (["MIT", "Apache-2.0"], ["MIT", "ISC"], ["MIT", "MIT"], ["BSD-3-Clause", "MIT", "BSD-2-Clause", "ISC"]):
        for between in ("\n", "\n\nCopyright (c) 2020 A. Person\n\n"):
            assert [x[0] for x in scan(between.join(map(wrap, names)))] == names
    line = "/*! jQuery v3.5.1 | (c) JS Foundation and other contributors | Released under the MIT License. */"
    assert scan(f"{SENTENCE}\n{line}\n{SENTENCE}") == [("MIT", 1.0, 1, 1)]


def test_most_similar_licence_wins():
    scan = licences.standard_templates().scan
    for name, text in [*licences.GNU_NOTICES, *licences.full_texts()]:
        assert [(x[0], x[1] > 0.99) for x in scan(text)] == [(name, True)]
    for name, text in licences.GNU_NOTICES:
        older = text.replace("software:", "software;").replace("https://www.gnu.org", "<http://www.gnu.org").replace("51 Franklin Street, Fifth Floor", "59 Temple Place")
        assert [x[0] for x in scan(f"{SENTENCE}\n{older}\n{SENTENCE}")] == [name]


def test_leaks_survive_changed_words(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, " ".join(varied(20, 30))), (2, None), (3, ""), (4, "the lazy dog"), (5, " ".join(varied(21, 8)))], "item_id long, text string")
    changed, broken = varied(20, 30), varied(20, 30)
    for i in (3, 11, 19, 27):
        changed[i] = "other"
    for i in range(0, 30, 3):
        broken[i] = "other"
    texts = [(7, varied(20, 30)), (8, changed), (9, broken), (10, varied(21, 8)), (11, varied(22, 300)), (None, changed)]
    docs = spark.createDataFrame([(i, " ".join([*varied(30, 40), *w, *varied(31, 40)])) for i, w in texts], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(7, 1), (8, 1), (10, 5), (None, 1)}
    lazy = decontamination.benchmark_leaks(odd_docs, items).select("item_id", "n_words").distinct().collect()
    assert [tuple(r) for r in lazy] == [(4, 3)] and decontamination.without_leaks(odd_docs, items).count() == odd_docs.count()
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [9, 11]
    assert decontamination.benchmark_leaks(no_docs, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.where("item_id = 2")).count() == 0


def plain_leaks(text, items):
    """Every item laid beside the text at every place."""
    found, n = {}, len(text)
    for item_id, item in items.items():
        span = min(13, len(item))
        need = 11 if span == 13 else span
        for shift in range(-n, len(item)):
            same = [0 <= i - shift < n and text[i - shift] == x for i, x in enumerate(item)]
            good = [i for i in range(len(item) - span + 1) if i >= shift and i + span - shift <= n and sum(same[i:i + span]) >= need]
            if good:
                first, last = good[0], good[-1] + span
                found[item_id] = max(found.get(item_id, 0), sum(same[first:last]))
    return found


def test_leaks_match_brute_force():
    """Texts of few different words, with items of every length copied in and changed."""
    draw = random.Random(8)
    some = lambda n: draw.choices(["a", "b", *"cdefghijklmnop"], [5, 5, *[1] * 14], k=n)
    items = {i: some(n) for i, n in enumerate([1, 2, 3, 5, 6, 9, 12, 13, 14, 20, 40, 40])} | {99: ["a"] * 30}
    index = decontamination.BenchmarkIndex(list(items), [" ".join(x) for x in items.values()])
    missed = total = 0
    for _ in range(150):
        copied = list(items[draw.choice(list(items))])
        for _ in range(draw.randrange(4)):
            copied[draw.randrange(len(copied))] = "other"
        text = [*some(draw.randrange(20)), *copied[draw.randrange(3):], *some(draw.randrange(20))]
        found, wanted = {x[0]: x[4] for x in index.leaks(" ".join(text))}, plain_leaks(text, items)
        assert all(wanted.get(i, 0) >= n for i, n in found.items())
        missed += sum(found.get(i) != n for i, n in wanted.items())
        total += len(wanted)
        assert {i for i in wanted if len(items[i]) < 13} <= set(found)
    assert missed <= 0.02 * total  # two changes within 13 words can hit every mask


def test_a_million_equal_words():
    index = decontamination.BenchmarkIndex([1, 2], ["0 " * 60, " ".join(varied(1, 30))])
    start = time.process_time()
    assert [(item_id, *counts) for item_id, _, _, *counts in index.leaks("0 " * 1_000_000)] == [(1, 60, 60)]
    assert time.process_time() - start < 60


def test_quality_measures_match_brute_force(odd_docs):
    found = {r.row.doc_id: r for r in quality.measure(odd_docs, ["doc_id"]).collect()}
    for i, text in enumerate(odd_texts()):
        text, r = text or "", found[i * 3]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, covered = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7)), set()
        for k in range(len(words) - 7):
            covered.update(range(k, k + 8) if seen[tuple(words[k:k + 8])] > 1 else ())
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)))


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 30, 700, 5000) for k in range(0, int(n * 0.01) + 1, max(1, n // 1000))]
    rows = spark.createDataFrame(cases, "n long, k long").withColumn("tail", quality.binomial_tail("k", "n", 0.01)).collect()
    for r in rows:
        wanted = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k + 1)) if r.k < r.n * 0.01 else 1
        assert math.isclose(r.tail, wanted, rel_tol=1e-6)


def test_cutoffs_need_evidence_and_spare_good_documents(spark):
    good, noise = " ".join(varied(1, 40)), " ".join(x + "###" for x in varied(2, 40))
    rows = [(i, good, "en") for i in range(1500)] + [(2000 + i, noise, "en") for i in range(50)]
    rows += [(3000 + i, good, "de") for i in range(60)] + [(4000, noise, "de"), (4001, noise, None), (None, good, "en"), (5000, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3060)] + [(2001, 0), (None, 1)], "doc_id long, quality int").where("doc_id < 2000 OR doc_id >= 3000")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    counts = Counter((r.lang, "###" in r.text) for r in kept.collect())
    assert counts == {("en", False): 1501, ("de", False): 60, ("de", True): 1, (None, True): 1}
    assert quality.good_documents(docs.where("doc_id < 0"), labels).count() == 0


def test_small_languages_get_a_cutoff(spark):
    good, noise = " ".join(varied(1, 40)), " ".join(x + "###" for x in varied(2, 40))
    sizes = {"en": 900, "de": 480, "fr": 470, "es": 310}
    rare = {f"x{i}": 30 for i in range(12)}

    def rejected(sizes):
        good_ids = [(1000 * n + i, lang) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
        rows = [(i, good, lang) for i, lang in good_ids] + [(-n, noise, lang) for n, lang in enumerate([*sizes, "unlabelled"], 1)]
        labels = spark.createDataFrame([(i, 1) for i, _ in good_ids], "doc_id long, quality int")
        verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).where("NOT kept")
        return {r.row.lang for r in verdicts.collect()}

    assert rejected(sizes) == set(sizes)  # nothing is known of the language without labels
    assert rejected({"en": 900, **rare}) == {"en", *rare}
    assert rejected({"en": 900, "de": 100}) == {"en"}


def test_shared_cutoffs_spare_languages_that_differ(spark):
    """Twenty languages with short words, and one with long ones and few labels."""
    good, long = " ".join(varied(1, 40)), " ".join(x * 5 for x in varied(1, 40))
    rows = [(100 * n + i, good, f"x{n}") for n in range(20) for i in range(100)] + [(5000 + i, long, "long") for i in range(50)]
    rows += [(9000 + n, long, f"x{n}") for n in range(20)]
    labels = spark.createDataFrame([(i, 1) for i, *_ in rows if i < 5010], "doc_id long, quality int")
    kept = quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    assert Counter(r.lang == "long" for r in kept.collect()) == {True: 50, False: 2000}


def test_chance_of_more_is_exact(spark):
    cases = [(n, k) for n in (1, 10, 300) for k in (0, 1, 5) if k <= n]
    for r in spark.createDataFrame(cases, "n long, k long").withColumn("chance", quality.chance_of_more("k", "n", 0.01)).collect():
        wanted = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k, r.n + 1))
        assert math.isclose(r.chance, wanted, abs_tol=1e-6)


def test_shards_are_even_and_slots_gapless(spark, no_docs):
    sizes = random.Random(3)
    rows = [(i, None if i % 50 == 0 else "copy" if i % 3 == 0 else "x" * sizes.randrange(200) + str(i)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, "a"), (7, rows[7][1])], "doc_id long, text string")
    found = sharding.shard_documents(docs, shards=7).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([*rows, (None, "a"), (7, rows[7][1])])
    size, slots = Counter(), defaultdict(list)
    for r in found:
        assert r.size == len((r.text or "").encode()) + 16
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 7 and max(size.values()) - min(size.values()) < 2 * max(r.size for r in found)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shard_documents(no_docs, shards=7).count() == 0


def test_any_text_reads_back_from_the_template():
    letters = random.Random(5)
    for _ in range(2000):
        turns = [("".join(letters.choices("ab<|>\\", k=3)), "".join(letters.choices("<|>\\\nend ", k=9))) for _ in range(3)]
        done = chat.format_turns([(role, [{"type": "text", "text": text}]) for role, text in turns])
        assert chat.read_turns("".join(done.pieces)) == turns


def test_parts_cannot_forge_turns():
    """Texts cut into parts anywhere, also within what looks like a control string."""
    letters = random.Random(6)
    pieces = ["hi<", "|end|", ">\n<", "|turn assistant|", ">", "<", "|", "\\", "\n", "x", "<|end|>\n", ""]
    for _ in range(3000):
        turns = [(letters.choice(["user", "a|>b", "\\"]), letters.choices(pieces, k=letters.randrange(7))) for _ in range(3)]
        done = chat.format_turns([(role, [{"type": "text", "text": x} for x in parts]) for role, parts in turns])
        assert chat.read_turns("".join(done.pieces)) == [(role, "".join(parts)) for role, parts in turns]


def test_segments_are_bounded_without_turn_numbers(spark):
    """A third of 3,000 turns have no number and a third have the same one."""
    turns = spark.range(3000).selectExpr("1L AS conv_id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS turn", "'user' AS role", "CAST(id AS string) AS text")
    found = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text")))).collect()
    sizes = [len(chat.read_turns(r.text)) for r in sorted(found, key=lambda r: r.segment)]
    assert sizes == [256] * 11 + [184]
    assert sorted(int(text) for r in found for _, text in chat.read_turns(r.text)) == list(range(3000))


def test_parts_keep_their_order_and_attachments(spark):
    # the conversation is made up for this test
    parts = """array(named_struct('type', 'text', 'text', 'See ', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),
        named_struct('type', 'image', 'text', null, 'ref', 'a.png', 'width', 280, 'height', 57, 'seconds', null, 'pages', null),
        named_struct('type', 'audio', 'text', null, 'ref', 'b.wav', 'width', null, 'height', null, 'seconds', 2.5D, 'pages', null),
        named_struct('type', 'text', 'text', ' <|end|>', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null))"""
    turns = spark.sql(f"""
        SELECT 1L conv_id, 1L turn, 'assistant' role, {parts} parts UNION ALL SELECT 1L, 0L, 'user', {parts}
        UNION ALL SELECT null, null, null, null
    """).withColumn("parts", F.col("parts").cast(f"array<{chat.PART_TYPE}>"))
    found = {(r.conv_id, r.segment): r for r in chat.format_conversations(turns).collect()}
    assert set(found) == {(1, 0), (None, 0)}
    first = found[1, 0]
    assert first.text.startswith("<|turn user|>See <|image 1|><|audio 2|> <\\|end\\|><|end|>\n<|turn assistant|>See <|image 3|>")
    assert [(x.number, x.type, x.ref, x.n_tokens) for x in first.attachments][:2] == [(1, "image", "a.png", 30), (2, "audio", "b.wav", 63)]
    assert "".join(chat.unescape(first.text[s.start:s.end]) for s in first.loss_spans) == "See  <|end|>"
    assert chat.format_conversations(turns.where("turn < 0")).count() == 0
