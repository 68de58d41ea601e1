"""Secret scan, exact dedup, n-gram join and page extraction against plain rules."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm import exact_dedup, ngram_join, pages, secret_spans
from wordmill.llm.storage import stored

DOCS = "doc_id long, text string"


def test_secret_spans_and_masking(spark):
    key = "AKIA" + "ABCDEFGH12345678"  # made up for the test
    hexa = "0123456789abcdef01234567"  # made up for the test
    rows = [(1, f"x token=abcdef1 é {key} {hexa}"), (2, "secret=token:abcdef"), (3, None), (4, ""),
            (5, "see Zx81kQ0vBn3LmP9sT7yUa2Wd now"),  # made up for the test
            (6, "id 123e4567-e89b-12d3-a456-426614174000"), (7, "token: abc " * 500)]
    found = secret_spans.secret_spans(spark.createDataFrame([(*r, "x") for r in rows], f"{DOCS}, secrets string"))
    got = {r["doc_id"]: r for r in found.withColumn("masked", secret_spans.masked(F.col("text"), F.col("secrets"))).collect()}
    spans = {i: [(secret_spans.KINDS[s["kind"]], rows[i - 1][1][s["start"]:s["end"]]) for s in r["secrets"]] for i, r in got.items()}
    assert spans[1] == [("assign", "token=abcdef1"), ("access", key), ("hex", hexa)]
    assert got[1]["masked"] == "x [secret] é [secret] [secret]"
    assert spans[2] == spans[3] == spans[4] == spans[6] == spans[7] == []  # too short a value uses up the match
    assert spans[5] == [("entropy", "Zx81kQ0vBn3LmP9sT7yUa2Wd")]
    assert got[3]["masked"] is None


def test_secrets_in_paths_are_found_and_plain_paths_are_not(spark):
    hook = "com/services/T04QK7M2XPA/B05RN8W3LZC/q7Zx81kQ0vBn3LmP9sT7yUa2"  # made up for the test
    key = "wJ/k7MDENGbPxRfiCY9zQeT4uL0aSdHg2XvBnW1p"  # made up for the test
    plain = ["/home/user/MyProject2/source_files/Main-Page3", "docs/2024/Release-Notes/version2/Install/"]
    docs = spark.createDataFrame(list(enumerate([f"https://hooks.test.{hook}", f"key {key}", *plain])), DOCS)
    got = {r["doc_id"]: r["masked"] for r in secret_spans.secret_spans(docs).select(
        "doc_id", secret_spans.masked(F.col("text"), F.col("secrets")).alias("masked")).collect()}
    assert got == {0: "https://hooks.test.[secret]", 1: "key [secret]", 2: plain[0], 3: plain[1]}


def test_secrets_in_very_long_candidates(spark):
    # made up for the test
    texts = ["Abc1/" * 200_000, "Abcd" * 250_000 + "1/x", "/" + "ab-c1_D/" * 100_000, "see Zx81kQ0vBn3LmP9sT7yUa2Wd/" + "Abc1/" * 1000]
    found = secret_spans.secret_spans(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert [len(r["secrets"]) for r in found.orderBy("doc_id").collect()][0::2] == [0, 0]
    assert found.where("doc_id = 3").first()["secrets"]


def test_exact_copies_check_full_texts_when_digests_collide(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a  b"), (4, None), (5, " \t"), (6, "other"), (6, "other"), (None, "other"), (7, "x" * 200_000)]
    docs = stored(spark.createDataFrame([(*r, "f", 1) for r in rows], f"{DOCS}, file string, digest int").coalesce(1), "test")
    for digest in (exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256(text), 1, 0)):
        got = exact_dedup.exact_copies(docs.select("doc_id", "text"), digest).collect()
        assert len(got) == len(rows)
        assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == {
            (1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 5, 2), (5, 5, 2), (6, 6, 3), (None, 6, 3), (7, 7, 1)}
        assert sorted(r["doc_id"] for r in got if r["kept"]) == [2, 5, 6, 7]
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def _shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_ngram_join_equals_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "One two"), (-4, "one\x0btwo"), (-5, " \n"), (-6, "w " * 50_000), (None, "one two")]
    docs = docs.union(spark.createDataFrame(odd, DOCS))
    rows = docs.collect()
    for n, percent in ((3, 90), (5, 80)):
        sets = {r["doc_id"]: _shingles(r["text"], n) for r in rows if r["doc_id"] is not None}
        root = {i: i for i in sets}
        changed = True
        linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        while changed:
            changed = False
            for a, b in linked:
                if root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs, n, percent).collect()}
        assert got.pop(None) == (1, None)
        assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_ngram_join_finds_large_sets_at_the_bound(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(1500)] for _ in range(4)]
    texts = []
    for words in base:
        for _ in range(25):  # about half of these pairs are just similar enough
            copy = words[:]
            for at in rng.sample(range(len(copy)), rng.randint(5, 60)):
                copy[at] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [_shingles(t, 3) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert len(set(root)) > 8
    got = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert [r["component_id"] for r in sorted(got, key=lambda r: r["doc_id"])] == root


def test_sets_that_share_many_ngrams_meet_once(spark):
    rows = [(gram, i) for gram in range(50) for i in (1, 2, 3)] + [(50, 1), (50, 2)]
    got = ngram_join._meetings(spark.createDataFrame(rows, "gram long, id long")).collect()
    met = {}
    for r in got:
        met.setdefault(r["meeting"], []).append(r["id"])
    assert sorted(map(sorted, met.values())) == [[1, 2], [1, 2, 3]]


def test_texts_stay_where_they_are_when_copies_are_dropped(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c"), (4, None)], DOCS)
    kept = exact_dedup.without_copies(docs)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_ngram_join_ties_only_sets_that_may_be_similar():
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        sets = []
        for size in (12, 70, 300, 520, 3000):
            for _ in range(8):
                base = rng.integers(1, 1 << 63, size, dtype=np.uint64)
                base[0] = 7  # all sets have this one in common
                sets += [base, np.append(base, rng.integers(1, 1 << 63, size * (100 - percent) // percent, dtype=np.uint64))]
        rows = [(i, len(grams), ngram_join.sketch(grams, percent)) for i, grams in enumerate(sets)]
        links = {tuple(sorted(pair)) for pair in ngram_join.possible_links(rows, percent)}
        similar = {(i, i + 1) for i in range(0, len(sets), 2)}
        assert similar <= links
        assert all(sets[a].size < 100 for a, _ in links - similar)  # sketches of small sets are less sure


def test_page_text_keeps_the_article_only(spark):
    frame = ('<body class="has-ad"><div class="cookie-notice">We use</div><header>H</header><div class="x{}">{}</div>'
             '<div class="y{}"><p>Latest prices and offers from our partners all over the world</p></div><footer>f</footer>')
    article = '<h1>Big &amp; bold</h1><p>One <b>tw</b>o<br>three &lt; 4<p class="ad">Buy</p><ul><li>a\n b<li>c</ul>'
    long = article + "<p>" + "word " * 50 + "</p>"
    html = [frame.format(i, long, i) for i in range(3)] + [frame.format(9, article, 9), None, "", "<p>plain"]
    df = spark.createDataFrame([(i, "http://a.example/x", h, 0) for i, h in enumerate(html)],
                               "page_id long, url string, html string, path int")
    got = {r["page_id"]: r["text"] for r in pages.main_text(df).collect()}
    short = "Big & bold\nOne two three < 4\na b\nc"
    assert got[3] == short  # alone, the page would have named the longer box
    assert got[0] == short + "\n" + " ".join(["word"] * 50)
    assert (got[4], got[5], got[6]) == ("", "", "plain")
    assert not re.search("partners|Buy|We use", "".join(got.values()))


def test_page_text_keeps_what_surrounds_the_longest_part_of_an_article():
    body = "<p>" + "word " * 60 + "</p>"
    text = " ".join(["word"] * 60)
    for box in ("post", "x"):
        blocks = pages.page_blocks(f'<body><div class="{box}"><p>The lead of it.</p><div class="entry-content">{body}</div>'
                                   '<p>The end of it.</p></div><div class="offers"><p>Offers</p></div></body>')
        assert pages.article_text(blocks, pages.likely_article(blocks)) == f"The lead of it.\n{text}\nThe end of it."
    blocks = pages.page_blocks(f'<div class="post"><div class="lead">Lead</div><div class="text">{body}</div></div>')
    assert pages.article_text(blocks, pages.likely_article(blocks)) == f"Lead\n{text}"


def test_page_text_survives_marks_on_what_wraps_the_article():
    text = "word " * 60
    article = f'<nav><a href="/">Home</a></nav><div class="box"><h2>Big</h2><p>{text}</p></div><div class="ad">Buy</div>'
    talk = f'<div class="comments"><div class="text"><p>{text * 9}</p></div></div>'
    for start, end in (('<form id="aspnetForm">', "</form>Rights"), ('<div class="content has-sidebar">', "</div>"),
                       ('<div class="content sidebar">', "</div>"), ('<form><div class="page-content sidebar">', "</div></form>"),
                       ("<div>", "</div>")):
        blocks = pages.page_blocks(f"<body>{start}{article}{talk}{end}<footer>f</footer>")
        found = [text for _, text, _ in blocks if text != "Rights"]
        assert found == ["Big", text.strip()], start
    blocks = pages.page_blocks(f'<div class="sidebar"><article><p>{text}</p></article></div><p>Other</p>')
    assert pages.article_text(blocks, pages.likely_article(blocks)) == text.strip()
    assert pages.page_blocks('<form><input>Search</form><div class="ad"><p>Buy</p></div><article></article>') == []


def test_page_text_of_very_long_pages_without_end_tags():
    cells = [f"Cell {i} of the long table" for i in range(35_000)]
    start = time.monotonic()
    for page in ("<table><tr><td>" + "<td>".join(cells), "<div>" + "<div>".join(cells), "<ul><li>" + "<li>".join(cells)):
        blocks = pages.page_blocks(page)
        assert pages.article_text(blocks, pages.likely_article(blocks)).split("\n")[-30_000:] == cells[-30_000:]
    assert time.monotonic() - start < 60
    nested = pages.page_blocks("<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>")
    assert [(path, text) for path, text, _ in nested] == [("td>", "a"), ("td>td>", "b"), ("td>td>", "c"), ("td>", "d"), ("td>", "e")]
