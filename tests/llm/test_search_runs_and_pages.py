"""Lexical search, repeated word runs and page texts against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import duckdb
import pytest

from marketlens.llm import lexical_search, main_text, queries, word_runs

COLUMNS = "doc_id long, text string, m string, term int, item string"


@pytest.fixture(scope="module")
def documents(texts):
    more = ["Grüße, GRÜSSE and x2-y2", "x2 " * 700, "a\x00b", "...", texts[0][1].upper()]
    return [*texts, *enumerate(more, len(texts) + 1), (texts[1][0], "one id twice"), (None, "one without id")]


@pytest.fixture(scope="module")
def docs(spark, documents):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in documents], COLUMNS).repartition(3).persist()


def terms_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def best_documents(documents, items, k):
    held = [(i, Counter(terms_of(t))) for i, t in documents if i is not None and terms_of(t)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, terms in items.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("k, block, at_once", [(7, 1024, 500), (100, 4, 3), (1, 1, 500)])
def test_search_scores_every_document(spark, documents, docs, k, block, at_once, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", 16 * block)
    rows = [(n, documents[n][1]) for n in (0, 3, 7, 20)] + [(7, "two grüße"), (90, None), (91, "?!"), (92, "unheard"), (93, "x2 x2 one")]
    items = {}
    for n, text in rows:
        items.setdefault(n, set()).update(terms_of(text))
    asked = spark.createDataFrame([(n, t, 1) for n, t in rows], "item_id long, text string, score long")
    got = lexical_search.search(lexical_search.build_index(docs), asked, k, at_once).collect()
    assert len(got) == len({(r.item_id, r.rank) for r in got})
    assert {tuple(r) for r in got} == best_documents(documents, items, k)


def test_search_of_and_in_nothing(spark, docs):
    none, asked = docs.limit(0), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), asked).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), asked.limit(0)).count() == 0


def test_ranked_documents_match_sql(spark, odd_dir):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd_dir}/{table}.parquet'")
    got = {tuple(r) for r in queries.ranked_documents(spark, odd_dir).collect()}
    assert got == set(con.sql(queries.RANKED_SEARCH_SQL).fetchall())


def runs_of(words):
    """Every stretch that keeps a period for four rounds and six words, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, length, q) for (s, length), q in found.items())


def repetitive_text(rng, depth=0):
    if depth > 3 or rng.random() < 0.4:
        return [rng.choice("abcdef"[:rng.choice([1, 2, 6])]) for _ in range(rng.randint(0, 12))]
    if rng.random() < 0.7:
        part = repetitive_text(rng, depth + 1)
        return (part * rng.randint(1, 9))[:300 - rng.randint(0, 5)]
    return repetitive_text(rng, depth + 1) + repetitive_text(rng, depth + 1)


def test_runs_match_all_periods(spark, documents):
    rng = random.Random(11)
    rows = [*documents, *((1000 + i, " ".join(repetitive_text(rng))) for i in range(400)), (5000, "na " * 9000), (5001, "ab  cd\n" * 5)]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], COLUMNS).repartition(2)
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in word_runs.collapse_runs(docs).collect())
    expected = Counter()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if i != 5000 else [(0, 9000, 1)]
        again = {k for s, length, q in runs for k in range(s + q, s + length)}
        expected[i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in again)] += 1
    assert got == expected


def test_digests_describe_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (2, None)], "doc_id long, text string")
    one, none = queries.digest_runs(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 1, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


ARTICLE = "A headline &amp; more\nThe first   part has <b>bo</b>ld words&nbsp;and a <a href='/x'>link</a> in it.<br>\nShort.\n" + "word " * 40
# Made-up pages around the same article, marked up in different ways.
PAGES = {
    "sections": "<html><head><title>T</title><style>p {margin: 0}</style></head><body><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav>"
                "<div class=ad>Buy this now while it is cheap</div><article>{}</article><footer>&copy; somebody</footer>",
    "classes": "<body class='has-sidebar'><div id='cookie-notice'>We would like to store cookies on your machine.</div><div class='post-content'>{}"
               "<form><label>Your address</label></form></div><div class='comments'><p>I liked this a lot and will come back soon for more of it.</div>",
    "wrapping form": "<form id=page><script>var t='<p>no</p>';</script><header>Site</header><main>{}<aside>Read more like this</aside></main></form>",
    "plain": "<div><a>Home</a></div><div><a>News</a></div><div><a>Sport</a></div>{}<div><a>Privacy</a> <a>Imprint</a></div><div>All rights kept</div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_main_text_of_layouts(layout):
    first, second, short, last = ARTICLE.split("\n")
    if layout == "plain":  # nothing but length and links tells what is what
        short = last
    page = PAGES[layout].replace("{}", f"<h1>{first}</h1><p>{second}<p>{short}</p><!-- <p>no</p> --><p title='a>b'>{last}</p>")
    text = main_text.extract(page, main_text.default_tree())
    assert text.split("\n") == ["A headline & more", "The first part has bold words and a link in it.", short.strip(), last.strip()]


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain words", "<p", "<article>cut off in a <b", "<script>never closed", "<article>" + "<p>one two</p>" * 20000, "a < b & c > d"]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r.found for r in rows.withColumn("found", main_text.main_text("html")).collect()}
    assert (got[0], got[1], got[3], got[5]) == ("", "", "", "")
    assert got[4] == "cut off in a"
    assert got[6] == "\n".join(["one two"] * 20000)


def test_tree_learns_its_labels():
    rows, labels = main_text.labelled_blocks()
    tree = main_text.default_tree()
    right = [(main_text.share_of(tree, r) >= 0.5) == y for r, y in zip(rows, labels)]
    assert sum(right) >= 0.95 * len(right)
