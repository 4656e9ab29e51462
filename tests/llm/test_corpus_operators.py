"""Corpus operators against plain versions on small made-up rows."""

import hashlib
import math
import os
import tracemalloc
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import archives, jaccard, language_model, mixing, pieces, quality_classifier, quality_rules, suffixes, toxicity, vectors


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, bucket int").repartition(3).persist()


def words_of(text):
    return (text or "").encode().lower().split()


def test_components_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("marks", [4, 1 << 21])
def test_texts_read_again_are_those_wanted(spark, docs, texts, marks, monkeypatch):
    monkeypatch.setattr(jaccard, "MARKS", marks)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    wanted = spark.createDataFrame([(i, i * 10) for i in (2, 5, 64, 1000)], "doc_id long, node long")
    got = {(r.doc_id, bytes(r.text).decode(), r.node) for r in jaccard.texts_of(rows, wanted).collect()}
    assert got == {(i, t, i * 10) for i, t in texts if i in (2, 5, 64)}


@pytest.mark.parametrize("crowd", [1, 256])
def test_repeats_match_all_windows(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(x[k:k + 50] for x in data.values() for k in range(len(x) - 49))
    got = {r.doc_id: r for r in suffixes.remove_repeats(docs, length=50).collect()}
    for i, x in data.items():
        gone = [False] * len(x)
        for k in range(len(x) - 49):
            if seen[x[k:k + 50]] > 1:
                gone[k:k + 50] = [True] * 50
        left = bytes(b for b, g in zip(x, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(x), sum(gone), spans)
        assert got[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_suffixes_are_dealt_evenly():
    rng, buckets = np.random.default_rng(5), 16
    made_up = [rng.integers(97, 123, 4000, np.uint8).tobytes() for _ in range(100)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(100)), "text": pa.array(made_up, pa.binary())})
    held = np.zeros(buckets)
    for sent in suffixes._send_suffixes(200, buckets)([batch]):
        held[sent.column("bucket").to_numpy()] += [len(r.as_py()) for r in sent.column("runs")]
    assert held.max() < 1.5 * held.mean()


def test_language_model_matches_counts(docs, texts):
    tokens = {i: words_of(t) + [None] for i, t in texts}
    learn = [w for i, w in tokens.items() if i % 3]
    one, two = Counter(t for w in learn for t in w), Counter(p for w in learn for p in zip(w, w[1:]))
    n, v = sum(one.values()), len(one)
    chance = lambda t: (one[t] + 1) / (n + v + 1)
    for r in language_model.score_texts(docs, F.col("doc_id") % 3 == 0, strength=7.0).collect():
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(w), n, sum(one[t] > 0 for t in w))
        assert math.isclose(r.base_score, sum(math.log10(chance(t)) for t in w), rel_tol=1e-9)
        score = math.log10(chance(w[0])) + sum(math.log10((two[a, b] + 7 * chance(b)) / (one[a] + 7)) for a, b in zip(w, w[1:]))
        assert math.isclose(r.score, score, rel_tol=1e-9)


def test_pieces_match_the_library_and_come_back(docs, texts, piece_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    model = pieces.PieceModel(piece_file)
    got = {r.doc_id: r for r in pieces.decode_pieces(pieces.encode_texts(docs, model), model).collect()}
    for i, text in texts:
        assert got[i].pieces == (None if text is None else library.encode(text))
        # A white-space mark in a text stands for a space, as in the library.
        assert got[i].decoded == (None if text is None else bytearray(text.replace("▁", " ").encode()))


def test_unigram_states_find_the_best_sum():
    model = object.__new__(pieces.PieceModel)
    names = ["▁", "a", "b", "ab", "▁a", "ba", "bab"]
    model.ids, model.scores = {p: i for i, p in enumerate(names)}, [-3.0, -2.0, -2.0, -2.5, -2.2, -2.4, -4.0]
    model.merges, model.longest, model.unknown, model.bytes = False, 3, -20.0, {b: 100 + b for b in range(256)}

    def best(word):
        options = [(model.scores[model.ids[word[:k]]] + best(word[k:])[0], [model.ids[word[:k]], *best(word[k:])[1]])
                   for k in range(1, len(word) + 1) if word[:k] in model.ids]
        return max(options, default=(-1e9, [])) if word else (0.0, [])

    words = sorted(["▁abab", "▁ab", "▁babab", "▁aab", "▁b"])
    for word, ids in zip(words, pieces.Segmenter(model).encode(words)):
        assert math.isclose(sum(model.scores[i] for i in ids), best(word)[0])


def test_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in base[i % 40] + rng.normal(size=16) * 0.03 * (i >= 40)], i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [1.0, None], 0), (304, rows[0][1], None),
             (305, [float("nan")] * 16, 0), (306, [], 1)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=20).collect()}
    usable = [(i, np.array(v), g) for i, v, g in rows if g is not None and v and None not in v and 0 < np.abs(v).sum() < 1e9]
    links = found = 0
    for i, a, g in usable:
        n = sum(i != j and g == h and a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b) for j, b, h in usable)
        assert got[i].n_links <= n
        links, found = links + n, found + got[i].n_links
    assert found >= 0.9 * links > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(301, 307))


def test_archives_come_back_and_point_to_copies(spark, scratch_path):
    rows = [(1, "http://a", "long " * 300), (2, None, "long " * 300), (3, "http://c", "short"), (4, "http://d", "short"), (5, "", None)]
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_path)
    got = {r.page_id: r for r in archives.read_archives(written).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.writestr("first", b"1" * 500)
        package.writestr("second", b"2" * 300)
    with open(tmp_path / "a.zip", "rb") as file:
        members = archives.zip_members(file, (tmp_path / "a.zip").stat().st_size)
        assert [next(archives.read_ranges(file, [members[n]])) for n in ("first", "second")] == [b"1" * 500, b"2" * 300]


def test_mix_stays_within_a_block_of_the_weights(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = spark.createDataFrame([("big", 0.5), ("small", 0.3), (None, 0.2)], "source string, weight double")
    got = sorted(mixing.mix_sources(docs, weights, slots=1000).collect(), key=lambda r: r.position)
    assert len(got) == len({r.position for r in got}) == 900
    served = Counter()
    for t, r in enumerate(got[:400], 1):
        served[r.source] += 1
        assert all(abs(served[s] - w * t) < 1 for s, w in (("big", 0.5), ("small", 0.3), (None, 0.2)))


def test_mix_keeps_every_one_of_many_sources(spark):
    docs = spark.range(24_000).selectExpr("id as doc_id", "if(id < 12000, 'big', concat('site', id % 6000)) as source")
    weights = docs.select("source").distinct().selectExpr("source", "if(source = 'big', 6000, 1) as weight")
    got = sorted(mixing.mix_sources(docs, weights, slots=1000).collect(), key=lambda r: r.position)
    assert {r.doc_id for r in got} == set(range(24_000)) and len({r.position for r in got}) == len(got) == 24_000
    for n in range(1000, 24_000, 1000):
        assert abs(sum(r.source == "big" for r in got[:n]) - n / 2) < 150
    assert len({r.source for r in got[:12_200]}) > 5900  # each has had its first turn when half is read


@pytest.mark.parametrize("slots", [50, 333])
def test_mix_numbers_every_row_once_whatever_the_shares(spark, slots):
    docs = spark.range(20_350).selectExpr("id as doc_id", "if(id < 350, 'rare', concat('site', id % 20)) as source", "id % 7 as note")
    got = mixing.mix_sources(docs, mixing.balanced_weights(docs, 1.0), slots=slots)
    assert got.columns == ["doc_id", "source", "note", "slot", "position"]
    assert sorted(r.position for r in got.collect()) == list(range(20_350))


def test_corpus_keeps_the_order_of_the_mix(spark, scratch_path, monkeypatch, piece_file):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(piece_file))
    rows = [(i, "big" if i % 10 else "small", "en", f"text {i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    corpus_pipeline.mix(spark, docs, "").repartition(5).write.parquet(f"{scratch_path}/mix")
    got = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch_path}/mix"), "").orderBy("position").collect()
    assert len(got) == 1000 and all(r.restored for r in got)
    for n in range(40, 400, 40):  # weights are roots of the sizes, 30 and 10
        assert abs(sum(r.source == "small" for r in got[:n]) - n / 4) <= 1


def test_toxicity_tolerates_inserted_characters(spark):
    # Made-up labelled sentences; the insult is an invented word.
    fine = [(f"the weather in town {k} was mild. people are out, as you know.", 0) for k in range(120)]
    bad = [(f"the weather in town {k} was mild. you are a grobnik and {k} people know.", 1) for k in range(60)]
    machine = toxicity.train_toxicity(spark.createDataFrame(fine + bad, "text string, toxic int"))
    new = [(1, "what a grobnik he is"), (2, "what a gro-bnik he is"), (3, "what a nice market it is"), (4, None), (5, ""),
           (6, "what a supergrobnik he is"), (7, "hello people,grobnik"), (8, "他是一个grobnik吗"),
           (9, "what a gro--bnik he is"), (10, "what a g-r-o-b-n-i-k he is"), (11, "what a g.r*o_b.nik he is")]
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id int, text string"), machine).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1, 7: 1, 8: 1, 9: 1, 10: 1, 11: 1}


def test_toxicity_learns_rare_insults(spark):
    # Made-up labelled sentences; both insults are invented words, and "quarzel" stands in copies of one text only.
    fine = [(f"the weather in town {k} was mild. people are out, as you know.", 0) for k in range(900)]
    bad = [(f"the weather was mild. you are a grobnik and {k} people know.", 1) for k in range(600)]
    bad += [(f"the weather was mild. you are a zix, as {k} people know.", 1) for k in range(25)]
    bad += [(f"town {k}. what a grobnik. the quarzel is out.", 1) for k in range(40)]
    machine = toxicity.train_toxicity(spark.createDataFrame(fine + bad, "text string, toxic int"))
    marks = {bytes(x).rstrip(b"\0") for x in machine.landmarks}
    assert {b"grobn", b"zix"} <= marks and b"quarz" not in marks
    new = spark.createDataFrame([(1, "what a zix he is"), (2, "what a nice market it is")], "doc_id int, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(new, machine).collect()} == {1: 1, 2: 0}


def test_two_inserted_letters_leave_a_likeness():
    # The insult is an invented word.
    marks = np.frombuffer(b"grobn\0\0\0", np.uint8).reshape(1, -1)
    texts = pa.record_batch({"text": ["a groxxbnik", "a gxroxbnik", "a fine day"]})
    kernels, doc = toxicity._near_sentences(texts, marks)
    assert doc.tolist() == [0, 1] and (kernels > 0).all()


def test_quality_statistics_and_grades(spark):
    rows = [(1, "a b c d e x a b c d e\nsame line\nsame line\n\n"), (2, None), (3, "##é $"), (4, "")]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[1][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")] == [15, 27, 1, 10]
    assert (got[3].n_symbols, got[3].word_chars, got[2].n_words, got[4].n_words) == (3, 4, 0, 0)
    rated = [(f"{w} text number {k}", g) for k in range(80) for g, w in enumerate(("awful", "plain", "superb"))]
    model = quality_classifier.train_grades(spark.createDataFrame(rated, "text string, grade int"))
    new = spark.createDataFrame([(0, "awful text"), (1, "plain text"), (2, "superb text"), (3, None)], "doc_id int, text string")
    grades = {r.doc_id: r for r in quality_classifier.grade_texts(new, model).collect()}
    assert grades[0].expected_grade < grades[1].expected_grade < grades[2].expected_grade
    assert all(r.above[0] >= r.above[1] for r in grades.values())


def test_empty_tables(spark, docs, piece_file):
    none = docs.limit(0)
    model = pieces.PieceModel(piece_file)
    machine = toxicity.train_toxicity(none.withColumn("toxic", F.lit(1)))
    results = [jaccard.jaccard_components(none), suffixes.remove_repeats(none), language_model.score_texts(none, F.lit(False)),
               quality_rules.judge_quality(none), toxicity.score_toxicity(none, machine), pieces.encode_texts(none, model),
               quality_classifier.grade_texts(none, quality_classifier.train_grades(none.withColumn("grade", F.lit(1)))),
               mixing.mix_sources(none.withColumn("source", F.lit("a")), none.select(F.lit("a").alias("source"), F.lit(1.0).alias("weight"))),
               vectors.near_duplicate_vectors(none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding", "1 as label"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeats_leave_whole_characters(spark):
    # Both characters before it end in the same byte, so the repeat begins within them; it ends with the space.
    shared = "ä" * 150
    docs = spark.createDataFrame([(1, "x \ufffd é" + shared + " end 🙂", 0, "s"), (2, "y ©" + shared + " fin", 0, "s"), (3, "\ufffd", 0, "s"), (4, None, 0, "s")],
                                 "doc_id long, text string, n_chars long, source string")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    assert got == {1: ("x \ufffd end 🙂", 9), 2: ("y fin", 5), 3: ("\ufffd", 1), 4: (None, None)}


def test_toxicity_compares_little_text_at_once():
    words = " ".join(f"w{i:06d}x" for i in range(400_000)).encode()  # made up for the test
    texts = [words[i:i + 4000] for i in range(0, len(words), 4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array([0] * len(texts), pa.int32())], ["text", "toxic"])
    tracemalloc.start()
    found = sum(part.num_rows for part in toxicity._count_beginnings([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found and peak < 150e6, peak


def test_surroundings_of_suffixes_are_sent_some_at_a_time(monkeypatch):
    monkeypatch.setattr(suffixes, "SLICE_BYTES", 1000)
    run = {"start": 0, "count": 10, "key": 1, "state": 1}
    kind = pa.list_(pa.struct([("start", pa.int32()), ("count", pa.int32()), ("key", pa.int64()), ("state", pa.int32())]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(50), pa.int64()), pa.array([b"x" * 100] * 50), pa.array([[run]] * 50, kind)],
                                       ["doc", "text", "runs"])
    sent = [part.num_rows for part in suffixes._send_windows(20, 4)(iter([batch]))]
    assert sum(sent) == 50 and max(sent) == 10
