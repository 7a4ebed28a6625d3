"""Operators on texts against brute force, on small rows made up for the tests."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from statefold.llm import decontamination, language_id, language_model, license_scan, near_duplicates, quality, textbytes
from statefold.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Invented odd texts: null, empty, only signs, one letter, a very long one.
ODD = [None, "", " \n\t ", "!!! ???", "A", "É", "a b c", "x" * 50_000, "wort " * 30_000]


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def frame(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_word_hashes_ignore_place_and_case():
    column = pa.array(["Haus und Hof", None, "und", "HOF haus", "É"])
    data, offsets = textbytes.joined_bytes(column)
    starts, ends = textbytes.word_spans(data, textbytes.NON_WHITESPACE)
    words = textbytes.span_hashes(data, starts, ends)
    assert len(words) == 7 and len(set(words.tolist())) == 4
    assert words[0] == words[5] and words[1] == words[3] and words[2] == words[4]
    assert np.searchsorted(starts, offsets).tolist() == [0, 3, 3, 4, 6, 7]


def similarity(a, b):
    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else {}

    x, y = collections.Counter(shingles(a)), collections.Counter(shingles(b))
    either = sum((x | y).values())
    return sum((x & y).values()) / either if either else 0.0


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        words = sentence(rng, 120).split()
        texts += [" ".join(words), " ".join(words).upper() + "."]
        for edits in (1, 2, 4, 9):
            copy = list(words)
            for i in rng.sample(range(120), edits):
                copy[i] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(words * 3))  # the same shingles, three times as often
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))
    kept = near_duplicates.without_near_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("block, small", [(512, 64), (32, 64), (512, 1_000)])
def test_pairs_are_found_among_texts_that_share_a_passage(spark, monkeypatch, block, small):
    # Invented texts: all share a passage and are 0.75 alike, each pair is 0.84 alike.
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small)
    rng = random.Random(5)
    shared, texts = sentence(rng, 300), []
    for _ in range(150):
        own = sentence(rng, 50, "klmnopqrst").split()
        texts.append(f"{shared} {' '.join(own)}")
        for i in range(5, 50, 8):
            own[i] = "changed"
        texts.append(f"{shared} {' '.join(own)}")
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[0], texts[2])
    found = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i - i % 2 for i in range(300)}


def test_links_of_a_crowded_block_grow_with_its_rows():
    # Invented texts: 20 families of 10, alike within and 0.7 alike across, so that most pairs need the exact comparison.
    rng = random.Random(6)
    shared, texts = sentence(rng, 240), []
    for _ in range(20):
        own = sentence(rng, 50, "klmnopqrst").split()
        texts += [f"{shared} {' '.join(own[:k] + ['changed'] + own[k + 1:])}" for k in range(10)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(200), "text": texts})
    sets = next(near_duplicates._shingle_sets(iter([batch]))).column("shingles")
    n = len(texts)
    columns = {"bucket": [1] * n, "low": [0] * n, "high": [0] * n, "own": [0] * n, "doc_id": range(n), "group": range(n)}
    block = pa.RecordBatch.from_pydict(columns | {"sketch": [bytes(near_duplicates.COMPONENTS)] * n, "shingles": sets})
    links = next(near_duplicates._joining_links(iter([block]))).to_pydict()
    assert len(links["a"]) == 180 and all(a // 10 == b // 10 for a, b in zip(links["a"], links["b"]))
    assert all(similarity(texts[a], texts[b]) >= 0.8 for a, b in zip(links["a"], links["b"]))


def test_only_rows_that_resemble_another_group_are_compared_by_shingles():
    # Invented sketches: 100 rows of one group, one row of another that is like three of them, and one like none.
    sketches = [bytes([k % 97 + 1]) * near_duplicates.COMPONENTS for k in range(100)]
    sketches[:3] = [sketches[0]] * 3
    sketches += [sketches[0], bytes([250]) * near_duplicates.COMPONENTS]
    n = len(sketches)
    rows = {"bucket": [1] * n, "low": [0] * n, "high": [0] * n, "own": [0] * n, "doc_id": range(n), "group": [0] * 100 + [100, 101]}
    block = pa.RecordBatch.from_pydict(rows | {"sketch": sketches})
    kept = pa.Table.from_batches(near_duplicates._doubtful_rows(iter([block])))
    alike = [i for i in range(n) if sketches[i] == sketches[0]]
    assert kept.column("doc_id").to_pylist() == alike and kept.schema.names == block.schema.names


def test_few_links_are_joined_by_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.range(49).selectExpr("id AS a", "id - id % 7 AS b")
        found = connected_components(links)
        assert found.rdd.getNumPartitions() <= 2
        assert {r.id: r.component for r in found.collect()} == {i: i - i % 7 for i in range(49)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_without_or_with_repeated_ids_are_judged_alone(spark):
    # Rows made up for the test: two have no id, two repeat id and text.
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(None, "a clean text of its own"), (None, item), (7, "the same text stands here twice"), (7, "the same text stands here twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontamination.without_contaminated(docs, benchmark).collect()
    assert sorted(r.text for r in clean) == sorted(text for _, text in rows if text != item)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    a, b = np.repeat(shingles[:300], 5), np.repeat(shingles[:300], rng.integers(1, 10, 300))
    owner = np.concatenate([np.zeros(len(a), int), np.ones(len(b), int)])
    count = np.bincount(np.searchsorted(np.sort(shingles[:300]), b))
    expected = np.minimum(5, count).sum() / np.maximum(5, count).sum()
    # Many signatures of the same two sets, told apart by a different start value each time.
    agree = []
    for salt in range(60):
        found = near_duplicates.signatures(textbytes.mix(np.concatenate([a, b]) + np.uint64(salt)), owner, 2)
        agree.append((found[0] == found[1]).mean())
    assert abs(np.mean(agree) - expected) < 0.02


def test_large_bucket_is_linked_across_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(0)
    base = rng.integers(0, 256, near_duplicates.COMPONENTS).astype(np.uint8)
    rows = []
    for i in range(100):
        row = base.copy()
        row[rng.integers(0, len(row), 5)] = rng.integers(0, 256, 5)
        rows.append(row.tobytes())
    batch = pa.RecordBatch.from_pydict({"bucket": [1] * 100, "doc_id": list(range(100)), "sketch": rows})
    links = [pair for out in near_duplicates._candidate_links(iter([batch])) for pair in zip(*out.to_pydict().values())]
    reached, todo = {0}, [0]
    while todo:
        i = todo.pop()
        new = {b if a == i else a for a, b in links if i in (a, b)} - reached
        reached |= new
        todo += new
    assert reached == set(range(100)) and len(links) < 200


def brute_contamination(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    hit, found = set(), set()
    for item, content in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").translate(LOWER))
        for k in range(max(1, len(w) - 12) if w else 0):
            window = w[k : k + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block", [200_000, 7])
def test_contamination_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    rng = random.Random(5)
    items = [(10 * i, sentence(rng, n)) for i, n in enumerate((5, 13, 14, 30, 1))] + [(7, None), (8, "?!"), (9, "É élan vital")]
    items.append((11, items[3][1]))  # a repeated passage
    texts = ODD[:7] + ["é élan vital", "É, ÉLAN vital", "É élan. VITAL!", "aa " * 500]
    for _ in range(30):
        passage = rng.choice(items)[1] or ""
        part = passage.split()[rng.randint(0, 3) :]
        texts.append(f"{sentence(rng, rng.randint(0, 400))} {' '.join(part).upper()}, {' '.join(part)} {sentence(rng, 5)}")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(frame(spark, texts), benchmark).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: brute_contamination(t, items) for i, t in enumerate(texts)}
    kept = {r.doc_id for r in decontamination.without_contaminated(frame(spark, texts), benchmark).collect()}
    assert kept == {r.doc_id for r in found if not r.contaminated}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"one": "abcdefgh", "two": "efghijkl", "three": "äöüéè"}
    langs = [rng.choice(list(letters)) for _ in range(300)]
    docs = frame(spark, [sentence(rng, rng.randint(20, 60), letters[x]) for x in langs], langs)
    known = language_id.learn_languages(docs.where("doc_id < 200"))
    assert known.languages == sorted(letters)
    right = language_id.predict_languages(docs.where("doc_id >= 200"), known).where("lang_pred = lang").count()
    assert right >= 98
    odd = language_id.predict_languages(frame(spark, ODD), known).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)
    none = language_id.predict_languages(docs.limit(2), language_id.learn_languages(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_bloom_slots_answer_for_every_language():
    rng = np.random.default_rng(0)
    grams = {f"l{i:02}": rng.integers(0, 1 << 63, 50).astype(np.uint64) for i in range(70)}  # more than one plane of bits
    known = language_id.LanguageFilter.of(grams)
    for i, name in enumerate(known.languages):
        shares = known.shares(grams[name], np.array([0, 50]))
        assert shares[0, i] == 1 and np.delete(shares[0], i).max() < 0.1


def test_quality_finds_one_bad_passage(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(400):
        words = sentence(rng, rng.randint(60, 400)).split()
        bad = i % 4 == 0
        if bad:
            at = rng.randint(0, len(words) - 50)
            words[at : at + 50] = [w + "$$$" for w in words[at : at + 50]]
        texts.append(" ".join(words))
        labels.append(int(not bad))
    docs = spark.createDataFrame([(i, t, q) for i, (t, q) in enumerate(zip(texts, labels))], "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.where("doc_id < 300"))
    scored = quality.score_quality(docs.where("doc_id >= 300"), model)
    assert scored.where("predicted = quality").count() >= 95
    odd = quality.score_quality(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    same = quality.learn_quality(docs.where("quality = 1"))
    assert all(r.predicted == 1 for r in quality.score_quality(docs.limit(3), same).collect())
    assert quality.score_quality(docs.limit(3), quality.learn_quality(docs.limit(0))).count() == 3


def test_quality_gradients_are_right():
    rng = np.random.default_rng(0)
    x, bounds = rng.normal(size=(7, quality.FEATURES)), np.array([0, 2, 3, 7])
    labels, importance = np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 0.5])
    model = quality.QualityModel.untrained()
    weights = [model.encode, model.tanh_gate, model.open_gate, model.attend, model.decide]
    for name, w in zip(("encode", "tanh_gate", "open_gate", "attend", "decide"), weights):
        setattr(model, name, w.astype(float))

    def loss():
        p = model.scores(x, bounds)
        return -(importance * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / importance.sum()

    for name, d in zip(("encode", "tanh_gate", "open_gate", "attend", "decide"), model.gradients(x, bounds, labels, importance)):
        w = getattr(model, name)
        w[1, 0] += 1e-5
        up = loss()
        w[1, 0] -= 2e-5
        assert abs((up - loss()) / 2e-5 - d[1, 0]) < 1e-6
        w[1, 0] += 1e-5


def test_text_scores_are_probabilities_of_words(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 80), rng.choice(["abcd", "uvwxyz"])) for _ in range(200)] + ODD
    docs = frame(spark, texts)
    found = language_model.score_texts(docs, docs.where("doc_id < 150")).collect()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i in range(150) for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for r in found:
        own = words[r.doc_id]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) and r.score < 0
    # The context says which letters a text uses, so held-out texts are likelier than by subword frequency alone.
    def subwords(part):
        return language_model._texts(pa.array(part), language_model.default_tokenizer())[2]

    seen = np.bincount(subwords(texts[:150]), minlength=50_257) + 1
    by_frequency = np.log10(seen / seen.sum())[subwords(texts[150:200])].sum()
    assert sum(r.score for r in found if 150 <= r.doc_id < 200) > 0.9 * by_frequency


def test_attention_learns_from_every_text(spark, monkeypatch):
    # Invented texts, far more than one task trains on: every subword's weights change and every neighbour counts.
    monkeypatch.setattr(language_model, "TASK_SUBWORDS", 1_000)
    rng = random.Random(9)
    docs = frame(spark, [sentence(rng, 40) for _ in range(300)]).repartition(5)
    path = language_model.default_tokenizer()
    seen = []
    trained = language_model._trained
    monkeypatch.setattr(language_model, "_trained", lambda encoded, model, *rest: seen.append(model) or trained(encoded, model, *rest))
    counts, encoded = language_model.read_corpus(docs, path)
    pieces = np.zeros(language_model.Subwords(path).end + 1, np.int64)
    for r in counts.where("subword").collect():
        pieces[r.key] = r.n
    model = language_model.train_attention(encoded, pieces, path)
    used = np.unique(model.rows[pieces > 0])
    assert len(seen) == language_model.ROUNDS and (model.embed[used] != seen[0].embed[used]).any(axis=1).all()
    near = language_model.corpus_neighbours(encoded, pieces, path)
    ids = [np.frombuffer(r.ids, np.uint16).astype(np.int32) for r in encoded.collect()]
    assert (near == sum(language_model.neighbours(x, pieces) for x in ids)).all()


def test_training_holds_few_windows_at_once(monkeypatch):
    w = language_model.WIDTH
    shapes = [(2 * language_model.STRIDE, w), (w, w), (w, w), (w, w), (w + 1, 4)]
    zeros = lambda *shape: np.zeros(shape, np.float32)
    model = language_model.AttentionModel(np.arange(10), zeros(10, w), *(zeros(*s) for s in shapes), np.arange(10) % 4, np.zeros(10))
    seen = []
    nothing = [np.zeros(0, np.int64), zeros(0, w), *(zeros(*s) for s in shapes)]
    monkeypatch.setattr(language_model.AttentionModel, "_gradients", lambda self, ids, first, targets: seen.append(len(ids)) or nothing)
    ids = np.tile(np.append(np.zeros(99, np.int32), 9), 10_000).astype(np.int32)
    tracemalloc.start()
    try:
        model.train(ids, np.arange(0, len(ids) + 1, 100), (0.01, 0.001), 1, 0, 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(seen) == 70_000 and peak < 4 * ids.nbytes


def test_attention_scores_do_not_depend_on_what_follows():
    path = language_model.default_tokenizer()
    end = language_model.Subwords(path).end
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 9, end + 1)
    ids = np.append(rng.integers(0, end, 99), end).astype(np.int32)
    classes = language_model.subword_classes(language_model.neighbours(ids, counts), counts)
    in_class = np.bincount(classes, counts + 1)
    draw = lambda *s: rng.normal(size=s).astype(np.float32) * 0.3
    w = language_model.WIDTH
    model = language_model.AttentionModel(
        np.arange(end + 1) % 50, draw(50, w), draw(32, w), draw(w, w), draw(w, w), draw(w, w),
        draw(w + 1, len(in_class)), classes, np.log10((counts + 1) / in_class[classes]),
    )
    # The probabilities of all next subwords add up to one, and longer texts only add factors.
    nexts = [np.append(ids[:20], x) for x in range(end + 1)]
    before = model.log_probabilities(np.append(ids[:20], end), np.array([0, 21])) - 0
    bounds = np.arange(0, 21 * (end + 1) + 1, 21)
    each = model.log_probabilities(np.concatenate(nexts).astype(np.int32), bounds)
    prefix = model.log_probabilities(ids[:20], np.array([0, 20]))
    assert abs((10 ** (each - prefix)).sum() - 1) < 1e-3
    assert abs(each[end] - before[0]) < 1e-3


def test_licences_of_files_and_directories(spark):
    # A file tree made up for the test.
    files = [
        ("LICENSE", "Apache License\nVersion 2.0, January 2004"), ("a.py", "x = 1"), ("b.py", None),
        ("lib/COPYING", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("lib/deep/er/c.c", "int x;"),
        ("lib/deep/d.c", "int y;\n\n// Released under the MIT License.\nint z;"), ("library/e.c", ""), (None, "Licensed under CC BY-NC 4.0."),
        ("lib/f.txt", "mit mit mit, das ist frei"), ("LICENSE.old", "The Apache License, Version 2.0"),
    ]
    rows = spark.createDataFrame([(p, t, "x") for p, t in files], "path string, text string, license string")
    found = {r.path: (r.license, r.found_in, r.licensed_by) for r in license_scan.file_licenses(rows).collect()}
    assert found["lib/deep/er/c.c"] == found["lib/f.txt"] == ("GPL-3.0", "directory", "lib/COPYING")
    assert found["lib/deep/d.c"] == ("MIT", "notice", None) and found[None] == (None, None, None)
    assert found["LICENSE.old"][0] == "Apache-2.0"
    assert found["library/e.c"][0] == found["a.py"][0] == found["b.py"][0] == "Apache-2.0"


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert decontamination.benchmark_hits(docs, benchmark).count() == 0
    assert decontamination.benchmark_hits(frame(spark, ["x y"]), benchmark).first().n_words == 2
    assert language_id.in_known_language(docs).count() == 0
    assert language_model.score_texts(docs, docs).count() == 0


def test_each_round_of_training_reads_only_its_own_texts(spark, monkeypatch):
    # Invented texts. Together the rounds read every encoded row once.
    monkeypatch.setattr(language_model, "TASK_SUBWORDS", 1_000)
    rng = random.Random(3)
    docs = frame(spark, [sentence(rng, 40) for _ in range(300)]).repartition(5)
    path = language_model.default_tokenizer()
    counts, encoded = language_model.read_corpus(docs, path)
    read = spark.sparkContext.accumulator(0)
    decode = language_model._read_ids

    def counted(batches, tokenizer):
        for ids in decode(batches, tokenizer):
            read.add(len(ids))
            yield ids

    pieces = np.zeros(language_model.Subwords(path).end + 1, np.int64)
    for r in counts.where("subword").collect():
        pieces[r.key] = r.n
    monkeypatch.setattr(language_model, "corpus_neighbours", lambda _, n, __: np.ones((len(n), language_model.CLASSES), np.int64))
    monkeypatch.setattr(language_model, "_read_ids", counted)
    language_model.train_attention(encoded, pieces, path)
    assert read.value == pieces.sum()
