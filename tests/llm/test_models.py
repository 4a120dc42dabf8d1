import random

import numpy as np

from quire.llm import language, quality, toxicity
from quire.llm.text import hash_words

# Invented words of two made-up languages, and invented insults.
NORTH = ["skarn", "vold", "hrimt", "og", "fjelk", "strøm", "ikv"]
SOUTH = ["alora", "mienta", "de", "casuli", "ronéa", "pila", "el"]
RUDE = ["blargface", "snotwit"]


def texts_of(words, n, seed, length=60):
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) + draw.choice(["", "", "en", "a"]) for _ in range(length)) for _ in range(n)]


def test_language_of_held_out_texts_and_odd_rows(spark):
    rows = [(i, t, "no") for i, t in enumerate(texts_of(NORTH, 60, 1))] + [(i + 100, t, "so") for i, t in enumerate(texts_of(SOUTH, 40, 2))]
    rows += [(900, None, "no"), (901, "some text", None)]
    filters = language.learn_filters(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert filters[0] == ["no", "so"]
    new = [(1, texts_of(NORTH, 1, 3)[0]), (2, texts_of(SOUTH, 1, 4)[0].upper()), (3, None), (4, ""), (5, "123 !?"), (6, "漢字漢字漢字")]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in new], "doc_id bigint, text string, score double")
    got = {r.doc_id: (r.lang_pred, round(r.score)) for r in language.identify_language(df, filters).collect()}
    assert got == {1: ("no", 1), 2: ("so", 1), 3: ("und", 0), 4: ("und", 0), 5: ("und", 0), 6: ("no", 0)}
    nothing = language.learn_filters(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r.lang_pred for r in language.identify_language(df, nothing).collect()} == {"und"}


def test_more_languages_than_bits_of_a_mask():
    table = np.zeros((1 << language.SLOT_BITS, 2), np.uint64)
    hashes = np.arange(1, 50, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for slot in language.probe_slots(hashes):
        table[slot, 1] |= np.uint64(1 << 5)
    known = language.known_grams(table, 70, hashes)
    assert known[69] == 49 and known.sum() == 49


def test_toxic_words_are_learnt(spark):
    clean, rude = texts_of(NORTH, 500, 5), texts_of(NORTH, 200, 6)
    rude = [f"{t} {RUDE[i % 2]}, {RUDE[1 - i % 2]}!" for i, t in enumerate(rude)]
    rows = [(i, t, int(i >= 500)) for i, t in enumerate([*clean, *rude])] + [(9000, None, 1), (9001, "x", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    assert 0 < len(model[0]) < 3000
    new = [*texts_of(NORTH, 50, 7), None, "", *(f"{t} {RUDE[0]} {RUDE[1]}" for t in texts_of(NORTH, 50, 8))]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(new)], "doc_id bigint, text string, predicted int")
    got = [r.predicted for r in toxicity.score_toxicity(df, model).orderBy("doc_id").collect()]
    assert got == [0] * 52 + [1] * 50


def test_quality_of_held_out_texts(spark):
    good, bad = texts_of(SOUTH, 200, 9), [t.upper().replace(" ", "!! ") for t in texts_of(SOUTH, 200, 10)]
    rows = [(i, t, int(i < 200)) for i, t in enumerate([*good, *bad])] + [(9000, None, 1)]
    model = quality.learn_quality(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    new = [texts_of(SOUTH, 1, 11)[0], texts_of(SOUTH, 1, 12)[0].upper().replace(" ", "!! "), None, "", "word " * 50_000]
    df = spark.createDataFrame(list(enumerate(new)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in quality.score_quality(df, model).collect()}
    assert (got[0].predicted, got[1].predicted) == (1, 0)
    assert all(0 <= r.score <= 1 for r in got.values()) and got[2].score == got[3].score
    empty = quality.learn_quality(spark.createDataFrame([], "doc_id bigint, text string, label int"))
    assert {r.score for r in quality.score_quality(df, empty).collect()} == {0.5}


def test_word_hashes_follow_words_not_places():
    hashes, start, end, first = hash_words(["One two\tone", "", "  two", "é ONE"], chars=8)
    assert first.tolist() == [0, 3, 3, 4, 6]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3
    assert [(a, b) for a, b in zip(start.tolist(), end.tolist())] == [(0, 3), (4, 7), (8, 11), (2, 5), (0, 2), (3, 6)]


def test_too_unsure_margins_are_scaled():
    draw = np.random.default_rng(5)
    labels = (draw.random(2000) < 0.2).astype(float)
    margins = np.where(labels == 1, 0.3, -0.9) + draw.normal(0, 0.1, 2000)
    scale, shift = toxicity.calibration(margins, labels)
    assert 0.3 * scale + shift > 1.5 and -0.9 * scale + shift < -1.5
    assert toxicity.calibration(np.array([]), np.array([])) == (1.0, 0.0)
