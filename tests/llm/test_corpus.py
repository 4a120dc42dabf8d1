import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from quire.llm import sharding
from quire.llm.decontamination import align, find_leaks
from quire.llm.revisits import canonical_url, resolve_revisits
from quire.llm.sharding import shuffle_into_shards

WORDS = [f"é{i}" for i in range(400)]


def passage(n, seed):
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(n)]


def test_copied_and_edited_items_are_found(spark):
    # Invented test items and training texts.
    items = [passage(n, 1000 + n) for n in (8, 15, 40, 60)]
    rows, wanted = [(0, None), (1, ""), (2, " ".join(passage(5000, 99)))], {}
    for i, item in enumerate(items):
        edited = list(item)
        for k in range(4, len(item), 6):
            edited[k] = "changed"
        for j, copy in enumerate((item, edited, item[: len(item) // 2])):
            key = 10 * i + j + 10
            rows.append((key, " ".join([*passage(300, key), *copy, *passage(30, key + 1)]).upper() + "."))
            if j < 2:
                wanted[key] = i
    df = spark.createDataFrame([(k, t, 7) for k, t in [*rows, rows[3]]], "doc_id bigint, text string, item_id int")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "too short")], "item_id bigint, text string")
    got = find_leaks(df, tests).collect()
    assert {r.doc_id: r.item_id for r in got} == wanted and len(got) == len(wanted) + 1
    assert all(r.start_word == 300 for r in got if r.similarity == 1) and all(r.similarity >= 0.8 for r in got)
    assert find_leaks(df, tests.limit(0)).count() == 0 and find_leaks(df.limit(0), tests).count() == 0


def test_exact_copies_of_short_items_are_found(spark):
    # Invented test items and training texts.
    items = {1: "Who wrote Faust?", 2: "Oxygen", 3: "中国的首都是哪里？", 4: "who wrote faust", 5: "¿?", 6: "เมืองหลวงของไทย", 7: "one two three four five six seven"}
    texts = {
        10: "He asked: “Who wrote Faust?” Who wrote Faust?",
        11: "Who wrote about Faust, and who wrote",
        12: "他问：「中国的首都是哪里？」然后走了。",
        13: "中国的首都很大",
        14: "oxygenated water, OXYGEN",
        15: "ตอบว่าเมืองหลวงของไทยคือ",
        16: "one two three four five six eight, zero one two three four five six seven",
        17: "Faust",
        18: None,
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    tests = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.similarity, r.start_word, r.end_word) for r in find_leaks(df, tests).collect()}
    assert got == {
        (10, 1): (1, 2, 5), (10, 4): (1, 2, 5), (12, 3): (1, 2, 10), (14, 2): (1, 2, 3), (15, 6): (1, 6, 21), (16, 7): (1, 8, 15),
    }
    short = tests.where("item_id < 3")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, short).collect()} == {(10, 1), (14, 2)}


def test_revisits_take_the_latest_earlier_response(spark):
    # Invented captures of one busy address and some odd ones.
    busy = [(i, "http://WWW.a.org:80/x/#f" if i % 2 else "http://a.org/x", 1000 + i, "response" if i % 50 == 0 else "revisit", {"X": str(i)}, None) for i in range(1, 400)]
    odd = [
        (900, "http://b.org/", 1, "response", {"ETag": "1", "Content-Type": "text/html", "Age": "0"}, "d"),
        (901, "http://b.org", 2, "revisit", {"etag": "1", "AGE": "5", "content-type": "none"}, None),
        (902, "http://b.org", 3, "revisit", {"etag": "2"}, None),
        (903, None, 3, "revisit", None, None),
        (904, "http://c.org", None, "revisit", {"a": None}, "e"),
    ]
    df = spark.createDataFrame([*busy, *odd, odd[1]], "record_id bigint, url string, t bigint, kind string, headers map<string,string>, digest string")
    got = resolve_revisits(df.withColumn("ts", F.timestamp_seconds("t")).drop("t")).collect()
    found = {r.record_id: r for r in got}
    for i, _, _, kind, _, _ in busy:
        if kind == "revisit":
            assert found[i].response_id == (i // 50 * 50 or None), i
    assert found[901].headers == {"etag": "1", "content-type": "text/html", "age": "5"} and found[901].digest == "d"
    assert [found[i].result for i in (901, 902, 903, 904)] == ["resolved", "changed", "no_response", "no_response"]
    assert len(got) == len(found) + 1
    urls = spark.createDataFrame([("HTTPS://Www.A.org:443/B/?q=1#x",), ("http://a.org:8080/",)], "u string")
    assert [r[0] for r in urls.select(canonical_url(F.col("u"))).collect()] == ["https://a.org/B?q=1", "http://a.org:8080"]


def test_shards_hold_every_row_once_in_a_new_order(spark, workdir):
    rows = [(i, None if i % 10 == 0 else f"text {i % 3} " * 50, i) for i in range(1003)] + [(5, "again", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, slot int")
    first = shuffle_into_shards(df, os.path.join(workdir, "a"), 8, seed=1)
    again = shuffle_into_shards(df.repartition(3), os.path.join(workdir, "b"), 8, seed=1)
    got = sorted((r.shard, r.slot, r.doc_id, r.text or "") for r in first.collect())
    assert sorted((i, t or "") for _, _, i, t in got) == sorted((i, t or "") for i, t, _ in rows)
    assert got == sorted((r.shard, r.slot, r.doc_id, r.text or "") for r in again.collect())
    sizes = [sum(r[0] == s for r in got) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert [r[1] for r in got] == [i for n in sizes for i in range(n)]
    assert sum(a[2] < b[2] for a, b in zip(got, got[1:])) < 600
    assert shuffle_into_shards(df.limit(0), os.path.join(workdir, "c")).count() == 0


def test_rows_that_share_a_key_are_spread_over_the_shards(spark, workdir, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)
    # Invented rows: a third has no number, and half of those are equal in all columns.
    rows = [(None if i % 3 == 0 else i, "same" if i % 6 == 0 else f"text {i}", {"a": "b"}) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, meta map<string,string>")
    first = shuffle_into_shards(df, os.path.join(workdir, "a"), 4, seed=1).collect()
    again = shuffle_into_shards(df.repartition(3), os.path.join(workdir, "b"), 4, seed=1).collect()
    assert sorted((r.doc_id or -1, r.text) for r in first) == sorted((i or -1, t) for i, t, _ in rows)
    assert sorted(map(str, first)) == sorted(map(str, again))
    for shard in range(4):
        alone = [r.text for r in first if r.shard == shard and r.doc_id is None]
        assert 150 < len(alone) < 350 and 60 < alone.count("same") < 190


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    from tests.conftest import sf

    docs = spark.read.parquet(sf("sf0.001/documents.parquet"))
    odd = docs.withColumns({"score": F.lit(1), "_row": F.lit("x")}).unionByName(
        spark.createDataFrame([(10**6, None, None, None, None, 1, "y"), (10**6 + 1, "...", "en", "s", 3, 1, "y")], docs.withColumns({"score": F.lit(1), "_row": F.lit("x")}).schema)
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, odd, sf("sf0.001"))
        assert kept.columns == odd.columns
        assert kept.count() > 0.8 * docs.count()
    assert corpus_pipeline.known_language(spark, odd, "").where("doc_id >= 1000000").count() == 0
    tokens = corpus_pipeline.run(spark, sf("sf0.001"))
    assert 0.5 * docs.count() < tokens.count() < docs.count()


def whole_table(item, passage):
    """Smith-Waterman cell by cell; ties go to a pair of words, then to a missing word."""
    score = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    best = (0, 0, 0)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (1 if a == b else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
            best = max(best, (score[i][j], -i, -j))
    i, j = -best[1], -best[2]
    end, matches, columns = j, 0, 0
    while score[i][j]:
        columns += 1
        same = item[i - 1] == passage[j - 1]
        if score[i][j] == score[i - 1][j - 1] + (1 if same else -1):
            i, j, matches = i - 1, j - 1, matches + same
        elif score[i][j] == score[i - 1][j] - 1:
            i -= 1
        else:
            j -= 1
    return matches / max(columns, len(item), 1), j, end


def test_alignment_equals_the_whole_table():
    draw = np.random.default_rng(4)
    for _ in range(150):
        item, passage = draw.integers(0, 4, draw.integers(1, 40)), draw.integers(0, 4, draw.integers(1, 50))
        assert align(item, passage) == align(item, passage, 3) == whole_table(item.tolist(), passage.tolist())


def test_long_items_are_aligned_in_little_memory():
    # Made up for the test: an item of 30,000 words, copied with an edit every hundred words.
    item = np.arange(30_000)
    passage = np.concatenate([np.full(500, -1), np.where(item % 100 == 50, -2, item), np.full(500, -1)])
    tracemalloc.start()
    similarity, begin, end = align(item, passage)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (round(similarity, 4), begin, end) == (0.99, 500, 30_500) and peak < 100 << 20
