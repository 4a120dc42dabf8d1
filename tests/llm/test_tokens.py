import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quire.llm import lexicon
from quire.llm.lexicon import compile_lexicon, encode_texts, look_up
from quire.llm.text import char_classes
from quire.llm.token_counts import PrefixCounter, count_tokens, fitting_chars, store_prefix_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = ["a", " ", "  ", "\n", "\t", "'", "'s", "'re", "'LL", "don't", "É", "漢字", "1", "23", "!", "...", "the ", "hello", " world", "<|endoftext|>", "😀", "Σ", "İ"]


def odd_texts(n: int, seed: int) -> list:
    draw = random.Random(seed)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14))) for _ in range(n)]
    return [*texts, None, "", "   ", "word " * 30_000, "x" * 3000, *texts[:3]]


def table(spark, texts):
    """Rows with a repeated key and extra columns named like the results."""
    rows = [(i % (len(texts) - 1), t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")


def test_counts_of_all_prefixes_equal_the_tokenizer():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        counter = PrefixCounter(f.read(), char_classes())
    for text in odd_texts(300, 1)[:300]:
        text = text.replace("<|endoftext|>", "<|")
        wanted = [len(library.encode(text[:i]).ids) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == wanted, text
        total, fits = counter.measure([text], 4)
        assert (total[0], fits[0]) == (wanted[-1], max(i for i, n in enumerate(wanted) if n <= 4)), text


def test_count_tokens_equals_the_tokenizer(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts(100, 2)
    got = count_tokens(table(spark, texts), path, 20).collect()
    wanted = [(len((t or "").encode()), len(library.encode(t or "").ids)) for t in texts]
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted(wanted)
    assert all(r.over_limit == (r.n_tokens > 20) for r in got)
    assert count_tokens(table(spark, texts).limit(0), path).count() == 0


def test_stored_counts_answer_any_budget(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [t for t in odd_texts(60, 4) if len(t or "") < 1000] + ["hello <|endoftext|><|endoftext|> world <|endoftext"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    stored = store_prefix_counts(rows, path)
    got = stored.select("*", *[fitting_chars(b).alias(f"fit{b}") for b in (0, 3, 1000)]).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        wanted = [len(library.encode(text[:i]).ids) for i in range(len(text) + 1)]
        assert row.prefix_tokens == wanted, text
        assert [row.fit0, row.fit3, row.fit1000] == [max(i for i, n in enumerate(wanted) if n <= b) for b in (0, 3, 1000)]
    assert store_prefix_counts(rows.limit(0), path).count() == 0


def test_encoding_equals_the_tokenizer(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts(200, 3)
    got = encode_texts(table(spark, texts), path, with_ids=True, lexicon_words=10).collect()
    wanted = []
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        wanted.append((hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest(), ids))
    assert sorted((r.ids_sha256, r.decoded_sha256, r.token_ids) for r in got) == sorted(wanted)
    assert encode_texts(table(spark, texts).limit(0), path).count() == 0


@pytest.mark.parametrize("words", [[], ["a"], ["tap", "taps", "top", "tops", "é", "stop"]])
def test_lexicon_holds_exactly_its_words(words):
    import pyarrow as pa

    lexicon = compile_lexicon({w.encode(): [i, i + 1] for i, w in enumerate(words)})
    place = look_up(lexicon, pa.array([*words, "t", "tapst", "zzz", "ta"]))
    ids = [lexicon["ids"][lexicon["first_id"][p] : lexicon["first_id"][p + 1]].tolist() for p in place[: len(words)]]
    assert ids == [[i, i + 1] for i in range(len(words))]
    assert (place[len(words) :] == -1).all()
    if len(words) > 2:
        assert len(lexicon["final"]) < len({w[:i] for w in words for i in range(len(w) + 1)})


def test_long_words_merge_like_short_ones(monkeypatch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        merger = lexicon.WordMerger(f.read())
    draw = random.Random(8)
    words = ["".join(draw.choice(letters) for _ in range(n)) for letters in ("ab", "acgt", "theinrüé") for n in (1, 2, 3, 9, 40, 190) for _ in range(9)]
    wanted = [merger.encode(w) for w in words]
    # Made up for the test: a protein of a million letters.
    protein = "".join(draw.choices("acdefghiklmnpqrstvwy", k=1_000_000))
    assert "".join(merger.names[i] for i in merger.encode(protein)).removesuffix(merger.suffix) == protein
    monkeypatch.setattr(lexicon, "LONG_WORD", 0)
    assert [merger.encode(w) for w in words] == wanted
