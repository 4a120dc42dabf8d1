import random
from collections import Counter

import pytest

from quire.llm import hosts
from quire.llm.hosts import judge_hosts, measure, prior


def plain(text):
    """Words, characters, symbols, repeated lines and repeated runs of a text, one after the other."""
    blanks = " \t\n\v\f\r"
    words = "".join(" " if c in blanks else c for c in text).split(" ")
    words = [w for w in words if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(blanks)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


@pytest.mark.parametrize("piece", [20, 1 << 20])
def test_measures_equal_the_plain_count(monkeypatch, piece):
    monkeypatch.setattr(hosts, "PIECE", piece)
    draw = random.Random(3)
    parts = ["a", "A", "é", " ", "#tag", "x|y", " ", "\n", "\t\n", "\v", "word", " z"]
    texts = ["", " ", "a", "a b", "a b c", "a b c a b c"] + ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(n)) for n in range(1, 200, 3)]
    assert list(zip(*(c.tolist() for c in measure(texts)))) == [plain(t) for t in texts]


def test_hosts_take_their_documents_along(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    # Invented hosts: one of junk with a few clean pages, a clean one, and one with a single bad page.
    rows = [(i, "junk", clean if i % 10 == 0 else "buy now", 0) for i in range(200)]
    rows += [(1000 + i, "clean", clean, 0) for i in range(600)] + [(2000, "small", "short", 0), (2001, "small", clean, 0)]
    rows += [(3000, None, clean, 0), (3001, None, None, 0), (3001, None, None, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, n_words int")
    got = judge_hosts(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {*range(1000, 1600), 2001, 3000}
    assert all(r.base_failed for r in got if r.doc_id == 3001)
    assert judge_hosts(df.limit(0)).count() == 0


def test_prior_follows_the_spread_of_hosts():
    def fitted(rates, n=100.0):
        f = [r * n for r in rates]
        return prior(len(f), n * len(f), sum(f), n * n * len(f), sum(x * x / n for x in f))

    alike, apart = fitted([0.2, 0.2, 0.21, 0.19]), fitted([0.0, 0.9, 0.1, 0.05])
    assert alike[0] == pytest.approx(0.2) and alike[1] > 100 > apart[1]
    assert prior(0, 0.0, 0.0, 0.0, 0.0) == (0.0, 1.0) and prior(1, 5.0, 5.0, 25.0, 5.0) == (1.0, 1.0)
