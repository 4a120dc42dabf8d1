import random
from collections import Counter

from quire.llm.spelling import SPELT, group_spellings, rotations, words_of


def near(a, b):
    """Whether one letter put in, taken out or replaced makes b of a."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    forms, out = {}, {}
    for word, n in counts.items():
        others = [(-m, w) for w, m in counts.items() if near(word, w)]
        best = min(others, default=None)
        forms[word] = best[1] if best and -best[0] >= 2 * n else None
        out[word] = (forms[word], n, len(others))
    rows = set()
    for word, (form, n, count) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, n, count, counts.get(form)))
    return rows


def test_forms_equal_all_pairs(spark):
    draw = random.Random(5)
    # Invented words of few letters, so that many of them are near each other.
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 7))): draw.choice([3, 4, 6, 9, 20, 50]) for _ in range(250)}
    long = "".join(draw.choice("acgt") for _ in range(SPELT))
    counts |= {long: 40, long[:9] + long[10:]: 3, long + "a": 8, long[:20] + "x" + long[20:]: 90, "x" + long[1:]: 3, "aaaaa": 3, "aaaaaa": 6}
    text = [w for w, n in counts.items() for _ in range(n)] + ["rare", "unique"] * 2 + ["tiny"] * 9
    draw.shuffle(text)
    rows = [(i % 3, " ".join(text[i::50]).replace("a", "A") + ", 12!", 1) for i in range(50)] + [(None, None, 1), (1, "", 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, n int")
    got = group_spellings(df).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(counts)
    assert group_spellings(df.limit(0)).count() == 0


def test_words_are_never_cut(monkeypatch):
    monkeypatch.setattr("quire.llm.spelling.PIECE", 7)
    text = "Été und WINTER, x" + "y" * 30 + " 9a÷b Ωz ÀB"
    found = Counter(w for words in words_of(text) for w in words)
    assert found == Counter(["Été", "und", "winter", "x" + "y" * 30, "a÷b", "z", "Àb"])


def test_long_words_have_short_stems():
    stems = [stem for stem, _ in rotations("acgt" * 25_000)]
    assert len(stems) == 200_001 and max(map(len, stems)) < 60
