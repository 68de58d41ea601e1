"""Near words and their forms against comparing all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wordmill.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and b[same + 1:] == a[same + (len(a) == len(b)):]


def expected(texts: list[str | None], length: int, least: int, ratio: int) -> dict[str, tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    runs = (w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(w for w in runs if len(w) >= length).items() if n >= least}
    shorter: dict[str, set[str]] = {}  # near words are alike after leaving out a letter of one or both
    for word in counts:
        for part in {word} | {word[:i] + word[i + 1:] for i in range(len(word))}:
            shorter.setdefault(part, set()).add(word)
    rows = {}
    for word, n in counts.items():
        parts = {word} | {word[:i] + word[i + 1:] for i in range(len(word))}
        near = [w for w in set().union(*(shorter[p] for p in parts)) if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(row) for w, row in rows.items()}


def forms(docs, *args) -> dict[str, tuple]:
    rows = spellings.spelling_forms(docs, *args).collect()
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_made_up_words_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(60)]
    for word in words[:40]:  # misspell some of them, some twice
        at = rng.randrange(len(word))
        words.append(rng.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1:]]))
    texts = [" ".join(w.capitalize() if rng.random() < 0.3 else w for w in rng.choices(words, [3 ** (i % 6) for i in range(100)], k=300))
             for _ in range(20)]
    texts += [None, "", "...", "x" * 20_000, "y" * 2000, "y" * 2001, "aaaaaa aaaaaaa " * 9, texts[0]]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string")
    for length, least, ratio in ((4, 1, 2), (5, 3, 3)):
        want = expected(texts, length, least, ratio)
        assert sum(row[0] is not None for row in want.values()) > 0
        assert forms(docs, length, least, ratio) == want
    assert forms(docs.limit(0)) == {}
    with pytest.raises(ValueError):
        spellings.spelling_forms(docs, 3)


def test_chain_of_forms_ends_at_the_most_frequent(spark):
    texts = ["colour " * 200 + "colours " * 30 + "Coloursé " * 5 + "Ärmeln ärmeln " * 5]
    got = forms(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert got["coloursé"] == ("colours", "colour", 5, 1, 30)
    assert got["colours"] == ("colour", "colour", 30, 2, 200)
    assert got["Ärmeln"] == (None, "Ärmeln", 5, 1, None)  # only A-Z are lower-cased


def test_documents_equal_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    assert forms(docs, 5, 2, 2) == expected([r[0] for r in docs.collect()], 5, 2, 2)


def test_pivots_cost_least_and_stay_apart():
    assert spellings.pivots([3, 4, 5], [[1, 0, 0], [0, 0, 9]]) == [3, 5]
    assert spellings.pivots([1, 3, 6], [[9, 1, 1], [1, 1, 2]]) == [3, 6]
