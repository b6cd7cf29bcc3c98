"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from marketlane.llm import spelling
from marketlane.llm.spelling import one_edit, spelling_groups


def _expected(texts):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(w for w in runs if len(w) >= 6).items() if k >= 5}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    best = {a: min(near[a], key=lambda b: (-n[b], b)) for a in n if near[a]}
    form = {a: b for a, b in best.items() if n[b] >= 5 * n[a]}
    rows = set()
    for a in n:
        root = a
        while root in form:
            root = form[root]
        rows.add((a, form.get(a), root, n[a], len(near[a]), n.get(form.get(a))))
    return rows


def test_one_edit():
    assert one_edit("abc", "abcd") and one_edit("bc", "abc") and one_edit("axc", "abc") and one_edit("", "a")
    assert not one_edit("abc", "abc") and not one_edit("abc", "acb") and not one_edit("abc", "abcde") and not one_edit("xbcy", "abcz")


def _texts():
    """Texts made up for the test: few letters, so that many words are near or alike in their letters."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeqnéÉtx", k=rng.randrange(5, 9))) for _ in range(500)]
    for word in words[:100]:
        words += [word[:2] + word[3:], word + "a", word[:-1] + "z"]
    texts = []
    for i, word in enumerate(words):
        texts += [f"{word} {word.title()}\n{word}-{word}1{word}"] * (1 if i % 3 else 7)
    long = "ab" * 10_000
    chain = ["onward " * 5, "onwerd " * 25, "onwxrds inwerd " * 125]
    return [*texts, *chain, None, "", "ж日本" + "wordes " * 5, "wordes", f"{long} " * 6, f"{long}c " * 30, "ab̀cdefgh " * 9]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", 60)  # so that words visit several subtrees
    texts = _texts()
    docs = spark.createDataFrame([(t, "theirs", "theirs") for t in texts], "text string, word string, n string")
    result = spelling_groups(docs.repartition(5))
    assert result.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    got = list(map(tuple, result.collect()))
    expected = _expected(texts)
    assert len(got) == len(set(got)) and set(got) == expected
    assert sum(form is not None and form != root for _, form, root, *_ in expected) > 0


def test_no_words_give_no_rows(spark):
    assert spelling_groups(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
