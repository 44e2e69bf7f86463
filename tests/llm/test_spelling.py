"""Spelling groups against comparing all pairs. All words are made up for the tests."""

import collections
import random

import pytest

from taskscope.llm.spelling import spelling_groups, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, factor):
    form, near = {}, {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), form[word] and counts[form[word]]


@pytest.mark.parametrize("least_length", [1, 6])
def test_groups_match_comparing_all_pairs(spark, least_length):
    draw = random.Random(least_length)
    counts = collections.Counter()
    for _ in range(60):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(least_length, least_length + 6)))
        for _ in range(6):
            counts[word] += draw.choice([1, 5, 6, 30, 31, 200])
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "é" + word[at + 1:]]) or "a"
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)] * 9
    got = spelling_groups(spark.createDataFrame(rows, "word string, near int"), least_length).collect()
    frequent = {w: n for w, n in counts.items() if n >= 5 and len(w) >= least_length}
    assert sorted(map(tuple, got)) == sorted(plain(frequent, 5))


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 --", "Überaus-SCHÖNE straße, naïveté!", "a" * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, word string")
    assert sorted(r.word for r in text_words(docs).collect()) == sorted(["Überaus", "schÖne", "straße", "naïveté", "a" * 50_000])
    assert spelling_groups(text_words(docs.where("false"))).count() == 0
