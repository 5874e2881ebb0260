"""Spelling variants against a comparison of all words with each other."""

import itertools
import random
from collections import Counter

from ledgerlake.llm import spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def expected_groups(occurrences, min_length, ratio):
    count = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= min_length and n >= 2}
    near = {w: [] for w in count}
    for a, b in itertools.combinations(count, 2):
        if abs(len(a) - len(b)) < 2 and edits(a, b) == 1:
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda w: (-count[w], w))
            if count[best] >= ratio * count[word]:
                form[word] = best
    result = set()
    for word, n in count.items():
        root = word
        while root in form:
            root = form[root]
        other = form.get(word)
        result.add((word, other, root, n, len(near[word]), count[other] if other else None))
    return result


def check(spark, occurrences, min_length=7, ratio=10):
    table = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    found = spelling.spelling_variants(spark, table, min_length=min_length, ratio=ratio).collect()
    expected = expected_groups(occurrences, min_length, ratio)
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_groups_equal_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SCAN_ROWS", 500)
    monkeypatch.setattr(spelling, "SEARCH_ROWS", 40)
    draw = random.Random(5)
    words = []
    for _ in range(60):                                   # few letters: many ties, runs of one letter, near words
        word = "".join(draw.choices("abé", k=draw.randint(7, 12)))
        words += [word] * draw.choice([1, 2, 3, 40, 400])
        for _ in range(12):
            place, kind = draw.randrange(len(word) + 1), draw.random()
            other = word[:place] + draw.choice("abéz") * (kind < 0.7) + word[place + (kind > 0.4):]
            words += [other] * draw.choice([1, 2, 2, 3])
            word = draw.choice([word, other])
    check(spark, words)
    check(spark, words, min_length=9, ratio=2)


def test_long_chains_of_forms_end_at_their_root(spark):
    chain = ["abcdefgh"]
    for letter in "xyzuv":
        chain.append(chain[-1] + letter)
    check(spark, [word for place, word in enumerate(chain) for _ in range(2 * 3 ** place)], ratio=3)


def test_odd_words(spark):
    check(spark, [])
    check(spark, [None, None, "", "", "a", "a", "short", "short"])
    long = "na" * 4000
    check(spark, [long, long, long + "n", long + "n", "𝒜bcdefgh", "𝒜bcdefgh", "ﬁbcdefgh", "ﬁbcdefgh", "ab cdef", "ab cdef"])


def test_words_of_documents(spark):
    documents = spark.createDataFrame(
        [(1, "Ähnlich ÄHNLICH, Quietly-quietly naïveté2x", 3), (2, None, 3), (3, "", 3), (4, "sixsix", 3)],
        "doc_id long, text string, word int")
    found = sorted(tuple(row) for row in spelling.corpus_words(documents).collect())
    assert found == [(1, "naïveté"), (1, "quietly"), (1, "quietly"), (1, "Ähnlich"), (1, "ÄhnlicH".replace("H", "h"))]
