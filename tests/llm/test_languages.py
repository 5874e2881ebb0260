"""Language identification on made-up languages, and its filter against plain sets."""

import random

import numpy as np
import pyarrow as pa

from ledgerlake.llm import languages

SYLLABLES = {"en": "the ing tion and er ly".split(), "fr": "eau que les ère ment où".split(),
             "el": "και του ση μος να ει".split()}


def sentence(language, words, draw):
    """A made-up text of one language."""
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(3)
    rows = [(i, sentence(lang, draw.randint(20, 200), draw), lang, None) for i, lang in enumerate(["en", "fr", "el"] * 40)]
    model = languages.fit_languages(spark, documents(spark, rows))
    fresh = [(i, sentence(lang, draw.randint(4, 60), draw), lang, None) for i, lang in enumerate(["en", "fr", "el"] * 60)]
    found = {row.doc_id: row for row in languages.identify_languages(documents(spark, fresh), model).collect()}
    assert sum(found[i].lang_pred != lang for i, _, lang, _ in fresh) <= 1
    assert all(0 <= row.score <= 1 for row in found.values())


def test_odd_texts(spark):
    rows = [(1, "the thing and the other", "en", None), (2, None, "en", None), (3, "les eaux que", "fr", None),
            (4, "the thing", None, None), (5, "", "fr", None), (6, "the thing and", "en", None)]
    model = languages.fit_languages(spark, documents(spark, rows))
    odd = [(1, None, None, None), (2, "", None, None), (3, "12 + 3!", None, None), (4, "字", None, None),
           (5, "THE", None, None), (5, "THE", None, None), (6, " que\n", None, None)]
    found = sorted(tuple(row) for row in languages.identify_languages(documents(spark, odd), model).collect())
    assert [row[:2] for row in found] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "en"), (5, "en"), (6, "fr")]
    assert found[0][2] == found[3][2] == 0
    assert languages.identify_languages(documents(spark, []), model).count() == 0
    nothing = languages.fit_languages(spark, documents(spark, []))
    assert [row.lang_pred for row in languages.identify_languages(documents(spark, odd[3:5]), nothing).collect()] == ["und"] * 2


def test_long_texts_are_counted_in_pieces(monkeypatch):
    texts = ["Ab, cd " * 50, None, "x", "été"]
    whole = {row: sorted(grams.tolist()) for row, grams, _ in languages.text_grams(pa.array(texts[:1]))}
    monkeypatch.setattr(languages, "GROUP_BYTES", 64)
    pieces = [grams for _, grams, _ in languages.text_grams(pa.array(texts[:1]))]
    assert len(pieces) > 1
    assert sorted(np.concatenate(pieces).tolist()) == whole[0]
    (_, grams, begin), = languages.text_grams(pa.array(texts[1:]))
    assert np.diff(begin).tolist() == [0, 1, 5]


def test_filter_holds_every_gram_of_every_language():
    draw = np.random.default_rng(1)
    grams = draw.integers(1, 1 << 32, 20_000).astype(np.uint32)
    owners = draw.integers(0, 70, len(grams))
    model = languages.LanguageFilter.of([str(i) for i in range(70)], grams, owners)
    first, *others = languages._places(grams, len(model.slots))
    found = model.slots[first]
    for place in others:
        found = found & model.slots[place]
    held = found[np.arange(len(grams)), owners // 64] >> (owners % 64).astype(np.uint64) & np.uint64(1)
    assert held.all()
