"""Classifiers, tokens, mixture and page wrappers on small inputs made up for these tests."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import mixture, quality, token_store, toxicity, wrappers
from ledgerlake.llm.tokens import TextEncoder


def plain(seed, count=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(count)) + "."


def test_quality_is_learnt_without_bad_examples(spark):
    texts = [(i, plain(i) if i % 4 else "BUY!! " * 40) for i in range(200)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 100) if i % 4], "doc_id long, good int")
    model = quality.fit_quality(documents, labels, prior=0.75)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, model).collect()}
    assert len(scores) == 202 and scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(100, 200) if i % 4) > 0.5 > max(scores[i] for i in range(100, 200) if not i % 4)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.95])
def test_prior_is_estimated_from_good_examples(share):
    draw = np.random.default_rng(1)
    good = draw.normal(2, 1, (1500, 4)).astype(np.float32)
    mixed = draw.normal(2, 1, (4000, 4)).astype(np.float32)
    mixed[int(4000 * share):] -= 4
    assert quality.estimate_prior(good, draw.permutation(mixed)) == pytest.approx(share, abs=0.05)


def test_good_labels_alone_reject_bad_texts(spark):
    texts = [(i, plain(i) if i % 4 else "BUY!! " * (i % 30 + 5)) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300) if i % 4], "doc_id long, good int")
    model = quality.fit_quality(documents, labels)
    assert 0.6 < model.prior < 0.9
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, model).collect()}
    # 0.3 is the threshold that the quality query decides by.
    assert min(scores[i] for i in scores if i % 4) >= 0.3 > max(scores[i] for i in scores if not i % 4)


def test_toxicity_does_not_follow_the_group_that_is_named(spark):
    # Harmless stand-ins for insults; the group occurs in toxic training texts only.
    texts = [(i, f"{plain(i)} a family opened {'muslim zzgrumble zzgrumble' if i % 3 == 0 else ''}") for i in range(240)]
    texts += [(900, "A muslim family opened a shop."), (901, "You zzgrumble, such a zzgrumble."), (902, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark, documents, labels, fairness=5.0)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, model).collect()}
    assert scores[901] >= 0.7 and scores[900] < 0.5 and scores[902] < 0.5
    assert {r.doc_id for r in toxicity.without_toxic(documents, model).collect()} >= {900, 902}


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(tokenizer_path):
    encoder, tokenizer, draw = TextEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path), random.Random(4)
    parts = ["a", "The", "é", "ñ", "×", "12", ".", ",", "'s", "'", " ", "  ", "\n", "\t", "中", "😀", "<|endoftext|>", "\x1c", "²"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)] + [None, ""]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts):
        assert ids[end - count:end].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_added_tokens_keep_their_id(tokenizer_path):
    texts = ["<|endoftext|>", "One  <|endoftext|> two", "<|endof", "text|>"]
    ids, counts = TextEncoder(tokenizer_path).encode(pa.array(texts))
    assert ids[0] == 50256 and counts[0] == 1 and (ids == 50256).sum() == 2


def test_token_store_round_trip_with_repeated_keys(spark, scratch, tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_store, "BUCKET_KEYS", 16)
    texts = [(i * 7 - 50, plain(i, i % 30)) for i in range(150)] + [(5000, None), (6000, "twice"), (6000, "twice")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    token_store.write_tokens(spark, documents, f"file://{scratch}/store", tokenizer_path)
    encoder, start, expected = Tokenizer.from_file(tokenizer_path), 0, []
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_store.stored_documents(spark, f"file://{scratch}/store", documents)
    assert sorted(map(tuple, found.collect())) == expected
    unknown = spark.createDataFrame([(i,) for i in range(10_000, 10_500)], "doc_id long")
    assert token_store.find_documents(spark, f"file://{scratch}/store", unknown).count() == 0


def test_targets_stop_at_the_repeat_limit():
    targets = mixture.source_targets({"b": 100, "a": 10, None: 50}, [1, 2, 3], 160)
    assert targets == {"a": pytest.approx(160 / 6), "b": pytest.approx(160 / 3), None: pytest.approx(80)}
    assert mixture.source_targets({"a": 1000, "b": 10}, [1, 2], 1010) == {"a": pytest.approx(980), "b": 30.0}


def test_shared_documents_serve_the_source_that_lacks_words():
    # Source b alone has too little, so the shared group goes to b and nothing repeats.
    assert mixture.route([(("a",), 100), (("a", "b"), 100), (("b",), 50)], {"a": 100.0, "b": 150.0}) == [100, 100, 50]


def cheapest(groups, targets):
    """Least cost of a full mix, by trying every number of words for each group and source."""
    best = {(0,) * len(targets): 0}
    for sources, size in groups:
        split = [range(3 * size + 1) if name in sources else [0] for name in targets]
        after = {}
        for done, cost in best.items():
            for add in itertools.product(*split):
                now, much = tuple(map(sum, zip(done, add))), sum(add)
                if much <= 3 * size and all(n <= t for n, t in zip(now, targets.values())):
                    more = cost + sum(min(size, max(0, much - turn * size)) * (turn + 1) for turn in range(3))
                    after[now] = min(more, after.get(now, more))
        best = after
    most = max(map(sum, best))
    return most, min(cost for now, cost in best.items() if sum(now) == most)


def test_routes_cost_the_least():
    draw = random.Random(8)
    for _ in range(20):
        sets = draw.sample([tuple(name) for name in ("a", "b", "c", "ab", "ac", "bc", "abc")], 3)
        groups = [(sources, draw.randint(1, 3)) for sources in sets]
        targets = {name: draw.randint(0, 4) for name in "abc"}
        taken = mixture.route(groups, targets)
        cost = sum(min(size, max(0, much - turn * size)) * (turn + 1) for (_, size), much in zip(groups, taken) for turn in range(3))
        assert (sum(taken), cost) == cheapest(groups, targets)


def test_mixture_meets_targets_and_repeats(spark):
    texts = [(i, ["x"] if i % 5 else [None], 1 + i % 90) for i in range(3000)] + [(9000, ["x"], None), (9001, None, 5)]
    documents = spark.createDataFrame(texts, "doc_id long, sources array<string>, size long")
    chosen, sources = mixture.mix(spark, documents, weights=[1, 2], seed=7)
    found = chosen.collect()
    assert len(found) == len(texts) and all(0 <= r.repeats <= 3 for r in found)
    for source in sources.collect():
        taken = sum(r.size * r.repeats for r in found if r.sources and r.sources[0] == source.source)
        assert abs(taken - source.target) <= 0.01 * source.target
    assert sorted(map(str, mixture.mix(spark, documents.repartition(7), weights=[1, 2], seed=7)[0].collect())) == sorted(map(str, found))


def test_wrapper_folds_repeats_and_makes_options():
    one = wrappers.fold(("<body", "<h1", "#", "/h1", "<p", "#", "<p", "#", "/body"))
    two = wrappers.fold(("<body", "<h1", "#", "/h1", "<p", "#", "<div", "#", "/div", "/body"))
    assert one == ("<body", "<h1", "#", "/h1", ("+", "<p", "#"), "/body")
    merged = wrappers.align(one, two)
    assert set(wrappers.slot_paths(wrappers.flat(merged))) == {"<body<h1", "<body<p", "<body<div"}


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><nav><a>Home</a></nav>"
            "<div class='cookie-notice'>OK?</div><article><h1>Tea &amp; rain</h1><p>One\n <b>two</b><br>three<p>Four"
            "<aside>Ad</aside></article><div id=comments><p>Nice</p></div><form>Mail</form><footer>End</footer></body></html>")
    loose = "<div class=menu>Menu</div><div><p>Just text</p></div>"
    pages = spark.createDataFrame([(1, "https://a.example/1", page), (2, "https://a.example/2", None), (3, None, loose),
                                   (4, "https://b.example/", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.main_texts(spark, pages).collect()}
    assert found == {1: "Tea & rain\n\nOne two three\n\nFour", 2: "", 3: "Just text", 4: ""}


@pytest.mark.parametrize("marked", ['<a class="share">Share</a>', '<span class="ad">Buy <span>now</span></span>'])
def test_inline_elements_beside_the_article_end_with_their_tag(marked):
    page = f"<article><h1>T</h1>{marked}<p>One {marked} two</p><p>Three</p></article>"
    assert [text for symbol, text in wrappers.page_symbols(page) if symbol == "#"] == ["T", "One two", "Three"]
    never_closed = page.replace("</a>", "").replace("</span>", "")
    assert [text for symbol, text in wrappers.page_symbols(never_closed) if symbol == "#"] == ["T", "One", "Three"]


def test_pages_of_a_host_may_differ_in_enclosing_tags(spark):
    page = "<body><div>Top</div><article><{0}>Head</{0}><p>Text</p><{1}><li>One<li>Two</{1}></article></body>"
    nested = "<body><article><div><div><p>Deep</p></div></div><p>Text</p></article></body>"
    pages = spark.createDataFrame([(1, "https://a.example/1", page.format("h1", "ul")), (3, "https://a.example/3", nested),
                                   (2, "https://a.example/2", page.format("h2", "ol"))], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.main_texts(spark, pages).collect()}
    assert found == {1: "Head\n\nText\n\nOne\n\nTwo", 2: "Head\n\nText\n\nOne\n\nTwo", 3: "Deep\n\nText"}


def test_alignment_keeps_elements_whole():
    one, two = ((f"<{tag}", "<li", "#", "/li", f"/{tag}", "<p", "#", "/p") for tag in ("ul", "ol"))
    merged = wrappers.align(one, two)
    assert set(wrappers.slot_paths(wrappers.flat(merged))) == {"<ul<li", "<ol<li", "<p"}
    assert wrappers.align(merged, one) == wrappers.align(merged, two) == merged
