"""Duplicate, similarity, leak and passage search against brute force on small texts."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import contamination, exact_dedup, line_runs, passages, similar_sets

COLUMNS = "doc_id long, text string, component_id string, digest string, label int"


def rows(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, text, "x", None, 1) for i, text in texts], COLUMNS)


def words(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(count)]


def test_exact_copies_ignore_white_space_only(spark):
    texts = [(3, "a b"), (1, "ab"), (2, "a\tb "), (4, None), (5, ""), (6, " \n"), (7, "A b"), (8, "a b")]
    texts += [(100 + i, "often") for i in range(50)]
    expected = {}
    for i, text in texts:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        expected.setdefault(bare, []).append((-len(text or ""), i))
    for counters in (1, 1000):                  # with few counters most texts take the ordinary way
        found = exact_dedup.exact_duplicates(spark, rows(spark, texts), counters=counters).collect()
        assert len(found) == len(texts)
        for row in found:
            bare = re.sub(r"[\x20\x09-\x0D]", "", dict(texts)[row.doc_id] or "")
            assert row.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
            assert (row.keep_id, row.group_size) == (min(expected[bare])[1], len(expected[bare]))
            assert row.kept == (row.keep_id == row.doc_id)


def test_one_of_equal_rows_with_one_id_stays(spark):
    found = exact_dedup.exact_duplicates(spark, rows(spark, [(1, "a b"), (1, "a b"), (1, "ab"), (2, "ab"), (1, "c")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (1, 1, 1, True), (1, 1, 4, False), (1, 1, 4, False), (1, 1, 4, True), (2, 1, 4, False)]


def test_frequent_digests_are_found_in_parallel(spark):
    digests = spark.range(0, 9000, 1, 90).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).cast("binary").alias("digest"))
    found = exact_dedup.frequent_digests(digests, counters=4)
    assert b"hot" in {bytes(row.digest) for row in found.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Coalesce" not in plan


def brute_components(texts, width, percent):
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k:k + width]) for k in range(len(found) - width + 1)} or ({tuple(found)} if found else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width,percent,block", [(3, 90, 2_000_000), (5, 80, 500)])
def test_similar_documents_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)      # a small block splits groups into tiles
    texts = [(900, None), (901, ""), (902, "One two"), (903, "one  TWO"), (904, " \n")]
    for family in range(6):
        base = words(12 * (family + 1), family)
        for copy in range(15):
            changed, draw = list(base), random.Random(copy)
            for _ in range(copy % 4):
                changed[draw.randrange(len(changed))] = f"new{copy}"
            texts.append((family * 20 + copy, " ".join(changed)))
    found = similar_sets.similar_documents(spark, rows(spark, texts), width=width, percent=percent).collect()
    assert {tuple(row) for row in found} == brute_components(texts, width, percent)


def test_leaks_are_found_in_long_documents(spark):
    item, other = words(20, 1), words(9, 2)
    long = words(5000, 3)
    texts = [(1, " ".join(long[:2500] + item + long[2500:])), (2, " ".join(long)), (3, ", ".join(item).upper()),
             (4, " ".join(item[:10])), (5, " ".join(item[:19] + ["end"])), (6, None), (7, "only THREE words here")]
    items = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other)), (2, None), (3, "three words"), (4, "")],
                                  "item_id long, text string")
    found = contamination.contaminated(rows(spark, texts), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (3, 0), (5, 0), (7, 3)}
    assert contamination.contaminated(rows(spark, texts), items.limit(0)).count() == 0


def test_shared_passage_is_cut_wherever_it_stands(spark):
    sentence = [" ".join(words(12, seed)) + "." for seed in range(5)]
    passage = " ".join(sentence)
    texts = [(1, f"Own start. {passage} Own end."), (2, f"Other start here. {passage}\nOther end."), (3, "Own start."),
             (4, None), (5, sentence[0])]
    found = passages.repeated_passages(spark, rows(spark, texts))
    assert [(r.doc_id, r.keep_id, r.n_words) for r in found.collect()] == [(2, 1, 60)]
    cleaned = {r.doc_id: r.text for r in passages.remove_passages(rows(spark, texts), found).collect()}
    assert cleaned == {**dict(texts), 2: "Other start here. \nOther end."}


def test_passages_that_begin_and_end_within_sentences_match_brute_force(spark):
    draw, shared, texts = random.Random(5), words(60, 1), []
    for i in range(40):
        begin, size = draw.randrange(20), draw.choice([10, 24, 25, 26, 40])
        texts.append((i, " ".join(words(9, 100 + i) + shared[begin:begin + size] + words(7, 200 + i))))
    texts += [(50, " ".join(shared[:30] + ["é"] + shared[:30])), (51, "la " * 70)]
    seen, expected = set(), {}
    for i, text in texts:
        found = text.split()
        windows = [tuple(found[k:k + 25]) for k in range(len(found) - 24)]
        for k, window in enumerate(windows):
            if window in seen or window in windows[:max(k - 24, 0)]:
                expected.setdefault(i, set()).update(range(k, k + 25))
        seen.update(windows)
    result = passages.repeated_passages(spark, rows(spark, texts)).collect()
    covered = {}
    for r in result:
        text = dict(texts)[r.doc_id]
        begin = len(text[:r.start].split())
        assert len(text[r.start:r.stop].split()) == r.n_words
        covered.setdefault(r.doc_id, set()).update(range(begin, begin + r.n_words))
    assert covered == expected and len(expected) > 10


def test_repeated_line_runs_are_deleted_once(spark):
    texts = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny"), (3, "b\ny"), (4, None), (5, "r\ns\nz\nr\ns"), (6, "d")]
    found = line_runs.repeated_line_runs(spark, rows(spark, texts))
    assert {tuple(r) for r in found.collect()} == {(2, 1, 4, 3, 1), (5, 3, 4, 2, 5)}
    cleaned = {r.doc_id: r.text for r in line_runs.remove_line_runs(rows(spark, texts), found).collect()}
    assert cleaned == {**dict(texts), 2: "x\ny", 5: "r\ns\nz"}


def test_long_lines_are_deleted_alone_and_short_ones_are_not(spark):
    long, half = " ".join(words(30, 1)), " ".join(words(15, 2))
    texts = [(1, long), (2, long), (3, f"own\n{long}\nend"), (4, f"other\n{half}\nend\nlast"), (5, f"{half}\nnew\nend"),
             (6, f"{long}\nx\n{long}\nend")]
    found = line_runs.repeated_line_runs(spark, rows(spark, texts))
    assert {tuple(r) for r in found.collect()} == {(2, 0, 0, 1, 1), (3, 1, 1, 1, 1), (6, 0, 0, 1, 1), (6, 2, 3, 2, 3)}
    every = line_runs.repeated_line_runs(spark, rows(spark, texts[3:5]), min_lines=1)
    assert {tuple(r) for r in every.collect()} == {(5, 0, 0, 1, 4), (5, 2, 2, 1, 4)}
    pair = [(1, f"{half}\n{half}a"), (2, f"x\n{half}\n{half}a"), (3, "a\nb"), (4, "a\nb")]
    by_words = line_runs.repeated_line_runs(spark, rows(spark, pair), min_lines=3)
    assert {tuple(r) for r in by_words.collect()} == {(2, 1, 2, 2, 1)}


def test_empty_tables_give_empty_results(spark):
    none = rows(spark, [(1, "a")]).where(F.lit(False))
    for found in (exact_dedup.exact_duplicates(spark, none), similar_sets.similar_documents(spark, none),
                  passages.repeated_passages(spark, none), line_runs.repeated_line_runs(spark, none)):
        assert found.count() == 0
