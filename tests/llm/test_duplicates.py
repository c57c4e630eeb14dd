"""Near duplicates, shared passages and benchmark leaks against plain comparisons of every pair."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tillwise.llm.components import connected_components
from tillwise.llm.decontamination import benchmark_leaks, without_leaks
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.repeated_passages import PASSAGE, repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, component_id string"


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """Texts invented for the test: copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    base, passage = made_up_words(rng, 120), made_up_words(rng, 60)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(base))]
    for i in range(10, 40):
        copy = list(base)
        for _ in range(rng.randrange(1, 9)):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    for i in range(50, 60):
        rows.append((i, " ".join(made_up_words(rng, 30) + passage + made_up_words(rng, 30))))
    rows += [(i, " ".join(made_up_words(rng, rng.randrange(1, 200)))) for i in range(70, 120)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (205, "one two"), (None, "no id"), (None, None),
             (70, rows[-1][1]), (1, " ".join(base)), (300, "long " * 30_000)]
    return [(i, t, "a column of the same name") for i, t in rows]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, size: int) -> set[tuple]:
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def components(ids: set[int], links: list[tuple[int, int]]) -> dict[int, int]:
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, documents, size):
    sets = [(i, shingle_set(t, size)) for i, t, _ in documents if i is not None]
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y)]
    expected = components({i for i, _ in sets}, links)
    rows = near_duplicates(spark.createDataFrame(documents, SCHEMA), size, 80).collect()
    assert len(rows) == len(documents)
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert row.component_id == expected[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)


def test_components_follow_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 160)}}


def shared_words(documents: list[tuple]) -> tuple[set, set]:
    holders = {}
    texts = {(i, t) for i, t, _ in documents if i is not None}
    for i, t in texts:
        w = words(t)
        for k in range(len(w) - PASSAGE + 1):
            holders.setdefault(tuple(w[k:k + PASSAGE]), set()).add(i)
    shared, again = set(), set()
    for i, t in texts:
        w = words(t)
        for k in range(len(w) - PASSAGE + 1):
            have = holders[tuple(w[k:k + PASSAGE])]
            if len(have) > 1:
                shared.update((i, j) for j in range(k, k + PASSAGE))
            if min(have) < i:
                again.update((i, j) for j in range(k, k + PASSAGE))
    return shared, again


def test_passages_equal_all_runs(spark, documents):
    documents = [d for d in documents if d[0] != 70]
    shared, again = shared_words(documents)
    rows = repeated_passages(spark.createDataFrame(documents, SCHEMA)).collect()
    covered = lambda some: {(r.doc_id, j) for r in some for j in range(r.first_word, r.end_word)}
    assert covered(rows) == shared
    assert covered(r for r in rows if not r.is_first) == again


def test_passages_are_cut_from_all_but_the_first_document(spark, documents):
    documents = [d for d in documents if d[0] != 70]
    again = shared_words(documents)[1]
    rows = without_repeats(spark.createDataFrame(documents, SCHEMA)).collect()
    expected = [(i, [w for j, w in enumerate(words(t)) if (i, j) not in again]) for i, t, _ in documents]
    order = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, words(r.text)) for r in rows), key=order) == sorted(expected, key=order)
    assert {r.component_id for r in rows} == {"a column of the same name"}


def test_leaks_are_found_wherever_they_stand(spark, documents):
    rng = random.Random(9)
    items = [(k, " ".join(made_up_words(rng, n))) for k, n in enumerate([3, 5, 12, 40, 90])] + [(90, None), (91, "")]
    changed = items[4][1].split()
    changed[45] = "other"
    leaking = [(1000 + k, "Before it " + t.upper() + "\nafter it", "x") for k, t in items[:5]] + [(1010, " ".join(changed), "x")]
    docs = spark.createDataFrame(documents + leaking, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1000 + k, k) for k in range(5)} | {(1010, 4)}
    assert without_leaks(docs, benchmark).count() == len(documents)


def test_leaks_of_most_of_an_item_are_found(spark):
    """Texts that are an item less some words at its ends; the third has too few of them."""
    item = made_up_words(random.Random(8), 60)
    docs = spark.createDataFrame([(k, " ".join(item[a:b])) for k, (a, b) in enumerate([(0, 59), (5, 54), (0, 48), (0, 60)])], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word): r.similarity for r in found} == pytest.approx({(0, 0): 55 / 56, (1, 0): 45 / 56, (3, 0): 1.0})


def test_different_texts_of_one_id_are_all_kept(spark):
    rows = [(1, "one two three four five six"), (1, "seven eight nine ten eleven twelve"), (1, "one two three four five six"),
            (2, "one two three four five six"), (None, "no id")]
    found = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(empty).collect() == []
    assert repeated_passages(empty).collect() == []
    assert without_repeats(empty).collect() == []
    assert benchmark_leaks(empty, benchmark).collect() == []
