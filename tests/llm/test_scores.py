"""Models of texts: exact counts against plain Python, and accuracy on rows that weren't learnt from."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwise.llm import language_model, quality_rules
from tillwise.llm.language_model import language_model_scores
from tillwise.llm.main_text import main_text, page_texts
from tillwise.llm.quality_classifier import quality_scores
from tillwise.llm.quality_rules import quality_verdicts
from tillwise.llm.textarrays import text_blocks
from tillwise.llm.toxicity import toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def held_out():
    return F.col("doc_id") % 5 == 0


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts invented for the test: every third is symbols and repeats, every fourth holds a rude word, the last are odd."""
    rng, out = random.Random(3), []
    for i in range(400):
        text = [rng.choice(["the", "of", "sea", "house", "green", "walks", f"n{rng.randrange(900)}"]) for _ in range(rng.randrange(12, 90))]
        if i % 3 == 0:
            text = [w + rng.choice(["%%%", "***"]) for w in text]
        if i % 4 == 0:
            text[::7] = [rng.choice(["vilething", "vilest"])] * len(text[::7])
        out.append((i, " ".join(text), int(i % 3 != 0), int(i % 4 == 0)))
    odd = ["", None, "\n\n", "one line\none line\n", "A b c d e A b c d e", "# $ é%\n#", "a " * 20_000]
    return out + [(1000 + k, t, None, None) for k, t in enumerate(odd)] + [(None, "no id", 1, 0), out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t, _, _ in rows], "doc_id long, text string, score string").cache()


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(i, q, t) for i, _, q, t in rows], "doc_id long, quality int, toxic int").cache()


def test_language_model_counts_and_probabilities(docs, rows):
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    held = lambda i: i is not None and i % 5 == 0
    counts = Counter(w for i, t, _, _ in rows if not held(i) for w in tokens(t))
    n, size = sum(counts.values()), len(counts)
    single = lambda w: math.log10((counts[w] + 0.1) / (n + 0.1 * (size + 1)))
    found = language_model_scores(docs, held_out()).collect()
    order = lambda x: (x[0] is not None, x[0] or 0)
    expected = sorted(((i, held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), n, sum(map(single, tokens(t)))) for i, t, _, _ in rows), key=order)
    for row, e in zip(sorted(found, key=order), expected, strict=True):
        assert tuple(row)[:5] == e[:5]
        assert row.base_score == pytest.approx(e[5], rel=1e-9)
        assert row.score < 0
    # Rude words come in runs of their kind only, so word pairs tell more than words.
    assert sum(r.score for r in found if not r.held_out) > sum(r.base_score for r in found if not r.held_out)


def test_language_model_knows_pairs_seen_once(spark):
    texts = ["red fish swims", "blue bird sings", "red bird swims", "blue fish sings", "old stone", "new bridge", "old bridge", "new stone", "cold tea", "warm milk"]
    docs = spark.createDataFrame([*((1 + 5 * k, t) for k, t in enumerate(texts)), (0, "cold tea"), (5, "cold milk")], "doc_id long, text string")
    score = {r.doc_id: r for r in language_model_scores(docs, held_out()).collect()}
    assert score[0].base_score == pytest.approx(score[5].base_score)
    assert score[0].score > score[5].score + 0.1


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 30])
def test_language_model_equals_plain_interpolation(spark, part_bytes, monkeypatch):
    """Counts and weights come from every training text, also where the last ones differ from the others."""
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)  # a small one divides the filters
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["a b", "c d", "e"] if k < 900 else ["a", "b", "c", "d", "e"]) for _ in range(12)) for k in range(1800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = lambda t: list(zip(["", *t.split()], [*t.split(), ""]))
    seen = [p for k, t in enumerate(texts) if k % 5 for p in pairs(t)]
    exact, single, n = Counter(seen), Counter(w for _, w in seen), len(seen)
    # The model keeps pair counts in quarters of a doubling.
    both = Counter({pair: max(int(2 ** (k / 4)) for k in range(60) if int(2 ** (k / 4)) <= m) for pair, m in exact.items()})
    p = lambda w, less=0: (single[w] - less + 0.1) / (n + 0.1 * (len(single) + 1))
    group, weights = lambda count: int(math.log2(count)), {}
    for g in {group(single[u] - 1) for u in single}:
        some = [((m - 1) / (single[u] - 1), p(w, 1), exact[u, w]) for (u, w), m in both.items() if group(single[u] - 1) == g]
        weights[g] = 0.5
        for _ in range(20):
            weights[g] = (sum(m * weights[g] * s / (weights[g] * s + (1 - weights[g]) * q) for s, q, m in some) + 0.5) / (sum(m for *_, m in some) + 1)
        weights[g] = min(0.95, max(0.001, weights[g]))
    for row in language_model_scores(docs, held_out()).collect():
        expected = sum(math.log10((w := weights[group(single[u])]) * both[u, v] / single[u] + (1 - w) * p(v)) for u, v in pairs(texts[row.doc_id]))
        assert row.score == pytest.approx(expected, rel=1e-3)
        unrounded = sum(math.log10((w := weights[group(single[u])]) * exact[u, v] / single[u] + (1 - w) * p(v)) for u, v in pairs(texts[row.doc_id]))
        assert 0 <= unrounded - row.score < 0.08 * len(pairs(texts[row.doc_id]))


def test_filter_tells_rounded_counts():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1 << language_model.KEY_BITS, 40_000, dtype=np.uint64))
    known, unknown = pairs[::2], pairs[1::2]
    counts = np.floor(1 / rng.random(len(known))).astype(np.int64)
    cells = language_model.filter_of(known, counts)
    filters = language_model.Filters(0, 0, np.array([len(cells)]), cells)
    found, least = language_model.COUNTS[filters.steps(known) - 1], np.array([max(c for c in language_model.COUNTS if c <= n) for n in counts])
    assert (found >= least).all() and (found == least).mean() > 0.97 and (filters.steps(unknown) > 0).mean() < 0.03


def accuracy(found, rows, column: int, value) -> float:
    label = {r[0]: r[column] for r in rows}
    judged = [value(r) == label[r.doc_id] for r in found if r.doc_id is not None and r.doc_id % 5 == 0 and label[r.doc_id] is not None]
    return sum(judged) / len(judged)


def test_quality_rules_judge_unseen_texts(docs, labels, rows):
    found = quality_scores(docs, labels, held_out()).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert accuracy(found, rows, 2, lambda r: r.predicted) > 0.95


def test_toxicity_of_unseen_texts(docs, labels, rows):
    found = toxicity_scores(docs, labels, held_out()).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert accuracy(found, rows, 3, lambda r: r.predicted) > 0.95


def test_verdicts_count_exactly_and_judge_unseen_texts(docs, labels, rows):
    found = quality_verdicts(docs, docs, labels.where(~F.coalesce(held_out(), F.lit(False)))).collect()
    assert len(found) == len(rows)
    for row in found:
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert accuracy([r for r in found if not r.base_failed], rows, 2, lambda r: int(r.kept)) > 0.9


def test_classifier_means_the_weights_of_each_kind_of_n_gram():
    texts = ["", "a", "añb", "añbc", "hé lo hé lo", "日本語のテキスト と 語", "hé lo"]
    rng = np.random.default_rng(2)
    weights = rng.normal(size=quality_rules.KINDS << quality_rules.HASH_BITS).astype(np.float32)
    model = quality_rules.TextModel(weights, 1.0, 0.0)
    logits = lambda some: np.concatenate([model.logits(b) for b in text_blocks(pa.array(some))])
    # The features of a text alone are the same as among others.
    assert logits(texts) == pytest.approx([logits([t])[0] for t in texts])
    for text in texts:
        block = next(text_blocks(pa.array([text])))
        words, grams = text.split(), [text[i:i + 4] for i in range(len(text) - 3)]
        for (feature, _), plain in zip(quality_rules._features(block), (words, list(zip(words, words[1:])), grams), strict=True):
            place = {}
            assert len(feature) == len(plain) and all(place.setdefault(x, f) == f for x, f in zip(plain, feature.tolist()))
            assert len(set(place.values())) == len(place)


def test_classifiers_without_labels_or_rows(spark, docs, labels):
    none, empty = labels.limit(0), docs.limit(0)
    for found in (quality_scores(docs, none, held_out()), toxicity_scores(docs, none, held_out()), quality_verdicts(docs, docs, none)):
        assert found.count() == docs.count()
    for found in (quality_scores(empty, labels, held_out()), toxicity_scores(empty, labels, held_out()), quality_verdicts(empty, empty, labels),
                  language_model_scores(empty, held_out())):
        assert found.count() == 0


# Pages invented for the test.
PAGES = {
    "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=1>Home, sweet</a></nav><header>Site</header>"
    "<div id=main><h1>Head &amp; line</h1><p>First, a <b>bold\n  word<br>here.<p>Second, longer, text &lt;3.</div>"
    "<div class='side sidebar'>Other, things, to, read</div><div class=comments><p>Nice, very, nice, post, indeed</p></div><footer>(c)</footer>":
        "Head & line\nFirst, a bold word here.\nSecond, longer, text <3.",
    "<article><section><p>One, two</p></section><section><p>Three, four</p></section></article><form>Name</form>": "One, two\nThree, four",
    "<nav><a>Only a menu</a></nav>": "", "": "", "Plain words &am": "Plain words &am", "<p>Cut <a href='x": "Cut",
}


@pytest.mark.parametrize("wrapper", ["<div class='page has-sidebar'>", "<div id=no-sidebar>", "<div class=with-banner>", "<div class='sidebar-right'>", "<form id=f>"])
@pytest.mark.parametrize("inner", ["<article><p>One, two</p><p>Three, four</p></article>", "<p>One, two</p><p>Three, four</p>"])
def test_wrappers_of_the_article_are_no_surroundings(wrapper, inner):
    after = "<div class='comment-list'><article><p>Nice, very, nice, post, and longer than the post itself</p></article></div><div class=right-sidebar><p>Other</p></div>"
    assert main_text(f"<body>{wrapper}{inner}{after}</{wrapper[1:5].strip()}></body>") == "One, two\nThree, four"


def test_texts_beside_the_longest_container_are_kept():
    long, part = "A long intro that says what is to come. " * 9, "<p>One of ten paragraphs, all of them long enough, to win.</p>"
    lines = ["Title", long.strip(), *["One of ten paragraphs, all of them long enough, to win."] * 10, "It ends here."]
    blocks = f"<h1>Title</h1><p>{long}</p><div>{part * 10}</div><p>It ends here.</p>"
    for page in (f"<article>{blocks}</article>", f"<main>{blocks}</main>", f"<body><p><a>Home</a></p>{blocks}<h2>More</h2><ul><li><a>Other</a></ul></body>"):
        assert main_text(page).split("\n") == lines
    assert main_text(f"<article><section>{part * 10}</section><section><p>Short</p></section></article><div><p>Other</p></div>").endswith("win.\nShort")


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(k, h, "clash") for k, h in enumerate([*PAGES, None])], "page_id int, html string, text string")
    found = {r.page_id: r for r in page_texts(pages).collect()}
    assert [found[k].text for k in range(len(found))] == [*PAGES.values(), ""]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert page_texts(pages.limit(0)).count() == 0
