"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rebatewise.llm import spelling_variants as variants


def edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_length=7, min_count=2):
    lower = [re.sub("[A-Z]", lambda c: c[0].lower(), t or "") for t in texts]
    seen = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= min_length)
    n = {w: k for w, k in seen.items() if k >= min_count}
    near = {w: sorted((v for v in n if edit_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] for w, v in near.items() if v and n[v[0]] >= 10 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return out


def check(spark, texts):
    rows = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = variants.spelling_variants(rows).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == plain_variants(texts)


def test_variants_lead_to_the_root_over_several_forms(spark):
    # Made-up misspellings: each form is ten times as common as the one before.
    words = ["separate"] * 4000 + ["seperate"] * 300 + ["seperatte"] * 20 + ["sepperatte"] * 2
    words += ["rebates"] * 30 + ["Rebate"] * 50 + ["REBATES"] * 3 + ["rebatess"] * 3 + ["once" * 3]
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "ÉCLAIRS éclairs Éclairs Éclairs", "1234567 _______"]
    check(spark, texts)
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert variants.spelling_variants(rows).where("word = 'sepperatte'").first().root == "separate"


def test_many_alike_words_in_split_blocks(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_CHARS", 900)
    monkeypatch.setattr(variants, "TILE_CELLS", 500)
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aenrtéß"), rng.integers(7, 10))) for _ in range(400)]
    words += [w[:i] + c + w[i + 1 :] for w, i, c in zip(words, rng.integers(0, 7, 300), rng.choice(list("aent"), 300))]
    words += [w[:3] + w[4:] + "n" for w in words[:200]] + ["t" * 3000, "t" * 3001, "n" + "t" * 3000]
    check(spark, [" ".join(words), " ".join(words), " ".join(words[:50] * 20)])


def test_texts_without_words(spark):
    check(spark, [None, "", "a b c"])
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text("abcé", min_size=1, max_size=6), st.text("abcé", min_size=1, max_size=6))
def test_letter_comparison(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) <= 1:
        codes = [np.array([w]).view(np.uint32).reshape(1, -1) for w in (a, b)]
        assert bool(variants.one_edit_apart(*codes)[0]) == edit_apart(a, b)
        counts = [variants._letter_counts(c) for c in codes]
        near = list(variants.close_pairs(*counts))
        assert not edit_apart(a, b) or sum(len(x) for x, _ in near) == 1
