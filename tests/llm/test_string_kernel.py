"""Held-out accuracy of the language model, and texts without letters."""

from __future__ import annotations

import random

import numpy as np

from tierwise.llm import jobs, string_kernel


def test_held_out_accuracy(spark, sf_medium):
    truth = {r.doc_id: r.lang for r in jobs.table(spark, sf_medium, "documents").collect()}
    rows = jobs.document_language(spark, sf_medium).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert 0.15 < len(held) / len(rows) < 0.35
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_scripts_with_many_characters():
    """Made-up texts in seven languages, two of them in large scripts and with fewer texts."""
    rng = random.Random(3)
    letters = {"en": "etaoinshrdlu", "de": "enisratdhuäöüß", "fr": "esaitnruléèàç", "ru": "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъё", "el": "αβγδεζηθικλμνξοπρσςτυφχψω"}
    letters |= {"zh": [chr(0x4E00 + n) for n in range(900)], "ko": [chr(0xAC00 + n) for n in range(900)]}
    words = {k: ["".join(rng.choices(v, k=4)) for _ in range(300)] for k, v in letters.items()}
    rows = [(k, " ".join(rng.choices(words[k], k=60))) for k in words for _ in range(60 if k in ("zh", "ko") else 300)]
    model = string_kernel.fit(rows[::2])
    found = model.scores([text for _, text in rows[1::2]])
    assert [model.languages[n] for n in found.argmax(1)] == [k for k, _ in rows[1::2]]
    assert found.max(1).min() > 0.3


def test_odd_texts_and_nothing_to_learn_from(spark, odd_documents, odd_texts, no_documents):
    model = string_kernel.learn_languages(odd_documents)
    for r in string_kernel.identify(odd_documents, model).collect():
        letters = any(c.isalpha() for c in odd_texts[r.doc_id] or "")
        assert r.lang_pred == ("en" if letters else "und")
    assert string_kernel.learn_languages(no_documents) is None
    assert {r.lang_pred for r in string_kernel.identify(odd_documents, None).collect()} == {"und"}
    assert string_kernel.identify(no_documents, model).count() == 0


def test_every_labelled_text_counts(spark):
    """Made-up texts, more of each language than any sample held."""
    rng = random.Random(4)
    words = {k: ["".join(rng.choices(v, k=4)) for _ in range(400)] for k, v in {"aa": "etaoinshrdlu", "bb": "enisratdhucm"}.items()}
    rows = [(n, " ".join(rng.choices(words[k], k=12)), k) for n, k in enumerate(["aa", "bb", "bb"] * 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    known = string_kernel.Landmarks(string_kernel.landmark_rows(table))
    sums = known.sums([k for _, _, k in rows], [t for _, t, _ in rows], {"aa": 400, "bb": 800})
    model = string_kernel.learn_languages(table)
    np.testing.assert_allclose(model.weights, known.model(sums).weights, atol=1e-5)
    # One text that says nothing of its language doesn't set the least score, but each of them is counted.
    held_out = table.union(spark.createDataFrame([(-1, "qq " * 20, "aa")], table.schema))
    assert string_kernel.least_scores(model, held_out)[-1] == string_kernel.UNLIKE
    assert string_kernel.least_scores(model, held_out.where("doc_id < 100"))[5] < string_kernel.UNLIKE
