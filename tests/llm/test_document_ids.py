"""Large document ids beside a null come out as they went in."""

from __future__ import annotations

import os

from tierwise.llm import jaccard_join, piece_counts, suffix_pieces, token_archive

IDS = [(1 << 60) + 1, (1 << 60) + 2, (1 << 60) + 3, None]


def test_every_operator_keeps_them(spark, vocabularies, tmp_path):
    texts = ["one two three four", "one two three four", "something else entirely", "no id here"]
    table = spark.createDataFrame(list(zip(IDS, texts)), "doc_id long, text string").coalesce(1)
    words = os.path.join(vocabularies, "word_bpe_49k.json")
    token_archive.write_archive(table, f"{tmp_path}/archive", words, 1)
    results = {
        "counts": piece_counts.token_counts(table, os.path.join(vocabularies, "byte_bpe_50k.json")),
        "pieces": suffix_pieces.encode_texts(table, os.path.join(vocabularies, "piece_bpe_32k.model")),
        "archive": token_archive.read_archive(spark, f"{tmp_path}/archive"),
        "groups": jaccard_join.similar_documents(table, 3, 90),
    }
    for name, found in results.items():
        assert {r.doc_id for r in found.collect()} == set(IDS), name
    groups = {r.doc_id: r.component_id for r in results["groups"].collect()}
    assert groups == {IDS[0]: IDS[0], IDS[1]: IDS[0], IDS[2]: IDS[2], None: None}
