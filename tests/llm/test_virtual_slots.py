"""Balance, places without gaps, and few moves when slots grow."""

from __future__ import annotations

import zlib

from tierwise.llm import jobs, virtual_slots


def test_shards_are_even_and_rows_numbered(spark, sf_medium):
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, sf_medium, "documents").collect()}
    rows = jobs.document_shards(spark, sf_medium).collect()
    assert len(rows) == len(texts)
    load, places = [0] * 40, [[] for _ in range(40)]
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert max(load) - min(load) <= max(r.size for r in rows)


def test_rebalance_edits_the_map():
    sizes = {s: 100 + s % 7 for s in range(2000)}
    first = virtual_slots.rebalance(sizes, 10)
    sizes[5] += 5000
    second = virtual_slots.rebalance(sizes, 10, first)
    load = [sum(sizes[s] for s, k in second.items() if k == shard) for shard in range(10)]
    assert max(load) - min(load) <= 110
    assert sum(first[s] != second[s] for s in sizes) < 60
    grown = virtual_slots.rebalance(sizes, 11, second)
    assert set(grown.values()) == set(range(11)) and sum(grown[s] != second[s] for s in sizes) < 250


def test_stored_versions_and_odd_rows(spark, odd_documents, no_documents):
    from tierwise.llm.shared import shared_folder

    path = shared_folder(spark, "map")
    records = odd_documents.union(odd_documents).selectExpr("doc_id", "coalesce(octet_length(text), 0) + 16L size")
    records = records.withColumn("virtual_slot", virtual_slots.slot_of(records.doc_id))
    first = virtual_slots.place(records, path, 3).collect()
    assert len(first) == records.count()
    stored = virtual_slots.read_map(records, path, 1)
    again = virtual_slots.place(records, path, 3, version=2, previous=stored).collect()
    assert {(r.doc_id, r.shard) for r in again} == {(r.doc_id, r.shard) for r in first}
    empty = no_documents.selectExpr("doc_id", "1L size", "1 virtual_slot")
    assert virtual_slots.place(empty, shared_folder(spark, "map"), 3).count() == 0
