"""Repairs against a search that keeps every audit as a string. All conversations are made up and damaged for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tierwise.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place int"
ROLES = {"u": "user", "a": "assistant"}


def best_repair(turns):
    """(faults, cost, audit, repaired text) of (role, text) turns in order."""

    def keep(found, end, option):
        if end not in found or option[:2] < found[end][:2]:
            found[end] = option

    def inserted(best):
        best = dict(best)
        for _ in range(3):
            for end, (cost, audit, out) in list(best.items()):
                role = "a" if end == "u" else "u"
                keep(best, role, (cost + 3, audit + "I", [*out, (ROLES[role], "")]))
        return best

    seen, faults, best = set(), "", {"": (0, "", [])}
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "f"
        seen.add((role, text))
        faults += fault
        after = {}
        for end, (cost, audit, out) in inserted(best).items():
            keep(after, end, (cost + 4, audit + "D", out))
            if fault in "ft":
                cost += 3 * (fault == "t")
                fits = "a" if end == "u" else "u"
                if role[:1] == fits or (role[:1] == "s" and not end):
                    keep(after, role[0], (cost, audit + "K", [*out, (role, text)]))
                keep(after, fits, (cost + 3, audit + "R", [*out, (ROLES[fits], text)]))
        best = after
    cost, audit, out = min(x for end, x in inserted(best).items() if end in ("", "a"))
    return faults, cost, audit, "\n".join(f"{r}:{t}" for r, t in out)


@pytest.mark.parametrize("bits", [12, 2])  # whole conversations in a segment, and up to four turns
def test_equals_a_search_over_strings(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", bits)
    rng = random.Random(3)
    big = 1 << 60
    rows = []
    for conversation in range(120):
        for turn in range(rng.randrange(1, 14)):
            text = rng.choice(["Yes.", "No!", "cut off", " \t", f"{turn}? ", None, "é.\n"])
            rows.append((big + conversation, rng.choice([turn, turn, turn, None]), rng.choice(["system", "user", "assistant", "user", "assistant", None]), text, 1))
    rows += [(None, t, "user", "No id.", 1) for t in range(3)]
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(-1,), (-1,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(found) == {r[0] for r in rows} | {-1}
    for conversation, got in found.items():
        mine = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is not None, r[1] or 0))
        faults, cost, audit, text = best_repair([(r[2] or " ", r[3] or " ") for r in mine])
        numbers = {r[1] for r in mine} - {None}
        illegal = sum((a[2] or " ")[0] + (b[2] or " ")[0] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        assert (got.gaps, got.blank, got.duplicate, got.truncated, got.illegal) == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"), faults.count("t"), illegal,
        )
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_no_turns_at_all(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(turns, turns).count() == 0


def test_audits_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(turn_repair, "hash_of", lambda letters: 0)
    audits = turn_repair.Audits()
    nodes = {letters: audits.add(0, letters) for letters in ("K", "D", "IK")}
    assert len(set(nodes.values())) == 3 and audits.add(0, "D") == nodes["D"]
    ends = [audits.add(audits.add(nodes[a], "K"), "R") for a in ("D", "K")]
    assert audits.before(*ends) and not audits.before(*ends[::-1])
