"""Repair the structure of damaged conversations with the cheapest edits, and keep an audit of them.

A repaired conversation has an optional system turn, then user and assistant turns in
alternation, or nothing at all. Each turn is kept (K), given the role that fits (R) or deleted
(D); missing turns are inserted without text (I). An audit is the letters of all edits in order;
of equally cheap audits the first in alphabetical order counts.

The search walks a conversation once and knows, for each role that could come last, the
cheapest audit so far. Audits share their beginnings as linked nodes. To compare two of them,
their first difference is found by jumps of 2^k turns. Conversations are cut into segments of
at most 2^SEGMENT_BITS turns, which separate tasks search for every role that could stand before them;
the same search then joins the segments' audits. Only letters take part, no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import stage

SEGMENT_BITS = 12
SPACE = " \t\n\x0b\x0c\r"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
#: What a repaired conversation can end in so far: nothing, or the initial of its last role.
ENDS = ("", "s", "u", "a")
#: The role that an inserted turn, or one with a new role, gets after each of them.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Inserts after the last turn that complete a conversation.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
FINE, TRUNCATED, BLANK, DUPLICATE = "f", "t", "b", "d"
_PRIME, _FACTOR = (1 << 61) - 1, 1_000_003


def steps(role: str, fault: str) -> list[tuple[str, str, int, str]]:
    """(end before, end after, cost, letters) of what can be done with a turn, the best for each pair of ends.

    Inserts stand before the turn that needs them; before a deleted turn they would only come earlier
    in the audit than they must.
    """
    found: dict[tuple[str, str], tuple[int, str]] = {}

    def offer(before, after, cost, letters):
        found[before, after] = min(found.get((before, after), (cost, letters)), (cost, letters))

    for before in ENDS:
        offer(before, before, DELETE_COST, "D")
        if fault in (BLANK, DUPLICATE):
            continue
        end, extra = before, TRUNCATED_COST if fault == TRUNCATED else 0
        for inserts in range(3):
            cost, letters = inserts * INSERT_COST + extra, "I" * inserts
            if role == NEXT[end] or (role == "s" and end == ""):
                offer(before, role, cost + KEEP_COST, letters + "K")
            offer(before, NEXT[end], cost + REROLE_COST, letters + "R")
            end = NEXT[end]
    return [(*ends, *best) for ends, best in found.items()]


STEPS = {(r, f): steps(r, f) for r in "suax" for f in (FINE, TRUNCATED, BLANK, DUPLICATE)}


class Audits:
    """Audits as nodes of a tree: a node is the letters of one more turn (or segment) after its parent's.

    Equal audits are one node. They are found by a rolling hash and told from others with the same
    hash by their letters and parent. All audits that meet have the same number of steps, and no
    step's letters begin another's, so the first step that differs decides which comes first.
    """

    def __init__(self):
        self.letters, self.hashes, self.above = [""], [0], [[]]
        self.known: dict[int, int] = {}

    def add(self, parent: int, letters: str) -> int:
        code = (self.hashes[parent] * _FACTOR + hash_of(letters)) % _PRIME
        while (node := self.known.get(code)) is not None:
            if self.letters[node] == letters and self.above[node][0] == parent:
                return node
            code = (code + 1) % _PRIME
        node = self.known[code] = len(self.letters)
        above, k = [parent], 0
        while k < len(self.above[above[k]]):
            above.append(self.above[above[k]][k])
            k += 1
        self.letters.append(letters)
        self.hashes.append(code)
        self.above.append(above)
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether audit `a` comes before `b`, which has as many steps."""
        if a == b:
            return False
        for k in range(len(self.above[a]) - 1, -1, -1):
            if k < len(self.above[a]) and self.above[a][k] != self.above[b][k]:
                a, b = self.above[a][k], self.above[b][k]
        return self.letters[a] < self.letters[b]

    def path(self, node: int) -> list[str]:
        """The letters of each step."""
        found = []
        while node:
            found.append(self.letters[node])
            node = self.above[node][0]
        return found[::-1]

    def advance(self, best: dict[str, tuple[int, int]], options) -> dict[str, tuple[int, int]]:
        """From the best (cost, node) for each end, those after one more step: (end before, end after, cost, letters)."""
        after: dict[str, tuple[int, int]] = {}
        for start, end, cost, letters in options:
            if start in best:
                total = best[start][0] + cost
                if end in after and total > after[end][0]:
                    continue
                node = self.add(best[start][1], letters)
                if end not in after or total < after[end][0] or self.before(node, after[end][1]):
                    after[end] = total, node
        return after


def hash_of(letters: str) -> int:
    return int.from_bytes(letters.encode()[:64], "little") % _PRIME + len(letters)


def segment_audits(roles: str, faults: str) -> list[dict]:
    """The best audit of a segment for each pair of ends before and after it."""
    found = []
    for start in ENDS:
        audits = Audits()
        best = {start: (0, 0)}
        for turn in zip(roles, faults):
            best = audits.advance(best, STEPS[turn])
        found += [{"start": start, "end": e, "cost": c, "letters": "".join(audits.path(n))} for e, (c, n) in best.items()]
    return found


def whole_audit(segments: list[list[dict]]) -> tuple[int, list[str]]:
    """Cost and letters, by segment, of the best audit of a conversation."""
    audits = Audits()
    best = {"": (0, 0)}
    for options in segments:
        best = audits.advance(best, [(o["start"], o["end"], o["cost"], o["letters"]) for o in options])
    closed = audits.advance(best, [(end, "", len(more) * INSERT_COST, more) for end, more in CLOSING.items()])
    cost, node = closed[""]
    *pieces, closing = audits.path(node)
    pieces[-1] += closing
    return cost, pieces


def adjacent_faults(roles: str) -> int:
    """Neighbouring turns that can't follow each other."""
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))


def key_of(conv_id: str) -> Column:
    """A conversation's id as text that is never null: Python would read integers beside a null as floats."""
    return F.coalesce(F.concat(F.lit(":"), F.col(conv_id).cast("string")), F.lit(""))


def in_order(turns: DataFrame) -> DataFrame:
    """Each turn's place in one order of all turns, its role's initial and its first fault, without texts.

    Turns are ordered by conversation, turn (nulls first) and their order in `turns`. `turns` has `row`.
    """
    ended = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    facts = turns.select(
        "conv_id", "turn", "row", "role", F.sha2(F.col("text").cast("binary"), 256).alias("said"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(ended == "", BLANK).when(~F.substring(ended, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FINE).alias("fault"),
    )
    first = facts.groupBy("conv_id", "role", "said").agg(F.min(F.struct("turn", "row"))["row"].alias("row"))
    told = facts.drop("role", "said").join(first.select("row", F.lit(True).alias("first")), "row", "left")
    repeated = F.col("first").isNull() & (F.col("fault") != BLANK)
    told = told.withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault"))).drop("first")
    order = ["conv_id", "turn", "row"]
    told = told.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(told.withColumn("place", F.monotonically_increasing_id()), "turns-in-order")


def search(ordered: DataFrame) -> DataFrame:
    """(conv: key, place of the first turn, letters) of each segment's audit; the first segment of a
    conversation also has the conversation's cost, audit and number of neighbours that can't follow each other."""
    turns = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    letters = [F.array_join(F.col(f"turns.{c}"), "").alias(f"{c}s") for c in ("initial", "fault")]
    cut = ordered.groupBy(key_of("conv_id").alias("conv"), F.shiftright("place", SEGMENT_BITS).alias("segment"))
    cut = cut.agg(turns.alias("turns")).select("conv", F.col("turns")[0]["place"].alias("place"), *letters)

    def each(batches):
        for batch in batches:
            batch["audits"] = [segment_audits(r, f) for r, f in zip(batch["initials"], batch["faults"])]
            batch["illegal"] = batch["initials"].map(adjacent_faults)
            batch["edges"] = batch["initials"].str[0] + batch["initials"].str[-1]
            yield batch[["conv", "place", "audits", "illegal", "edges"]]

    searched = cut.mapInPandas(
        each, "conv string, place long, audits array<struct<start:string,end:string,cost:long,letters:string>>, illegal long, edges string"
    )

    def whole(batches):
        def done():
            cost, pieces = whole_audit([s.audits for s in held])
            illegal = sum(s.illegal for s in held) + sum(adjacent_faults(a.edges[1] + b.edges[0]) for a, b in zip(held, held[1:]))
            audit = [("".join(pieces), cost, illegal)] + [(None, None, None)] * (len(held) - 1)
            return [(s.conv, s.place, p, *a) for s, p, a in zip(held, pieces, audit)]

        held, out = [], []
        for batch in batches:
            for row in batch.itertuples():
                if held and held[0].conv != row.conv:
                    out += done()
                    held = []
                held.append(row)
            if out:
                yield frame(out)
                out = []
        if held:
            yield frame(done())

    def frame(rows):
        found = pd.DataFrame(rows, columns=["conv", "place", "letters", "audit", "cost", "illegal"], dtype=object)
        return found.astype({"place": "int64", "cost": "Int64", "illegal": "Int64"})

    near = searched.repartition("conv").sortWithinPartitions("conv", "place")
    return stage(near.mapInPandas(whole, "conv string, place long, letters string, audit string, cost long, illegal long"), "turn-audits")


def repaired_turns(turns: DataFrame, ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv: key, role, text) of all turns after the edits, conversations whole and in order in a partition.

    They stream through a task a batch at a time, whatever a conversation's length.
    """
    edits = audits.select("place", F.posexplode(F.regexp_extract_all("letters", F.lit("I*[KRD](I+$)?"), F.lit(0))).alias("i", "edit"))
    edits = edits.select((F.col("place") + F.col("i")).alias("place"), "edit")
    edited = ordered.select("row", "place").join(edits, "place").join(turns.drop("turn"), "row")
    edited = edited.select(key_of("conv_id").alias("conv"), "place", "edit", "role", "text")

    def apply(batches):
        conversation, end = None, ""
        for batch in batches:
            out = []
            for conv, edit, role, text in zip(batch["conv"], batch["edit"], batch["role"], batch["text"]):
                if conv != conversation:
                    conversation, end = conv, ""
                for letter in edit:
                    if letter == "D":
                        continue
                    if letter == "K":
                        end = role[0]
                        out.append((conv, role, text))
                    else:
                        end = NEXT[end]
                        out.append((conv, ROLES[end], text if letter == "R" else ""))
            yield pd.DataFrame(out, columns=["conv", "role", "text"], dtype=object)

    near = edited.repartition("conv").sortWithinPartitions("conv", "place")
    return near.mapInPandas(apply, "conv string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv, repaired_sha256): of `role:text` of all turns of a conversation, joined by line ends."""

    def digest(batches: Iterator[pd.DataFrame]):
        conversation, sha = None, None
        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv"], batch["role"], batch["text"]):
                if sha is None or conv != conversation:
                    if sha:
                        out.append((conversation, sha.hexdigest()))
                    conversation, sha = conv, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield pd.DataFrame(out, columns=["conv", "repaired_sha256"], dtype=object)
        if sha:
            yield pd.DataFrame([(conversation, sha.hexdigest())], columns=["conv", "repaired_sha256"])

    return repaired.mapInPandas(digest, "conv string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that repair it, and a digest of the result.

    `turns` has conv_id, turn, role and text; a null role or text counts as one space, and other
    columns are ignored. `conversations` names all conversations (conv_id, repeats count once);
    those without turns have zeros, an empty audit and the digest of an empty text. `gaps` are
    missing turn numbers. A turn's first fault counts: blank, duplicate (role and text were seen
    before) or truncated (it doesn't end in . ! or ?); the first two have to be deleted. Turns with
    the same number keep their order in `turns`. Roles are known by their initials.
    """
    space = F.lit(" ")
    kept = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    kept = stage(kept.withColumn("row", F.monotonically_increasing_id()), "damaged-turns")
    ordered = in_order(kept)
    audits = search(ordered)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    counted = [F.count_if(F.col("fault") == fault).alias(name) for name, fault in counts.items()]
    faults = ordered.groupBy(key_of("conv_id").alias("conv")).agg(gaps.cast("long").alias("gaps"), *counted)
    sha = digests(repaired_turns(kept, ordered, audits))
    found = conversations.select("conv_id").distinct().withColumn("conv", key_of("conv_id"))
    for part in (faults, audits.where("audit is not null").drop("place", "letters"), sha):
        found = found.join(part, "conv", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    return found.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")
    )
