"""Repairs the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can also be blank, repeat an earlier turn of the
conversation, or stop before the end of a sentence. The cheapest edits that give a
sound conversation are found by dynamic programming from its end.

What the edits cost depends only on each turn's role and fault, so a conversation
is reduced to a signature of one letter a turn. All signatures are read from their
ends as paths of one automaton, in which conversations that end alike share nodes.
Signatures sorted from their ends visit each node once: the costs to the end and
the best edits are computed there for every state of the grammar and serve all
conversations that follow. Only the current path is held.

Texts are shuffled once, when the edits are applied. Conversations are streamed
in their order, so a very long one needs little memory.

A null role or text counts as one space. Turns are ordered by number, nulls first;
turns of one number by role, then by the first characters and a digest of the
text. Rows without ``conv_id`` are one conversation. Other columns play no part.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import islice, tee

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States of the grammar: at the start, then after a system, user or assistant turn. A sound conversation ends in ACCEPTED.
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTED = (START, ASSISTANT)
#: Where each role may follow, and the state that an inserted or re-roled turn leads to.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
FORCED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: A node of the automaton: for each state the cost to the end, the first edit and the state after it.
Node = tuple[tuple[int, str, int], ...]

ORDER = ["turn", "role", "head", "digest"]
FACTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
FACT_NAMES = [part.split(" ")[0] for part in FACTS.split(", ")]
SIGNED = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string"
REPAIRED = f"conv_id bigint, place bigint, role string, text string, {FACTS}"
REPORT = f"conv_id bigint, {FACTS}, repaired_sha256 string"
#: Conversations that leave a task together.
BATCH = 10_000


def with_inserts(best: list[tuple[int, str, int]]) -> Node:
    """The same choices, with inserting a turn first where that is cheaper or as cheap and earlier in the alphabet."""
    for state in (USER, ASSISTANT, START, SYSTEM):
        after = FORCED[state]
        best[state] = min(best[state], (INSERT + best[after][0], "I", after))
    return tuple(best)


#: The node of an ended conversation.
END = with_inserts([(0 if state in ACCEPTED else 1 << 60, "", state) for state in range(4)])


def node_before(letter: str, after: Node) -> Node:
    """The node of a turn in front of what ``after`` stands for. ``letter`` is ``x`` if it must go, else its role, in upper case if truncated."""
    best = []
    for state in range(4):
        choices = [(DELETE + after[state][0], "D", state)]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            kept = FOLLOWS.get(letter.lower(), {}).get(state)
            if kept is not None:
                choices.append((extra + after[kept][0], "K", kept))
            choices.append((REROLE + extra + after[FORCED[state]][0], "R", FORCED[state]))
        best.append(min(choices))
    return with_inserts(best)


def best_edits(path: list[Node]) -> str:
    """The initials of the cheapest edits along a path, which starts with the node of the end."""
    edits, state, k = [], START, len(path) - 1
    while k or state not in ACCEPTED:
        _, edit, state = path[k][state]
        edits.append(edit)
        k -= edit != "I"
    return "".join(edits)


def repair_signatures(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature, given from its last letter to its first. Sorted signatures share the most nodes."""
    path, before = [END], ""
    for signature in signatures:
        shared = len(os.path.commonprefix([before, signature]))
        del path[shared + 1 :]
        for letter in signature[shared:]:
            path.append(node_before(letter, path[-1]))
        before = signature
        yield path[-1][START][0], best_edits(path)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with nulls filled, and what orders turns of one number."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    return rows.select("*", F.left("text", F.lit(32)).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"))


def fault(text: Column) -> Column:
    """The fault that a turn has by itself: ``b`` blank, ``t`` truncated, else ``-``."""
    trimmed = F.rtrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", "b").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")


def arrow_rows(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (part.split(" ") for part in schema.split(", "))]))


def signed(conv_id: int | None, numbers: list[int], roles: list[str], faults: list[str]) -> dict:
    """The counts of a conversation's faults and its signature. ``numbers`` are its first turn number, its last and how many it has."""
    letters = ["x" if found in "bd" else role.upper() if found == "t" else role for role, found in zip(roles, faults)]
    return {
        "conv_id": conv_id,
        "gaps": numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))),
        "signature": "".join(reversed(letters)),
    }


def sign_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns, which come in order."""
    conv, numbers, roles, faults = None, [], [], []
    for batch in batches:
        done = []
        for conv_id, turn, role, found in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "fault"))):
            if roles and conv_id != conv:
                done.append(signed(conv, numbers, roles, faults))
                numbers, roles, faults = [], [], []
            conv = conv_id
            roles.append(role)
            faults.append(found)
            if turn is not None and (not numbers or turn != numbers[1]):
                numbers = [numbers[0], turn, numbers[2] + 1] if numbers else [turn, turn, 1]
        yield arrow_rows(done, SIGNED)
    if roles:
        yield arrow_rows([signed(conv, numbers, roles, faults)], SIGNED)


def signatures(turns: DataFrame) -> DataFrame:
    """Each conversation's signature and the counts of its faults. Only digests of the texts are shuffled."""
    facts = ordered_turns(turns).withColumn("fault", fault(F.col("text"))).drop("text")
    # Rows are dealt by conversation here, which also serves the window.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    facts = facts.repartition("conv_id").withColumn("fault", F.when((F.col("fault") != "b") & seen, "d").otherwise(F.col("fault")))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return facts.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", letter.alias("role"), "fault").mapInArrow(sign_conversations, SIGNED)


def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the cheapest edits to signed conversations, which come sorted by signature."""
    texts, rows = tee((row for batch in batches for row in batch.to_pylist()))
    repaired = repair_signatures(row["signature"] for row in texts)
    while done := [row | {"cost": cost, "audit": audit} for row, (cost, audit) in islice(zip(rows, repaired), BATCH)]:
        yield arrow_rows([{name: row[name] for name in ("conv_id", *FACT_NAMES)} for row in done], f"conv_id bigint, {FACTS}")


class Repair:
    """Applies one conversation's edits to its turns, one after the other."""

    def __init__(self, conv_id: int | None, edits: str) -> None:
        self.conv_id, self.edits, self.state, self.place = conv_id, iter(edits), START, 0

    def turns(self, role: str = "", text: str = "") -> Iterator[dict]:
        """What the next turn becomes, after the turns inserted before it. After the last turn, those inserted at the end."""
        for edit in self.edits:
            if edit == "D":
                return
            self.state = FOLLOWS[role[0]][self.state] if edit == "K" else FORCED[self.state]
            self.place += 1
            yield {"conv_id": self.conv_id, "place": self.place, "role": role if edit == "K" else NAMES[self.state], "text": "" if edit == "I" else text}
            if edit != "I":
                return


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each conversation. Its facts come before its turns, and leave as a row at place 0."""
    repair = Repair(None, "")
    for batch in batches:
        done: list[dict] = []
        for row in batch.to_pylist():
            if row["audit"] is None:
                done.extend(repair.turns(row["role"], row["text"]))
            else:
                done.extend(repair.turns())
                repair = Repair(row["conv_id"], row["audit"])
                done.append({name: row[name] for name in ("conv_id", *FACT_NAMES)} | {"place": 0})
        yield arrow_rows(done, REPAIRED)
    yield arrow_rows(list(repair.turns()), REPAIRED)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations, each after a row at place 0 with the conversation's facts. Rows of a conversation stay together."""
    dealt = signatures(turns).repartitionByRange(F.left("signature", F.lit(64)), "conv_id").sortWithinPartitions("signature")
    facts = dealt.mapInArrow(find_edits, f"conv_id bigint, {FACTS}")
    both = facts.unionByName(ordered_turns(turns), allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "role", "text", *FACT_NAMES).mapInArrow(apply_edits, REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, the ``place`` from 1, ``role`` and ``text``."""
    return repaired_turns(turns).where("place > 0").select("conv_id", "place", "role", "text")


def digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: its facts, and the SHA-256 of its repaired turns as lines of ``role:text``."""
    facts, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["place"]:
                digest.update(f"{chr(10) if row['place'] > 1 else ''}{row['role']}:{row['text']}".encode())
                continue
            if facts:
                done.append(facts | {"repaired_sha256": digest.hexdigest()})
            facts, digest = {name: row[name] for name in ("conv_id", *FACT_NAMES)}, hashlib.sha256()
        yield arrow_rows(done, REPORT)
    if facts:
        yield arrow_rows([facts | {"repaired_sha256": digest.hexdigest()}], REPORT)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, its faults by kind, illegal changes of role, the edits with their cost, and a digest of the result.

    ``audit`` has the initials of the edits in order: Keep, Rerole, Delete, Insert. Of equally cheap ones it is the first in the alphabet.
    """
    return repaired_turns(turns).mapInArrow(digest_conversations, REPORT)
