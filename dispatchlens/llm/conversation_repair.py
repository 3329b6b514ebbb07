"""Repair of conversations whose turns are damaged or out of order, with as few edits as can be.

A sound conversation is nothing, or a system turn if any and then user and assistant by turns.
Each turn of a damaged one is kept, given another role or deleted, and empty turns may be put in
anywhere. Which edits are cheapest follows from dynamic programming over four states: nothing
yet, or the role of the last turn. Walking backward gives the cost of the rest from each state;
walking forward then takes, at every step, the first edit in alphabetical order that is tight.

The costs of every turn would take as much room as the conversation. So they are kept only at
checkpoints, about the square root of the turns apart, and worked out again for one block at a
time on the way forward. Conversations of more than ``PART_TURNS`` turns are also cut into parts
that separate tasks work on: each part's costs between any two states are passed back along the
conversation, which gives the checkpoint at every cut, and then the states forward.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written
from dispatchlens.operators.ordering import assign_dense_ids

PART_TURNS = 1 << 16
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # CUT_OFF: a truncated turn that stays
NEVER = 1 << 40
SPACE = " \t\n\x0b\x0c\r"

#: States are 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
#: By role initial: the state that a turn leads to from each state, or None.
STEPS = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
FILL = (2, 2, 3, 2)  # the state after the only role, user or assistant, that may be put in
NOWHERE = (None,) * 4
FOLLOWS = ("su", "ua", "au")
END = (0, 2 * INSERT, INSERT, 0)  # costs after the last turn


def costs_before(role: str, fault: str, after: tuple) -> tuple:
    """Least cost of the rest from each state before a turn, from the costs after it."""
    costs = [DELETE + after[state] for state in range(4)]
    if fault not in "bd":
        extra = CUT_OFF * (fault == "t")
        for state, kept in enumerate(STEPS.get(role, NOWHERE)):
            costs[state] = min(costs[state], extra + REROLE + after[FILL[state]], NEVER if kept is None else extra + after[kept])
    for _ in range(2):  # two turns put in a row lead to every state that any number leads to
        costs = [min(cost, INSERT + costs[FILL[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def cheapest_edits(roles: str, faults: str, after: tuple = END, state: int = 0, closes: bool = True) -> tuple[int, str, list[tuple[int, str | None]], int]:
    """Cost of the rest, edits, remaining turns and last state of a part that begins in ``state``.

    ``roles`` and ``faults`` have a letter for each turn: the role's initial; ``b`` for blank, ``d``
    for a duplicate, ``t`` for truncated. A remaining turn is its place in the part, or -1 if it was put in, and its new role, if any.
    ``closes`` says whether the conversation ends here.
    """
    size = len(roles)
    apart = isqrt(size) + 1
    checkpoints = {size: after}
    costs = after
    for i in reversed(range(size)):
        costs = costs_before(roles[i], faults[i], costs)
        if i % apart == 0:
            checkpoints[i] = costs
    total, edits, turns = costs[state], [], []

    def fill(edit: str, place: int) -> int:
        edits.append(edit)
        turns.append((place, "assistant" if state == 2 else "user"))
        return FILL[state]

    for first in range(0, size, apart):
        last = min(first + apart, size)
        block = [checkpoints[last]]
        for i in reversed(range(first, last)):
            block.append(costs_before(roles[i], faults[i], block[-1]))
        for i in range(first, last):
            rest = block.pop()
            then = block[-1]
            while rest[state] != DELETE + then[state] and rest[state] == INSERT + rest[FILL[state]]:
                state = fill("I", -1)
            kept, extra = STEPS.get(roles[i], NOWHERE)[state], CUT_OFF * (faults[i] == "t")
            if rest[state] == DELETE + then[state]:
                edits.append("D")
            elif kept is not None and rest[state] == extra + then[kept]:
                edits.append("K")
                turns.append((i, None))
                state = kept
            else:
                state = fill("R", i)
    while closes and END[state]:
        state = fill("I", -1)
    return total, "".join(edits), turns, state


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's least costs between any state before it and any state after it, 16 in a row."""
    for batch in batches:
        found = []
        for roles, faults in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist(), strict=True):
            to_each = []
            for goal in range(4):
                costs = tuple(0 if state == goal else NEVER for state in range(4))
                for role, fault in zip(reversed(roles), reversed(faults), strict=True):
                    costs = costs_before(role, fault, costs)
                to_each.append(costs)
            found.append([to_each[goal][state] for state in range(4) for goal in range(4)])
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["at"], pa.array(found, pa.list_(pa.int64()))], names=["conv_id", "at", "costs"])


def _pass_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs after each part of a conversation, from its last part to its first."""
    for batch in batches:
        at, after = [], []
        for parts in batch["parts"].to_pylist():
            costs = list(END)
            for part in reversed(parts):
                at.append(part["at"])
                after.append(costs)
                costs = [min(part["costs"][4 * state + goal] + costs[goal] for goal in range(4)) for state in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(after, pa.list_(pa.int64()))], names=["at", "after"])


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each part is left, for every state in which it may begin."""
    for batch in batches:
        rows = zip(batch["roles"].to_pylist(), batch["faults"].to_pylist(), batch["after"].to_pylist(), strict=True)
        exits = [[cheapest_edits(roles, faults, tuple(after), state, False)[3] for state in range(4)] for roles, faults, after in rows]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["at"], batch["after"], pa.array(exits, pa.list_(pa.int32()))], names=["conv_id", "at", "after", "exits"])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each part, the turns that remain, and how many neighbours were out of order."""
    known: dict[tuple, tuple] = {}  # most conversations are short, so few patterns cover many
    kind = pa.list_(pa.struct([("pos", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        if len(known) > 100_000:
            known.clear()
        costs, audits, turns, illegal = [], [], [], []
        for row in batch.select(["at", "before", "roles", "faults", "after", "state", "closes"]).to_pylist():
            case = (row["roles"], row["faults"], tuple(row["after"]), row["state"], row["closes"])
            if case not in known:
                known[case] = cheapest_edits(*case)
            total, audit, remaining, _ = known[case]
            order = row["before"] + row["roles"]
            costs.append(total)
            audits.append(audit)
            turns.append([{"pos": -1 if place < 0 else row["at"] + place, "role": role} for place, role in remaining])
            illegal.append(sum(order[i:i + 2] not in FOLLOWS for i in range(len(order) - 1)))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["at"], pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(turns, kind), pa.array(illegal, pa.int64())],
                                         names=["conv_id", "at", "cost", "audit", "turns", "illegal"])


def _states(parts: DataFrame) -> DataFrame:
    """For each part of a conversation that was cut: at, costs after it and the state it begins in."""
    def in_order(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", *columns))).alias("parts"))

    crossings = parts.mapInArrow(_crossings, "conv_id long, at long, costs array<long>")
    after = in_order(crossings, "costs").mapInArrow(_pass_back, "at long, after array<long>")
    left = written(parts.join(after, "at").select("conv_id", "at", "roles", "faults", "after").mapInArrow(_exits, "conv_id long, at long, after array<long>, exits array<int>"), "part_exits")
    start = F.struct(F.lit(0).alias("state"), F.array().cast("array<struct<at:bigint,state:int>>").alias("begins"))
    walked = F.aggregate("parts", start, lambda done, part: F.struct(
        F.get(part["exits"], done["state"]).alias("state"), F.array_append(done["begins"], F.struct(part["at"].alias("at"), done["state"].alias("state"))).alias("begins")))
    begins = in_order(left, "exits").select(F.inline(walked["begins"]))
    return left.select("at", "after").join(begins, "at")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         part_turns: int = PART_TURNS) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired turns.

    The report has conv_id, gaps (turn numbers that are missing), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbours whose roles may not follow each other), cost
    and audit, which names the edits in order: K keep, R new role, D delete, I put in. The
    repaired turns have conv_id, at and place (which give their order), role and text.

    Turns are taken by number, NULL first; equal numbers by role, then by text. A turn is blank
    without anything but white space, a duplicate if its conversation had the same role and text
    before, and truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank turns and duplicates are
    deleted. NULL roles and texts count as ''. Rows without a conversation id are one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # The last column tells equal rows apart, so that many of them can be dealt to several tasks.
    keyed = rows.withColumns({"opening": F.left("text", F.lit(100)), "digest": F.sha2(F.col("text").cast("binary"), 256), "row": F.monotonically_increasing_id()})
    ordered = written(assign_dense_ids(keyed, ["conv_id", "turn", "role", "opening", "digest", "row"], "pos").drop("opening", "row"), "ordered_turns")

    firsts = ordered.groupBy("conv_id", "role", "digest").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("is_first"))
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "b").when(F.col("is_first").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    marked = written(ordered.join(firsts, "pos", "left").select(
        "conv_id", "turn", "pos", F.when(initial.isin(*STEPS), initial).otherwise("-").alias("initial"), fault.alias("fault")), "marked_turns")

    letters = F.array_sort(F.collect_list(F.struct("pos", "initial", "fault")))
    parts = marked.groupBy("conv_id", F.expr(f"pos div {int(part_turns)}").alias("part")).agg(F.min("pos").alias("at"), letters.alias("letters"))
    along = Window.partitionBy("conv_id").orderBy("at")
    parts = written(parts.select("conv_id", "at", F.array_join("letters.initial", "").alias("roles"), F.array_join("letters.fault", "").alias("faults")).withColumns({
        "before": F.coalesce(F.lag(F.right("roles", F.lit(1))).over(along), F.lit("")), "opens": F.lag("at").over(along).isNull(), "closes": F.lead("at").over(along).isNull()}), "conversation_parts")
    states = _states(parts.where("not (opens and closes)"))
    known = parts.join(states, "at", "left").withColumns({"after": F.coalesce("after", F.array(*map(F.lit, END)).cast("array<long>")), "state": F.coalesce("state", F.lit(0))})
    plans = written(known.mapInArrow(_plans, "conv_id long, at long, cost long, audit string, turns array<struct<pos:bigint,role:string>>, illegal long"), "repair_plans")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0).cast("long")).alias("gaps")
    faults = marked.groupBy("conv_id").agg(gaps, *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
    audit = F.array_sort(F.collect_list(F.struct("at", "audit")))["audit"]
    edits = plans.groupBy(F.col("conv_id").alias("edited")).agg(F.sum("illegal").alias("illegal"), F.min_by("cost", "at").alias("cost"), F.array_join(audit, "").alias("audit"))
    report = faults.join(edits, F.col("conv_id").eqNullSafe(F.col("edited"))).drop("edited")

    remaining = plans.select("conv_id", "at", F.posexplode("turns").alias("place", "now")).select("conv_id", "at", "place", "now.pos", F.col("now.role").alias("new_role"))
    texts = ordered.select("pos", "role", "text")
    kept = remaining.where("pos >= 0").join(texts, "pos").select("conv_id", "at", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return report, kept.unionByName(remaining.where("pos < 0").select("conv_id", "at", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines, in lower-case hex.

    Takes repaired turns. A digest reads its conversation from one end to the other, so one task
    does that, but it holds no more than a batch of turns at a time.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "digest"])

        for batch in batches:
            for conv, role, text in zip(batch["conv_id"].to_pylist(), batch["role"], batch["text"], strict=True):
                line = f"{role.as_py()}:{text.as_py()}".encode()
                if digest is not None and conv == current:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    yield done()
                current, digest = conv, hashlib.sha256(line)
        if digest is not None:
            yield done()

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place").select("conv_id", "role", "text")
    return rows.mapInArrow(task, "conv_id long, digest string")
