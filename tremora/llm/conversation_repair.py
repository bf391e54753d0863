"""Cheapest repair of chat transcripts into a system turn and pairs of user and assistant turns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.shipping import ship_package
from tremora.llm.tables import stored

# Prices of an edit. A cut-off turn that stays costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# A repaired conversation is at its start, after the system turn, after a user or after an assistant turn.
STATES = range(4)
# The role that must come next in each of these states, and the state it leads to.
NEEDED = np.array(["user", "user", "assistant", "user"])
NEXT = (2, 2, 3, 2)
# Where keeping a turn leads from each state, by the first letter of its role.
KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
# Turns that a conversation lacks if it ends in each state.
MISSING = np.array([0, 2, 1, 0])
ORDERLY = ("su", "ua", "au")

_FAR = 1 << 40
_NO_TURN = -(1 << 63)


def _turn_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each kind of turn and each pair of states before and after it: cost, rank, insertions and edit.

    Kinds are 3 times the place of the role's letter in KEEP, plus 0 (sound), 1 (cut off) or 2 (must go).
    Of equally cheap edits the alphabetically least counts. Ranks order the edits that lead to different states.
    """
    shape = (3 * len(KEEP), 4, 4)
    cost, rank, inserts, edit = np.full(shape, _FAR), np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.full(shape, "?")
    for kind in range(shape[0]):
        keep, extra = list(KEEP.values())[kind // 3], CUT_OFF * (kind % 3 == 1)
        for before in STATES:
            least, at = {}, before
            for n in range(3):  # more than two insertions in a row would only add a needless pair
                ways = [(at, DELETE, "D")]
                if kind % 3 < 2:
                    ways += [(NEXT[at], REROLE + extra, "R")] + ([(keep[at], extra, "K")] if at in keep else [])
                for after, price, name in ways:
                    least[after] = min(least.get(after, (_FAR, "")), (n * INSERT + price, "I" * n + name))
                at = NEXT[at]
            for place, (after, (price, names)) in enumerate(sorted(least.items(), key=lambda x: x[1][1])):
                cost[kind, before, after], rank[kind, before, after] = price, place
                inserts[kind, before, after], edit[kind, before, after] = len(names) - 1, names[-1]
    return cost, rank, inserts, edit


TURN_COST, TURN_RANK, TURN_INSERTS, TURN_EDIT = _turn_tables()


def _joined(cost: np.ndarray, rank: np.ndarray, next_cost: np.ndarray, next_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of turns with the runs that follow them: cost, rank, and the state between the two.

    The cheapest way wins, then the one with the least audit: its first halves' ranks decide, and
    where those are equal, so is the state between, and the second halves' ranks order the results.
    """
    ways = (cost[:, :, :, None] + next_cost[:, None, :, :]) * 4 + rank[:, :, :, None]
    between = ways.argmin(axis=2)
    total = np.minimum(ways.min(axis=2) >> 2, _FAR)
    order = np.take_along_axis(rank, between, 2) * 4 + np.take_along_axis(next_rank, between, 1)
    return total, (order[:, :, :, None] > order[:, :, None, :]).sum(axis=3), between


class Audits:
    """Least audits of many runs of turns, by runs of 1, 2, 4, ... turns.

    ``cost`` and ``rank`` (run x state before x state after) are those of the whole runs in the end.
    """

    def __init__(self, owner: np.ndarray, cost: np.ndarray, rank: np.ndarray):
        self.steps = []
        while len(owner):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            place = np.arange(len(owner)) - np.repeat(begins, np.diff(begins, append=len(owner)))
            if not place.any():
                break
            left = np.flatnonzero(place % 2 == 0)
            paired = np.append(place, 0)[left + 1] % 2 == 1
            both = left[paired]
            total, order, between = _joined(cost[both], rank[both], cost[both + 1], rank[both + 1])
            owner, cost, rank = owner[left], cost[left], rank[left]
            cost[paired], rank[paired] = total, order
            self.steps.append((paired, between))
        self.cost, self.rank = cost, rank

    def last_states(self) -> np.ndarray:
        """The state in which each run ends best if it is a whole conversation."""
        return ((self.cost[:, 0] + INSERT * MISSING) * 4 + self.rank[:, 0]).argmin(axis=1)

    def states(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states before and after every turn, given those before and after every run."""
        for paired, between in reversed(self.steps):
            middle = between[np.arange(len(between)), before[paired], after[paired]]
            first = np.cumsum(1 + paired) - 1 - paired
            before, after = np.repeat(before, 1 + paired), np.repeat(after, 1 + paired)
            after[first[paired]] = before[first[paired] + 1] = middle
        return before, after


def _audits(turns: pa.StructArray | pa.RecordBatch, owner: np.ndarray) -> tuple[np.ndarray, Audits]:
    """Each turn's kind, and the audits of the runs that own them."""
    column = turns.field if isinstance(turns, pa.StructArray) else turns.column
    letter = column("letter").to_numpy(zero_copy_only=False)
    fault = column("fault").to_numpy(zero_copy_only=False)
    role = np.select([letter == "s", letter == "u", letter == "a"], [0, 1, 2], 3)
    kind = role * 3 + np.select([fault == "truncated", fault != ""], [1, 2], 0)
    copies = column("copies").to_numpy(zero_copy_only=False)
    return kind, Audits(owner, TURN_COST[kind] + DELETE * (copies - 1)[:, None, None], TURN_RANK[kind])


_TURN = "turn bigint, role string, letter string, key string, fault string, copies bigint"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as runs of one conversation each, with the costs and ranks of their audits."""
    place = TaskContext.get().partitionId() << 33
    for batch in batches:
        if not batch.num_rows:
            continue
        turns = pa.StructArray.from_arrays([batch[c.split()[0]] for c in _TURN.split(", ")], [c.split()[0] for c in _TURN.split(", ")])
        code = batch["conversation"].dictionary_encode("encode").indices.to_numpy()
        begins = np.flatnonzero(np.diff(code, prepend=-1))
        _, audits = _audits(turns, np.repeat(np.arange(len(begins)), np.diff(begins, append=len(code))))
        wide = np.arange(len(begins) + 1, dtype=np.int32) * 16
        yield pa.record_batch(
            {
                "conversation": batch["conversation"].take(pa.array(begins)),
                "place": begins + place,
                "cost": pa.ListArray.from_arrays(wide, pa.array(audits.cost.ravel())),
                "rank": pa.ListArray.from_arrays(wide, pa.array(audits.rank.ravel())),
                "opens": batch["letter"].take(pa.array(begins)),
                "closes": batch["letter"].take(pa.array(np.append(begins[1:], len(code)) - 1)),
                "turns": pa.ListArray.from_arrays(pa.array(np.append(begins, len(code)), pa.int32()), turns),
            }
        )
        place += batch.num_rows


def _linked_runs(runs: pa.Table) -> pa.Table:
    """States before and after the runs of one conversation, and the role before each run."""
    runs = runs.sort_by("place").combine_chunks()
    cost, rank = (np.array(runs[c].combine_chunks().flatten()).reshape(-1, 4, 4) for c in ("cost", "rank"))
    audits = Audits(np.zeros(len(cost), np.int64), cost, rank)
    before, after = audits.states(np.zeros(1, np.int64), audits.last_states())
    last = np.arange(len(cost)) == len(cost) - 1
    previous = pa.array([None, *runs["closes"].to_pylist()[:-1]], pa.string())
    return pa.table({"at": runs["place"], "before": before, "after": after, "last": last, "previous": previous})


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.list_value_length(batch["turns"]).to_numpy()
        turns = batch["turns"].flatten()
        ends = np.cumsum(sizes)
        kind, audits = _audits(turns, np.repeat(np.arange(len(sizes)), sizes))
        alone = pc.is_null(batch["before"]).to_numpy(zero_copy_only=False)
        before = pc.fill_null(batch["before"], 0).to_numpy()
        after = np.where(alone, audits.last_states(), pc.fill_null(batch["after"], 0).to_numpy())
        final = np.zeros(len(kind), np.int64)
        final[ends - 1] = np.where(pc.fill_null(batch["last"], True).to_numpy(zero_copy_only=False), MISSING[after], 0)
        before, after = audits.states(before, after)
        inserts, edit = TURN_INSERTS[kind, before, after], TURN_EDIT[kind, before, after]
        state = before
        for n in range(2):
            state = np.where(inserts > n, np.array(NEXT)[state], state)
        letter = turns.field("letter").to_numpy(zero_copy_only=False)
        previous = np.roll(letter, 1)
        previous[ends - sizes] = batch["previous"].to_numpy(zero_copy_only=False)
        orderly = np.array([a is None or a + b in ORDERLY for a, b in zip(previous, letter)])
        copies = turns.field("copies").to_numpy()
        yield pa.record_batch(
            {
                "conversation": batch["conversation"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                "place": np.repeat(batch["place"].to_numpy() - (ends - sizes), sizes) + np.arange(len(kind)),
                **{c: turns.field(c) for c in ("turn", "role", "key", "fault", "copies")},
                "disorder": copies - orderly,
                "inserted_before": inserts,
                "edit": pa.array(edit, pa.string()),
                "new_role": pa.array(np.where(edit == "R", NEEDED[state], turns.field("role").to_numpy(zero_copy_only=False)), pa.string()),
                "inserted_after": final,
                "needed": pa.array(NEEDED[before], pa.string()),
            }
        )


def _keyed(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    turn = F.coalesce(F.col(turn_col).cast("bigint"), F.lit(_NO_TURN))  # turns without a number come first
    role = F.coalesce(F.col(role_col), F.lit(""))
    return turns.select(F.col(id_col).alias("conversation"), turn.alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("key"))


def repair_conversations(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The cheapest edits that give every conversation the roles ``(s?(ua)+)?``, one row per distinct turn.

    Blank turns and repeated ones (same role and text as an earlier turn) must be deleted, at 2 each.
    Other turns may be kept, get the other role (1) or be deleted (2); empty turns may be inserted (5
    each); a turn that stays but doesn't end in ``.``, ``!`` or ``?`` costs 5 more. Of equally cheap repairs the
    one whose audit (the edits' first letters in order) is alphabetically least is chosen.

    Returns conversation, place (orders a conversation's rows), turn, role, key (MD5 of the text), fault
    (``blank``, ``duplicate``, ``truncated`` or empty), copies (equal rows; all but the first are deleted),
    disorder (how many of the copies have a role that cannot follow the row before), edit (K, R or D),
    new_role, and how many turns to insert before and after, beginning with role ``needed``. Turns come by
    number, nulls first, then by role and text. A null role or text counts as empty; rows with a null id form
    one conversation. An empty table gives an empty result.

    Long conversations are split into runs over many tasks. Only the costs and ranks of each run's audits, for
    each pair of states around it, come together to choose the states between runs.
    """
    ship_package(turns.sparkSession)
    text = F.expr("trim(TRAILING ' \\t\\n\\u000B\\f\\r' FROM text)")
    fault = F.when(text == "", "blank").when(F.right(text, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")
    order = ["conversation", "turn", "role", "head", "key"]
    rows = _keyed(turns, id_col, turn_col, role_col, text_col).select("*", F.left("text", F.lit(64)).alias("head"), fault.alias("fault"))
    rows = rows.groupBy(*order, "fault").agg(F.count("*").alias("copies"))
    # Joined by the whole key, so that a text that one conversation repeats very often stays spread.
    first = rows.groupBy("conversation", "role", "key").agg(F.min("turn").alias("turn")).toDF("c", "r", "k", "t")
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("key") == F.col("k")) & (F.col("turn") == F.col("t"))
    fault = F.when((F.col("fault") != "blank") & F.col("k").isNull(), "duplicate").otherwise(F.col("fault"))
    rows = rows.join(first, same, "left").select(*order, F.left("role", F.lit(1)).alias("letter"), fault.alias("fault"), "copies")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = rows.schema["conversation"].dataType.simpleString()
    numbers = "cost array<bigint>, rank array<bigint>, opens string, closes string"
    runs = stored(rows.mapInArrow(_runs, f"conversation {id_type}, place bigint, {numbers}, turns array<struct<{_TURN.replace(' ', ':').replace(',:', ',')}>>"))
    split = runs.groupBy("conversation").count().where("count > 1").select(F.col("conversation").alias("c"))
    parts = runs.join(split, F.col("conversation").eqNullSafe(F.col("c")), "left_semi").select("conversation", "place", "cost", "rank", "closes")
    linked = parts.groupBy("conversation").applyInArrow(_linked_runs, "at bigint, before bigint, after bigint, last boolean, previous string")
    whole = runs.join(linked, F.col("place") == F.col("at"), "left").select("conversation", "place", "turns", "before", "after", "last", "previous")
    found = whole.mapInArrow(
        _repairs,
        f"conversation {id_type}, place bigint, turn bigint, role string, key string, fault string, copies bigint, disorder bigint, "
        "inserted_before bigint, edit string, new_role string, inserted_after bigint, needed string",
    )
    return found.withColumn("turn", F.nullif("turn", F.lit(_NO_TURN)))


def repair_report(repairs: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, faults, and its repair's cost and audit."""
    deleted = F.col("edit") == "D"
    price = F.when(deleted, DELETE).otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    inserted = F.col("inserted_before") + F.col("inserted_after")
    steps = F.expr("concat(repeat('I', int(inserted_before)), edit, repeat('D', int(copies - 1)), repeat('I', int(inserted_after)))")
    number = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))
    copies = F.sum(F.when(F.col("fault").isin("", "truncated"), F.col("copies") - 1).otherwise(0))
    # A run of turns gives its part of the audit first, so that no task gathers a long conversation's rows.
    parts = repairs.groupBy("conversation", F.shiftright("place", 12).alias("run")).agg(
        F.min("turn").alias("least"),
        F.max("turn").alias("most"),
        number("blank").alias("blank"),
        (number("duplicate") + copies).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"),
        F.sum("disorder").alias("disorder"),
        F.sum(price + DELETE * (F.col("copies") - 1) + INSERT * inserted).alias("cost"),
        F.array_sort(F.collect_list(F.struct("place", steps.alias("steps")))).alias("steps"),
    )
    parts = parts.withColumn("steps", F.array_join("steps.steps", ""))
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "disorder", "cost")]
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("run", "steps")))["steps"], "").alias("audit")
    whole = parts.groupBy("conversation").agg(*sums, (F.max("most") - F.min("least") + 1).alias("span"), audit)
    turns = repairs.select("conversation", "turn").distinct().groupBy(F.col("conversation").alias("c")).agg(F.count("turn").alias("turns"))
    same = F.col("conversation").eqNullSafe(F.col("c"))
    return whole.join(turns, same).select("conversation", F.coalesce(F.col("span") - F.col("turns"), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "disorder", "cost", "audit")


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The repaired conversations as turns: conversation, place, part, role, text, in order of place and part."""
    key = ["conversation", "turn", "role", "key"]
    texts = _keyed(turns, id_col, turn_col, role_col, text_col).groupBy(*key).agg(F.first("text").alias("text")).toDF("c", "t", "r", "k", "text")
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.coalesce("turn", F.lit(_NO_TURN)) == F.col("t")) & (F.col("role") == F.col("r")) & (F.col("key") == F.col("k"))
    other = F.when(F.col("needed") == "user", "assistant").otherwise("user")
    empty = lambda role: F.struct(role.alias("role"), F.lit("").alias("text"))
    both = F.array(empty(F.col("needed")), empty(other))
    own = F.when(F.col("edit") != "D", F.array(F.struct(F.col("new_role").alias("role"), "text"))).otherwise(F.array())
    missing = F.slice(F.array(empty(F.lit("user")), empty(F.lit("assistant"))), 3 - F.col("inserted_after").cast("int"), F.col("inserted_after").cast("int"))
    parts = F.concat(F.slice(both, F.lit(1), F.col("inserted_before").cast("int")), own, missing)
    return repairs.join(texts, same).select("conversation", "place", F.posexplode(parts).alias("part", "turn")).select("conversation", "place", "part", "turn.*")
