"""Cheapest repair of conversations whose turns are damaged.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, the assistant speaking last. Damaged ones are
edited: turns are kept (K, free), given the user's or the assistant's role
(R, 3), deleted (D, 4) or inserted without a text (I, 3). Blank and repeated turns
must go; one whose text breaks off costs 3 more if it stays. Of all cheapest
repairs, the one whose *audit*, the letters of its edits in order, sorts first is
made.

Repairs are paths through nodes (turn, what was written last), found in steps
that all double the stretch they cover, so that a conversation may be cut into
blocks and hold any share of all turns:

1. *Costs.* A turn is a small matrix of costs between the states before and after
   it; min-plus products of 1, 2, 4... turns give the cost from any node to the end.
2. *Ranks.* The nodes are ranked by the first letter of their cheapest edits, then
   by 2, 4, 8... letters, joining a node's rank with that of the node its pointer
   leads to while pointers double their length. A node takes the cheapest edit
   with the least letter and rank behind it.
3. *Path.* The chosen edits map states to states; doubled pointers give the state
   before every turn.

Only conversations that cross the border of a block need more: the costs behind
their blocks and the states before them are combined from one row a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import partitions, written
from marketlake.operators.joins import sized_side

LOG_BLOCK = 16  # turns in a block, as a power of two
KEEP_TRUNCATED, DELETE, REROLE, INSERT = 3, 4, 3, 3
NEVER = 1 << 50

# States: what was written last (nothing, system, user, assistant). The same
# numbers name a turn's role, 0 for any other one.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])   # role that may be written after each state
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
LETTERS = "DIKR"
COSTS = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}
# Turns to insert behind the last one in each state, and what they cost.
MISSING_END = np.array([0, 2, 1, 0])
END_COSTS = INSERT * MISSING_END


def _edit_costs() -> np.ndarray:
    """Cost of each letter by role, fault and state; NEVER where not allowed."""
    costs = np.full((4, 4, 4, 4), NEVER)
    costs[..., 0] = DELETE
    costs[..., 1] = INSERT
    for fault, more in ((SOUND, 0), (TRUNCATED, KEEP_TRUNCATED)):
        for state, role in enumerate(FOLLOWS):
            costs[role, fault, state, 2] = more
        costs[SYSTEM, fault, NOTHING, 2] = more
        costs[:, fault, :, 3] = REROLE + more
    return costs


EDIT_COSTS = _edit_costs()


def _product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.minimum((x[..., :, :, None] + y[..., None, :, :]).min(axis=-2), NEVER)


def _turn_costs() -> np.ndarray:
    """Cheapest way from state to state over one turn, inserts before it included."""
    inserts = np.where(np.eye(4, dtype=bool), 0, NEVER)
    inserts[np.arange(4), FOLLOWS] = np.minimum(inserts[np.arange(4), FOLLOWS], INSERT)
    turns = np.full((4, 4, 4, 4), NEVER)
    for role in range(4):
        for state in range(4):
            for letter, after in ((0, state), (2, role), (3, FOLLOWS[state])):
                turns[role, :, state, after] = np.minimum(turns[role, :, state, after], EDIT_COSTS[role, :, state, letter])
    return _product(_product(inserts, inserts), turns)


TURN_COSTS = _turn_costs()


class Stretches:
    """Runs of turns of one conversation inside one block."""

    def __init__(self, table: pa.Table):
        conv, block = (np.asarray(table[name]) for name in ("conv", "block"))
        self.role, self.fault = (np.asarray(table[name], dtype=np.int64) for name in ("initial", "fault"))
        n = len(conv)
        self.first_rows = np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (block[1:] != block[:-1])])
        self.last_rows = np.r_[self.first_rows[1:], n] - 1
        self.owner = np.repeat(np.arange(len(self.first_rows)), self.last_rows - self.first_rows + 1)
        self.first, self.last, self.row = self.first_rows[self.owner], self.last_rows[self.owner], np.arange(n)

    def costs(self) -> np.ndarray:
        """For every turn, the cost from any state before it to any after the
        last turn of its stretch."""
        costs, step = TURN_COSTS[self.role, self.fault], 1
        while len(rows := np.flatnonzero(self.row + step <= self.last)):
            costs[rows] = _product(costs[rows], costs[rows + step])
            step *= 2
        return costs

    def edits(self, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every turn and state before it: how many turns to insert first,
        the letter of its own edit, and the state after it. ``behind`` holds the
        cost from each state after each stretch to the end of the conversation."""
        n, states = len(self.row), np.arange(4)
        left = (self.costs() + behind[self.owner][:, None, :]).min(axis=2)
        after = np.where((self.row == self.last)[:, None], behind[self.owner], left[np.minimum(self.row + 1, n - 1)])
        following = np.where(self.row == self.last, 4 * (n + self.owner), 4 * (self.row + 1))[:, None]
        inserted, kept = np.broadcast_to(FOLLOWS, (n, 4)), np.broadcast_to(self.role[:, None], (n, 4))
        rest = [after, np.take_along_axis(left, inserted, 1), np.take_along_axis(after, kept, 1), np.take_along_axis(after, inserted, 1)]
        target = np.stack([following + states, 4 * self.row[:, None] + inserted, following + kept, following + inserted], axis=2)
        cheapest = EDIT_COSTS[self.role, self.fault] + np.stack(rest, axis=2) == left[:, :, None]
        ranks = self._ranks(cheapest, target)
        order = np.where(cheapest, np.arange(4) * len(ranks) + ranks[target], 5 * len(ranks))
        letter = order.argmin(axis=2)

        state, before = np.tile(states, (n, 1)), np.zeros((n, 4), np.int64)
        own = letter.copy()
        while (more := own == 1).any():
            before += more
            state = np.where(more, FOLLOWS[state], state)
            own = np.take_along_axis(letter, state, 1)
        return before, own, np.where(own == 0, state, np.where(own == 2, kept, FOLLOWS[state]))

    def _ranks(self, cheapest: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Place of every node by the letters of its least cheapest edits. Nodes
        behind a stretch come last in the array; they are ranked by the turns
        missing at the end."""
        least = cheapest.argmax(axis=2)
        ends = np.tile(MISSING_END, len(self.first_rows))
        ranks = np.r_[least.ravel() + 3, ends]
        inner = least.size
        pointers = np.r_[np.take_along_axis(target, least[:, :, None], 2).ravel(), inner + np.arange(len(ends))]
        done = False
        while not done:
            done = bool((pointers >= inner).all())
            ranks = np.unique(ranks * (ranks.max() + 1) + ranks[pointers], return_inverse=True)[1]
            pointers = pointers[pointers]
        return ranks

    def reached(self, after: np.ndarray) -> np.ndarray:
        """For every turn, the state after it for each state before its stretch."""
        reached, step = after.copy(), 1
        while len(rows := np.flatnonzero(self.row - step >= self.first)):
            reached[rows] = np.take_along_axis(reached[rows], reached[rows - step], 1)
            step *= 2
        return reached


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks, as many as make up ``2 ** LOG_BLOCK`` turns."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= 1 << LOG_BLOCK:
            table = pa.Table.from_batches(held)
            blocks = np.asarray(table["block"])
            cut = int(np.searchsorted(blocks, blocks[-1]))
            if cut:
                yield table.slice(0, cut).combine_chunks()
                held = table.slice(cut).to_batches()
                size = len(table) - cut
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _lists(values: np.ndarray) -> pa.Array:
    return pa.array(list(values.reshape(len(values), -1)), pa.list_(pa.int64()))


def _ends(table: pa.Table, stretches: Stretches) -> np.ndarray:
    ends = table["ends"].take(pa.array(stretches.first_rows)).to_pylist()
    return np.array([END_COSTS if e is None else e for e in ends], np.int64).reshape(-1, 4)


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _blocks(batches):
        s = Stretches(table)
        at = pa.array(s.first_rows)
        yield pa.RecordBatch.from_arrays([table["conv"].take(at).combine_chunks(), table["block"].take(at).combine_chunks(),
                                          _lists(s.costs()[s.first_rows]), pa.array(s.role[s.last_rows])], ["conv", "block", "costs", "last_role"])


def _block_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _blocks(batches):
        s = Stretches(table)
        reached = s.reached(s.edits(_ends(table, s))[2])
        at = pa.array(s.first_rows)
        yield pa.RecordBatch.from_arrays([*(table[c].take(at).combine_chunks() for c in ("conv", "block", "ends", "role_before", "is_end")),
                                          _lists(reached[s.last_rows])], ["conv", "block", "ends", "role_before", "is_end", "reached"])


def _costs_behind(blocks: pd.DataFrame) -> pd.DataFrame:
    """For the blocks of one conversation, the cost from each state behind them
    to its end, and the role of the turn before them."""
    blocks = blocks.sort_values("block", ignore_index=True)
    ends, behind = [], END_COSTS
    for costs in reversed(blocks["costs"]):
        ends.append(behind)
        behind = (np.asarray(costs, np.int64).reshape(4, 4) + behind).min(axis=1)
    return pd.DataFrame({"conv": blocks["conv"], "block": blocks["block"], "ends": ends[::-1], "role_before": blocks["last_role"].shift(fill_value=-1),
                         "is_end": blocks.index == len(blocks) - 1})


def _states_before(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block", ignore_index=True)
    states = [NOTHING]
    for reached in blocks["reached"][:-1]:
        states.append(int(reached[states[-1]]))
    return blocks.drop(columns="reached").assign(entry=states)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn with its edits, the state after it, and whether its role may not
    follow that of the turn before."""
    for table in _blocks(batches):
        s = Stretches(table)
        inserts, letter, after = s.edits(_ends(table, s))
        reached = s.reached(after)
        entry = np.asarray(table["entry"].fill_null(NOTHING))
        state = np.where(s.row == s.first, entry, reached[s.row - 1, entry])
        inserts, letter, after = (x[s.row, state] for x in (inserts, letter, after))
        before = np.where(s.row == s.first, np.asarray(table["role_before"].fill_null(-1)), s.role[s.row - 1])
        legal = (before < 0) | ((before > 0) & (s.role == FOLLOWS[before]) & (s.role > 0))
        ends = (s.row == s.last) & np.asarray(table["is_end"].fill_null(True))
        tail = np.where(ends, MISSING_END[after], 0)
        edits = ["I" * i + LETTERS[x] + "I" * t for i, x, t in zip(inserts.tolist(), letter.tolist(), tail.tolist())]
        keep = [c for c in table.column_names if c not in ("ends", "role_before", "is_end", "entry", "initial", "block")]
        out = table.select(keep).append_column("edits", pa.array(edits, pa.string())).append_column("state", pa.array(after)).append_column("is_illegal", pa.array(~legal))
        yield from out.to_batches()


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns without their texts, in order: ``place`` grows through every
    conversation. A turn is known by its conversation and two hashes of role and
    text; the first with each is no duplicate."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    role = F.col("role")
    order = ["conv", F.col("turn").asc_nulls_first(), "key", "other_key", "spread"]
    slim = turns.select("conv", "conv_id", "turn", "key", "other_key", F.monotonically_increasing_id().alias("spread"),
                        F.when(role.startswith("s"), SYSTEM).when(role.startswith("u"), USER).when(role.startswith("a"), ASSISTANT).otherwise(0).alias("initial"),
                        F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("flaw"))
    placed = written(slim.repartitionByRange(partitions(turns), *order).sortWithinPartitions(*order)
                     .drop("spread").withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = placed.groupBy("conv", "key", "other_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when((F.col("flaw") != BLANK) & F.col("is_first").isNull(), DUPLICATE).otherwise(F.col("flaw"))
    return written(placed.join(firsts, "place", "left").select(*placed.columns[:-2], "place", F.shiftright("place", LOG_BLOCK).alias("block"), fault.alias("fault")), "faults")


def _in_blocks(turns: DataFrame, run: Callable, schema: str) -> DataFrame:
    return turns.repartition(partitions(turns), "block").sortWithinPartitions("place").mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text; other columns are
    ignored) with what becomes of it.

    ``edits`` are the letters of the edits made for it, turns inserted before it
    and after the last one included; ``state`` the number of its new role in
    ``ROLES``. ``role`` and ``text`` are those it had, null if it was deleted.
    ``place`` orders the rows of a conversation: by turn, nulls first, then by a
    hash of role and text. A null text is blank; roles count by their first
    letter, and a null or empty one is none of the three. Rows with a null
    conv_id form one conversation."""
    keyed = turns.select(F.xxhash64("conv_id").alias("conv"), "conv_id", "turn", "role", "text",
                         F.xxhash64("role", "text").alias("key"), F.xxhash64("text", F.lit(1), "role").alias("other_key"))
    rows = _ordered(keyed)
    conv_id, turn = (f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    cut = sized_side(rows.groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select("conv"))
    crossing = rows.join(cut, "conv", "left_semi")
    behind = sized_side(_in_blocks(crossing, _block_costs, "conv long, block long, costs array<long>, last_role long")
                        .groupBy("conv").applyInPandas(_costs_behind, "conv long, block long, ends array<long>, role_before long, is_end boolean"))
    entries = sized_side(_in_blocks(crossing.join(behind, ["conv", "block"]), _block_states,
                                    "conv long, block long, ends array<long>, role_before long, is_end boolean, reached array<long>")
                         .groupBy("conv").applyInPandas(_states_before, "conv long, block long, ends array<long>, role_before long, is_end boolean, entry long"))
    edited = _in_blocks(rows.join(entries, ["conv", "block"], "left"), _edited,
                        f"conv long, {conv_id}, {turn}, key long, other_key long, place long, fault int, edits string, state long, is_illegal boolean")
    texts = keyed.select("conv", "key", "other_key", "role", "text").dropDuplicates(["conv", "key", "other_key"])
    stays = F.when(~F.contains("edits", F.lit("D")), F.col("key"))
    return (edited.withColumn("text_key", stays).join(texts.withColumnRenamed("key", "text_key"), ["conv", "text_key", "other_key"], "left")
            .select("conv", "conv_id", "place", "turn", "role", "text", "fault", "is_illegal", "edits", "state"))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows sorted by it and by place. Texts are
    hashed as they come; only the audit is held."""
    conv, row, digest, audit, state, separator = None, None, None, [], NOTHING, ""

    def result():
        turns = row.pop("turns")
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        return pa.RecordBatch.from_pylist([{**row, "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)

    schema = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for r in batch.to_pylist():
            if row is None or r["conv"] != conv:
                if row is not None:
                    yield result()
                conv, digest, audit, state, separator = r["conv"], hashlib.sha256(), [], NOTHING, ""
                row = {"conv_id": r["conv_id"], **dict.fromkeys(COUNTS, 0), "turns": [None, None, 0]}
            if r["turn"] is not None:
                turns = row["turns"]
                if turns[1] != r["turn"]:
                    turns[2] += 1
                turns[0], turns[1] = r["turn"] if turns[0] is None else turns[0], r["turn"]
            fault = r["fault"]
            row["blank"] += fault == BLANK
            row["duplicate"] += fault == DUPLICATE
            row["truncated"] += fault == TRUNCATED
            row["illegal"] += r["is_illegal"]
            audit.append(r["edits"])
            for letter in r["edits"]:
                row["cost"] += COSTS[letter] + (KEEP_TRUNCATED if fault == TRUNCATED and letter in "KR" else 0)
                if letter == "D":
                    continue
                state = r["state"] if letter == "K" else int(FOLLOWS[state])
                role, text = r["role"] if letter == "K" else ROLES[state], "" if letter == "I" else r["text"]
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
    if row is not None:
        yield result()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: the turn numbers missing
    between its first and last (``gaps``), how many turns are ``blank``, repeat an
    earlier one (``duplicate``), break off (``truncated``; a turn counts for the
    first of these) or have a role that may not follow that before (``illegal``),
    the ``cost`` and ``audit`` of its repair, and the SHA-256 of the repaired
    ``role:text`` lines. A digest needs its texts in order, so that each
    conversation passes through one task, row by row."""
    rows = repaired_turns(turns)
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return (rows.repartition(partitions(turns), "conv").sortWithinPartitions("conv", "place")
            .mapInArrow(_reports, f"conv_id {conv_id}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"))
