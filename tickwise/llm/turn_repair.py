"""Repairing the structure of conversations with as few edits as possible.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Turns may be kept, given another role, deleted or inserted, each at a
cost; the cheapest edits are a shortest path through the states of that pattern.

A conversation may be far longer than one task should read, so it is cut into chunks.
Costs are computed backwards in every chunk at once, from a guess of what follows. Then
the true costs arrive from the next chunk: if they differ from the guess by a constant
only, the chunk's result stands, otherwise it is run again from them. With the costs
of all positions known, each chunk is traced forwards from every state it may begin in,
and the traces that fit together are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.operators.sequence import number_within
from tickwise.session import run_dir

#: Turns of one chunk.
CHUNK_TURNS = 1024
#: Turn numbers in one bucket while turns are numbered.
BUCKET_TURNS = 256
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
BLANKS = " \t\n\x0b\x0c\r"
FAR = 1 << 28

#: States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role is chosen to fit.
FITTING = np.array([USER, USER, ASSISTANT, USER])
#: The state after a kept turn, by state and role (system, user, assistant, other); -1: not allowed.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
ROLES = "sua"
#: Faults of a turn. A turn is one letter from A on: role + 4 * fault.
SOUND, CUT_OFF, REPEATED, EMPTY = range(4)
LETTERS = "ABCDEFGHIJKLMNOP"
PAD = len(LETTERS)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost of keeping and of re-roling a turn by letter and state, and of moving between states over a turn."""
    keep, rerole = np.full((2, PAD, 4), FAR)
    step = np.full((PAD + 1, 4, 4), FAR)
    for code in range(PAD):
        role, fault = code % 4, code // 4
        for q in range(4):
            step[code, q, q] = DELETE
            if fault < REPEATED:
                more = TRUNCATED if fault == CUT_OFF else 0
                rerole[code, q] = REROLE + more
                step[code, q, FITTING[q]] = min(step[code, q, FITTING[q]], rerole[code, q])
                if KEPT[q, role] >= 0:
                    keep[code, q] = more
                    step[code, q, KEPT[q, role]] = min(step[code, q, KEPT[q, role]], more)
        for q in 3 * [*range(4)]:  # turns inserted before it
            step[code, q] = np.minimum(step[code, q], INSERT + step[code, FITTING[q]])
    step[PAD][np.diag_indices(4)] = 0
    return keep, rerole, step


KEEP_COST, REROLE_COST, STEP_COST = _tables()
#: Costs of what is missing at the end of a conversation, by state.
END_COSTS = np.array([0, 2 * INSERT, INSERT, 0])


def letters_matrix(chunks: list[str]) -> np.ndarray:
    """The chunks' letters as numbers, one row each, padded at the end."""
    width = max(map(len, chunks), default=0)
    return np.array([[*(ord(x) - 65 for x in c), *[PAD] * (width - len(c))] for c in chunks], np.int64).reshape(len(chunks), width)


def costs_before(letters: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least costs from every position of each chunk on: positions x chunks x states."""
    out = np.empty((letters.shape[1] + 1, len(letters), 4), np.int64)
    out[-1] = after
    for t in range(letters.shape[1] - 1, -1, -1):
        out[t] = (STEP_COST[letters[:, t]] + out[t + 1][:, None, :]).min(axis=2)
    return out


def trace(letters: np.ndarray, costs: np.ndarray, last: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray, list[str], list[str]]:
    """Follow the cheapest edits from state ``begin``, the least letter first where costs tie.

    Returns each chunk's last state, cost, edits (D, I, K or R) and new roles (u or a; - for none).
    """
    n, lanes = len(letters), np.arange(len(letters))
    state, total = np.full(n, begin), np.zeros(n, np.int64)
    edits: list[list[str]] = [[] for _ in range(n)]
    roles: list[list[str]] = [[] for _ in range(n)]

    def note(where: np.ndarray, edit: str, price: np.ndarray | int) -> None:
        total[where] += price
        for i in np.flatnonzero(where).tolist():
            edits[i].append(edit)
            roles[i].append("-" if edit in "DK" else "a" if state[i] == ASSISTANT else "u")

    for t in range(letters.shape[1] + 1):
        at_end = t == letters.shape[1]
        code = np.full(n, PAD) if at_end else letters[:, t]
        here, there = costs[t], costs[min(t + 1, letters.shape[1])]
        open_ = (code < PAD) | (at_end & last)
        drop = np.zeros(n, bool)
        while True:
            now = here[lanes, state]
            if not at_end:
                drop = (code < PAD) & (DELETE + there[lanes, state] == now)
            more = open_ & ~drop & (INSERT + here[lanes, FITTING[state]] == now)
            if not more.any():
                break
            state[more] = FITTING[state[more]]
            note(more, "I", INSERT)
        if at_end:
            break
        note(drop, "D", DELETE)
        stay = (code < PAD) & ~drop
        code = np.where(stay, code, 0)
        kept = KEPT[state, code % 4]
        keep = stay & (kept >= 0) & (KEEP_COST[code, state] + there[lanes, kept] == now)
        price = np.where(keep, KEEP_COST[code, state], REROLE_COST[code, state])
        state = np.where(keep, kept, np.where(stay, FITTING[state], state))
        note(keep, "K", price[keep])
        note(stay & ~keep, "R", price[stay & ~keep])
    return state, total, ["".join(x) for x in edits], ["".join(x) for x in roles]


def _same_length(chunks: list[str]) -> Iterator[list[int]]:
    """Indices of chunks whose lengths have the same number of bits, so that padding stays small."""
    groups: dict[int, list[int]] = {}
    for i, c in enumerate(chunks):
        groups.setdefault(len(c).bit_length(), []).append(i)
    for size, group in groups.items():
        most = max(1, (1 << 20) >> size)
        yield from (group[i : i + most] for i in range(0, len(group), most))


def _guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs at the start of each chunk if the conversation ended after it."""
    for batch in batches:
        chunks = batch.column("letters").to_pylist()
        first = np.zeros((len(chunks), 4), np.int64)
        for group in _same_length(chunks):
            first[group] = costs_before(letters_matrix([chunks[i] for i in group]), END_COSTS)[0]
        yield batch.append_column("costs", pa.array(first.tolist(), pa.list_(pa.int64())))


def _fix_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the guessed costs by those after each chunk; chunks come last to first."""
    conversation, arrived = None, None
    for batch in batches:
        after, last = [], []
        for conv, letters, costs in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "letters", "costs")), strict=True):
            new = arrived is None or conv != conversation
            true = END_COSTS if new else arrived
            if np.ptp(true - END_COSTS):
                costs = costs_before(letters_matrix([letters]), true)[0, 0]
            conversation, arrived = conv, np.array(costs) - min(costs)
            after.append(true.tolist())
            last.append(new)
        yield batch.drop_columns(["costs"]).append_column("costs", pa.array(after, pa.list_(pa.int64()))).append_column("last", pa.array(last, pa.bool_()))


def _traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk from every state in which it may begin."""
    kind = pa.list_(pa.struct([("state", pa.int64()), ("cost", pa.int64()), ("edits", pa.string()), ("roles", pa.string())]))
    for batch in batches:
        chunks = batch.column("letters").to_pylist()
        after, last = np.array(batch.column("costs").to_pylist()).reshape(-1, 4), batch.column("last").to_numpy(zero_copy_only=False)
        found: list[list[dict]] = [[] for _ in chunks]
        for group in _same_length(chunks):
            letters = letters_matrix([chunks[i] for i in group])
            costs = costs_before(letters, after[group])
            for q in range(4):
                for i, *end in zip(group, *trace(letters, costs, last[group], q), strict=True):
                    found[i].append(dict(zip(("state", "cost", "edits", "roles"), end, strict=True)))
        yield batch.drop_columns(["costs", "last"]).append_column("traces", pa.array(found, kind))


def _stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the trace of each chunk that begins where the one before ended; chunks come first to last."""
    conversation, state, role = None, None, ""
    sound = {"su", "ua", "au"}
    for batch in batches:
        rows = []
        for conv, letters, traces in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "letters", "traces")), strict=True):
            if state is None or conv != conversation:
                conversation, state, role = conv, START, ""
            codes = [ord(x) - 65 for x in letters]
            told = role + "".join((ROLES + "-")[c % 4] for c in codes)
            faults = [c // 4 for c in codes]
            chosen = traces[state]
            rows.append({
                "blank": faults.count(EMPTY), "duplicate": faults.count(REPEATED), "truncated": faults.count(CUT_OFF),
                "illegal": sum(told[i : i + 2] not in sound for i in range(len(told) - 1)), "cost": chosen["cost"], "edits": chosen["edits"], "roles": chosen["roles"],
            })
            state, role = chosen["state"], told[-1:]
        columns = {name: pa.array([r[name] for r in rows], pa.string() if name in ("edits", "roles") else pa.int64()) for name in STITCHED}
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"), *columns.values()], names=["conv_id", "chunk", *columns])


#: Two hashes that tell whether turns are equal.
SAME = ("same0", "same1")
STITCHED = ("blank", "duplicate", "truncated", "illegal", "cost", "edits", "roles")


def _script(size: int):
    """One row per edit: the turn that it belongs to (an inserted one: the turn after it) and its order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = batch.column("edits").to_pylist()
            each = np.array([len(e) for e in edits], np.int64)
            row = np.repeat(np.arange(len(edits)), each)
            flat = np.frombuffer("".join(edits).encode(), np.uint8)
            turn = flat != ord("I")
            before = np.cumsum(turn) - turn
            first = np.append(before, 0)[np.minimum(np.cumsum(each) - each, len(flat))]
            place = before - first[row] + batch.column("chunk").to_numpy()[row] * size
            letters = ("".join(batch.column(x).to_pylist()) for x in ("edits", "roles"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id").take(pa.array(row)), pa.array(place, pa.int64()),
                    pa.array(np.arange(len(row)) - (np.cumsum(each) - each)[row], pa.int64()), *(pa.array(list(x), pa.string()) for x in letters),
                ],
                names=["conv_id", "place", "nth", "edit", "new_role"],
            )

    return rows


def first_fault(text: Column, again: Column) -> Column:
    """The first fault of a turn, as a number; ``again`` tells repeated turns."""
    told = F.rtrim(text, F.lit(BLANKS))
    return F.when(told == "", EMPTY).when(again, REPEATED).when(~F.right(told, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)


def repair(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest edits of each conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of their
    numbers (null first), those of one number in the order of role and text; repeated
    rows are repeated turns. Null roles and texts count as empty, and rows without a
    conv_id belong to no conversation. Other columns are left out.

    The first result has conv_id, gaps (turn numbers missing between the least and the
    largest), the counts blank, duplicate and truncated (each turn's first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit (the first letters
    of the edits: keep, re-role, delete or insert). The second has conv_id, place and nth
    (its order), role, text and edit. An empty table gives two empty results.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "repair")
    told = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text"))
    )
    bucket = F.coalesce(F.floor(F.col("turn") / BUCKET_TURNS), F.lit(-(1 << 62)))
    number_within(told, ["conv_id"], ["turn", "role", "text"], [bucket], "place").write.parquet(f"{folder}/turns")
    told = spark.read.parquet(f"{folder}/turns")

    same = [F.xxhash64(F.lit(i), "role", "text").alias(name) for i, name in enumerate(SAME)]
    first = told.groupBy("conv_id", *same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    initial = F.when(F.col("role") == "", 3).otherwise((F.instr(F.lit(ROLES), F.substring("role", 1, 1)) + 3) % 4)
    faults = {f"fault{i}": first_fault(F.col("text"), F.lit(bool(i))) for i in range(2)}
    marked = told.select("conv_id", "place", initial.alias("initial"), *(x.alias(name) for name, x in faults.items()), *same).join(first, ["conv_id", *SAME], "left")
    code = F.col("initial") + 4 * F.when(F.col("place") > F.col("first"), F.col("fault1")).otherwise(F.col("fault0"))
    letter = F.struct("place", F.substring(F.lit(LETTERS), code + 1, F.lit(1)).alias("letter"))
    chunks = marked.groupBy("conv_id", F.floor(F.col("place") / chunk_turns).alias("chunk")).agg(F.array_sort(F.collect_list(letter)).alias("found"))
    chunks = chunks.select("conv_id", "chunk", F.array_join(F.col("found.letter"), "").alias("letters"))

    head = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, chunk long, letters string"
    guessed = chunks.mapInArrow(_guess, f"{head}, costs array<long>")
    fixed = guessed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk")).mapInArrow(_fix_up, f"{head}, costs array<long>, last boolean")
    traced = fixed.repartition("conv_id", "chunk").mapInArrow(_traces, f"{head}, traces array<struct<state: long, cost: long, edits: string, roles: string>>")
    counts = ", ".join(f"{x} {'string' if x in ('edits', 'roles') else 'long'}" for x in STITCHED)
    stitched = traced.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(_stitch, f"{head.removesuffix(', letters string')}, {counts}")
    stitched.write.parquet(f"{folder}/edits")
    stitched = spark.read.parquet(f"{folder}/edits")

    numbers = told.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "edits")))["edits"], "").alias("audit")
    conversations = numbers.join(stitched.groupBy("conv_id").agg(*(F.sum(x).alias(x) for x in STITCHED[:5]), audit), "conv_id").withColumn("gaps", F.coalesce("gaps", F.lit(0)))

    script = stitched.select("conv_id", "chunk", "edits", "roles").mapInArrow(
        _script(chunk_turns), f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, nth long, edit string, new_role string"
    )
    named = F.when(F.col("new_role") == "a", "assistant").when(F.col("new_role") == "u", "user")
    held = told.join(script.where("edit in ('K', 'R')"), ["conv_id", "place"]).select("conv_id", "place", "nth", F.coalesce(named, "role").alias("role"), "text", "edit")
    added = script.where("edit = 'I'").select("conv_id", "place", "nth", named.alias("role"), F.lit("").alias("text"), "edit")
    return conversations.select("conv_id", "gaps", *STITCHED[:5], "audit"), held.unionByName(added)
