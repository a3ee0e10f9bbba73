"""Find faulty turns of conversations and the cheapest edits that put speakers in turn again.

A sound conversation is empty, or a system message, if any, and then one or
more pairs of a user and an assistant message. Costs of what is left to do,
one for each state of that pattern, are worked out from the last turn back.
Only those at checkpoints, about the square root of the turns apart, are kept;
walking forward, the stretch to the next checkpoint is worked out again. So a
task holds one letter for each turn of a conversation, never its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .digests import joined_sha256
from .tables import numbered

#: What edits cost; a truncated turn that stays costs ``STUMP`` more.
DELETE, REROLE, INSERT, STUMP = 2, 1, 5, 5
#: Turns or edits that one row holds at most while they are put in order.
PIECE = 1024

_SPACES = " \t\n\x0b\x0c\r"
_FAULTS = ("", "truncated", "blank", "duplicate")
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after each state if a user or assistant message follows, and who speaks in it.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Speakers' initials by letter group, and the state in which each leaves the pattern.
_INITIALS = "sua"
_STATE = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


def with_faults(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, place, turn, role, text, fault), places from 0 in each conversation.

    Turns follow ``turn``, nulls first; ties follow role and text. Null roles
    and texts are empty; rows without a ``conv_id`` are left out. ``fault`` is
    the first that applies: ``blank`` (white space only), ``duplicate`` (same
    role and text as an earlier turn), ``truncated`` (does not end in a stop),
    or empty.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = numbered(said, ["conv_id", "turn", "role", "text"], "n")
    begins = rows.groupBy("conv_id").agg(F.min("n").alias("begin"))
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("n").alias("n")).select("n", F.lit(True).alias("new"))
    written = F.rtrim("text", F.lit(_SPACES))
    fault = (F.when(written == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.join(firsts, "n", "left").join(begins, "conv_id")
            .select("conv_id", (F.col("n") - F.col("begin")).alias("place"), "turn", "role", "text", fault.alias("fault")))


def _choices(letter: str, state: int, left: list[int]) -> list[tuple[str, int, int]]:
    """Edits of one turn in ASCII order: (edit, cost to the end, next state), given the costs ``left`` after it."""
    kind, fault = divmod(ord(letter) - 97, len(_FAULTS))
    out = [("D", DELETE + left[state], state)]
    if fault < 2:
        stump = STUMP * fault
        said = _STATE[_INITIALS[kind]] if kind < 3 else None
        if said is not None and (said == _NEXT[state] or said == _SYSTEM and state == _START):
            out.append(("K", stump + left[said], said))
        out.append(("R", REROLE + stump + left[_NEXT[state]], _NEXT[state]))
    return out


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs if messages may be inserted first."""
    user = min(costs[_USER], INSERT + costs[_ASSISTANT])
    return [min(costs[_START], INSERT + user), min(costs[_SYSTEM], INSERT + user), user,
            min(costs[_ASSISTANT], INSERT + costs[_USER])]


def cheapest_edits(letters: str) -> Iterator[tuple[str, int | None, str | None, int]]:
    """The cheapest edits of one conversation as (edit, place, new role, cost); of equally cheap ones the ASCII-least.

    ``letters`` has one letter for each turn, by speaker and fault. Edits are
    ``K``eep, ``R``erole, ``D``elete and ``I``nsert, which has no place.
    """
    n = len(letters)
    stretch = isqrt(n) + 1
    costs = _with_inserts([0, 2 * INSERT, INSERT, 0])
    kept = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = _with_inserts([min(c for _, c, _ in _choices(letters[i], s, costs)) for s in range(4)])
        if i % stretch == 0:
            kept[i] = costs
    state = _START
    for begin in range(0, n, stretch):
        end = min(begin + stretch, n)
        left = [kept[end]]
        for i in range(end - 1, begin - 1, -1):
            left.append(_with_inserts([min(c for _, c, _ in _choices(letters[i], s, left[-1])) for s in range(4)]))
        for i in range(begin, end):
            now, after = left[end - i], left[end - i - 1]
            while True:
                tight = [(e, s) for e, c, s in _choices(letters[i], state, after) if c == now[state]]
                if tight and tight[0][0] == "D" or now[state] != INSERT + now[_NEXT[state]]:
                    break
                yield "I", None, _ROLE[_NEXT[state]], INSERT
                state = _NEXT[state]
            edit, following = tight[0]
            yield edit, i, _ROLE[following] if edit == "R" else None, now[state] - after[following]
            state = following
    while state not in (_START, _ASSISTANT):
        state = _NEXT[state]
        yield "I", None, _ROLE[state], INSERT


def repair_edits(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, step, edit, place, new_role, cost, illegal): what to do with each conversation, in order.

    ``rows`` come from ``with_faults``. ``illegal`` is 1 at a turn whose
    speaker may not follow the one before it.
    """
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.array_position(F.array(*map(F.lit, _FAULTS)), F.col("fault")) - 1
    letter = F.char(97 + kind * len(_FAULTS) + fault)
    pieces = (rows.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))).alias("said"))
              .select("conv_id", "piece", F.array_join("said.letter", "").alias("letters"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "letters"))
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("place", pa.int64()),
                        ("new_role", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])
    fine = {"su", "ua", "au"}

    def edits(conv_id: int, letters: str) -> Iterator[tuple]:
        who = [(_INITIALS + "-")[(ord(c) - 97) // len(_FAULTS)] for c in letters]
        for step, (edit, place, role, cost) in enumerate(cheapest_edits(letters)):
            yield conv_id, step, edit, place, role, cost, int(bool(place) and who[place - 1] + who[place] not in fine)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, done = None, [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        def finished() -> Iterator[pa.RecordBatch]:
            for row in edits(now, "".join(held)):
                done.append(row)
                if len(done) >= 1 << 14:
                    yield batch_of(done)
                    done.clear()

        for batch in batches:
            for conv_id, letters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if conv_id != now:
                    yield from finished()
                    now, held = conv_id, []
                held.append(letters)
        yield from finished()
        yield batch_of(done)

    return pieces.mapInArrow(task, "conv_id long, step long, edit string, place long, new_role string, cost long, illegal long")


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The conversations after their edits: rows (conv_id, step, role, text) in the order of ``step``."""
    return (edits.where("edit != 'D'").select("conv_id", "step", "place", "new_role").join(
        rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, the cost and list of edits, and what they give.

    ``gaps`` counts turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` count turns by fault, ``illegal``
    speakers out of turn. ``audit`` has the edits' initials. ``repaired_sha256``
    is the hash of the repaired ``role:text`` lines. Conversations without
    turns have zeros and empty texts.
    """
    rows = checkpointed(with_faults(turns))
    edits = checkpointed(repair_edits(rows))
    faults = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    audits = (edits.groupBy("conv_id", F.floor(F.col("step") / PIECE).alias("piece")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("step", "edit"))).alias("edits"))
        .groupBy("conv_id").agg(
            F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
            F.array_sort(F.collect_list(F.struct("piece", F.array_join("edits.edit", "").alias("text")))).alias("audit")))
    lines = repaired_turns(rows, edits).select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_sha256(lines, "conv_id", ["step"], "line", "\n")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(faults, "conv_id", "left").join(audits, "conv_id", "left").join(digests, "conv_id", "left").select(
                "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                F.coalesce(F.array_join("audit.text", ""), F.lit("")).alias("audit"),
                F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
