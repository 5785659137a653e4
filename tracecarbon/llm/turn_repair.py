"""Repair of conversations whose turns do not alternate.

A well-formed conversation is a string of role initials: an optional system
turn, then user and assistant in turn, ending with the assistant.  Its turns are
aligned with every feasible length of that string by the edit-distance table of
Wagner and Fischer.  Shorter strings are suffixes of longer ones, so one table
serves all lengths.  Only cells within reach of the best cost so far are filled
(Ukkonen's band).  The cheapest edits are traced back, and among equally cheap
ones the first in alphabetical order counts.

Long conversations are cut into runs of turns.  The string repeats, so a run
only depends on the role that it is entered and left with; the best edits of
whole conversations follow from those of their runs.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.sources.files import written_table

#: Turn numbers, and so about as many turns, of one run.
RUN = 256
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Characters that are blank, and those that end a sentence.
BLANK, STOP = " \t\n\x0b\x0c\r", ".!?"
#: What may come before a turn: nothing at all, only a system turn, a user, an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEVER = 1 << 60


def _least_cost(turns: str) -> int:
    return sum(DELETE if fault in "bd" else TRUNCATED if fault == "t" else 0 for fault in turns[1::2])


def _suffix_costs(turns: str, last: str, room: int) -> list[dict[int, int]]:
    """Cheapest edits that turn each suffix of the turns into the last ``n`` roles of ``...ua`` or ``...au``.

    ``turns`` holds two characters a turn: role initial and fault.  Row ``i``
    maps ``n`` to the cost beyond what every repair of these turns must pay.
    Cells that cost more than ``room`` are left out.
    """
    count = len(turns) // 2
    row = {n: INSERT * n for n in range(room // INSERT + 1)}
    table = [row]
    for i in range(count - 1, -1, -1):
        initial, fault = turns[2 * i], turns[2 * i + 1]
        if fault in "bd":  # must go, which costs nothing extra
            table.append(row)
            continue
        drop = DELETE - (TRUNCATED if fault == "t" else 0)
        new: dict[int, int] = {}
        for n in range(min(row, default=0), max(row, default=-1) + 2 + room // INSERT):
            role = last if n % 2 else "ua"[last == "u"]
            cost = min(row.get(n, _NEVER) + drop,
                       row.get(n - 1, _NEVER) + (KEEP if initial == role else REROLE) if n else _NEVER,
                       new.get(n - 1, _NEVER) + INSERT if n else _NEVER)
            if cost <= room:
                new[n] = cost
        row = new
        table.append(row)
    return table[::-1]


def _trace(turns: str, table: list[dict[int, int]], last: str, i: int, n: int) -> str:
    """Cheapest edits from a cell on, at each step the first in alphabetical order."""
    edits, count = [], len(turns) // 2
    while i < count or n:
        here = table[i][n]
        role = last if n % 2 else "ua"[last == "u"]
        if i < count:
            initial, fault = turns[2 * i], turns[2 * i + 1]
            drop = 0 if fault in "bd" else DELETE - (TRUNCATED if fault == "t" else 0)
            if table[i + 1].get(n, _NEVER) + drop == here:
                edits.append("D")
                i += 1
                continue
        if n and table[i].get(n - 1, _NEVER) + INSERT == here:
            edits.append("I")
        else:
            edits.append("K" if initial == role else "R")
            i += 1
        n -= 1
    return "".join(edits)


@lru_cache(maxsize=1 << 16)
def repair_run(turns: str, entry: int, leave: int) -> tuple[int, str] | None:
    """Cheapest edits of one run between the given states: cost and edits, or None if there are none."""
    count = len(turns) // 2
    least = _least_cost(turns)
    drops = [0 if f in "bd" else DELETE - (TRUNCATED if f == "t" else 0) for f in turns[1::2]]
    best = (least + sum(drops), "D" * count) if entry == leave else None
    last = "u" if leave == USER else "a"
    # The string that is still to come begins with the assistant only after a user.
    parity = int((last == "a") == (entry == USER))
    room = 6
    while True:
        found = [best] if best else []
        if leave in (USER, ASSISTANT):
            table = _suffix_costs(turns, last, room)
            cells = [(0, n, 0, 0) for n in table[0] if n and n % 2 == parity]
        else:
            table, cells = None, []
        if entry == NOTHING and leave != NOTHING:
            before = 0  # a system turn stays as the first one: all turns before it go
            for i in range(count):
                if turns[2 * i] == "s" and turns[2 * i + 1] not in "bd" and (table is None or before <= room):
                    if leave == SYSTEM:
                        found.append((least + before + sum(drops[i + 1:]), "D" * i + "K" + "D" * (count - i - 1)))
                    else:
                        cells += [(i + 1, n, before, i) for n in table[i + 1] if n and n % 2 == parity]
                before += drops[i]
        if cells:
            cost = min(table[i][n] + before for i, n, before, _ in cells)
            found += [(least + cost, ("D" * first + "K" if i else "") + _trace(turns, table, last, i, n))
                      for i, n, before, first in cells if table[i][n] + before == cost]
        cheapest = min(found, default=None)
        if table is None or cheapest and cheapest[0] - least <= room:
            return cheapest
        if room > (DELETE + INSERT) * (count + 4):
            return cheapest
        room *= 2


def repair_roles(runs: list[str]) -> tuple[int, list[str]]:
    """Cheapest edits of a whole conversation: cost, and the edits of each run.

    Each run is a string of role initials and faults, two characters a turn.
    Edits are Keep, Rerole, Delete and Insert, written as their initials.
    """
    best: dict[int, tuple[int, str]] = {NOTHING: (0, "")}
    cuts: dict[int, list[int]] = {NOTHING: []}
    for place, turns in enumerate(runs):
        new: dict[int, tuple[int, str, int]] = {}
        states = (NOTHING, ASSISTANT) if place == len(runs) - 1 else (NOTHING, SYSTEM, USER, ASSISTANT)
        for entry, (cost, edits) in best.items():
            for leave in states:
                step = repair_run(turns, entry, leave) if leave or not entry else None
                if step:
                    way = cost + step[0], edits + step[1], entry
                    new[leave] = min(new.get(leave, way), way)
        cuts = {leave: [*cuts[entry], len(edits)] for leave, (_, edits, entry) in new.items()}
        best = {leave: way[:2] for leave, way in new.items()}
    cost, edits, state = min((*way, state) for state, way in best.items())
    return cost, [edits[a:b] for a, b in zip([0, *cuts[state][:-1]], cuts[state])]


def apply_edits(runs: list[str], edits: list[str]) -> list[list[tuple[int | None, str | None]]]:
    """Turns that the edits leave in each run: place in the run (None: inserted) and new role (None: as it was)."""
    out, after_user = [], False
    for turns, steps in zip(runs, edits):
        place, left = 0, []
        for step in steps:
            if step != "D":
                own = None if step == "K" else "assistant" if after_user else "user"
                after_user = turns[2 * place] == "u" if step == "K" else own == "user"
                left.append((None if step == "I" else place, own))
            place += step != "I"
        out.append(left)
    return out


def mark_repeated(runs: list[str], hashes: list[list[int]]) -> list[str]:
    """Mark the turns whose role and text came earlier, unless they are blank."""
    if len({h for own in hashes for h in own}) == sum(map(len, hashes)):
        return runs
    seen: set[int] = set()
    out = []
    for turns, own in zip(runs, hashes):
        marked = list(turns)
        for place, value in enumerate(own):
            if value in seen and turns[2 * place + 1] != "b":
                marked[2 * place + 1] = "d"
            seen.add(value)
        out.append("".join(marked))
    return out


def _repairer():
    """Column function: what is wrong with a conversation, given as its runs of turns, and what the edits leave of it."""
    step = pa.struct([("at", pa.int32()), ("role", pa.string())])
    run = pa.struct([("part", pa.int64()), ("edits", pa.string()), ("left", pa.list_(step))])
    names = ("blank", "duplicate", "truncated", "illegal", "cost")
    kind = pa.struct([*((n, pa.int64()) for n in names), ("runs", pa.list_(run))])

    @F.arrow_udf("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,"
                 "runs:array<struct<part:bigint,edits:string,left:array<struct<at:int,role:string>>>>>")
    def repair(conversations: pa.Array) -> pa.Array:
        out = []
        for given in conversations.to_pylist():
            runs = mark_repeated([r["codes"] for r in given], [r["hashes"] for r in given])
            codes = "".join(runs)
            roles, faults = codes[::2], codes[1::2]
            cost, edits = repair_roles(runs)
            left = apply_edits(runs, edits)
            values = *map(faults.count, "bdt"), sum(roles[i: i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)), cost
            out.append(dict(zip(names, values)) | {"runs": [
                {"part": r["part"], "edits": e, "left": [{"at": at, "role": role} for at, role in kept]}
                for r, e, kept in zip(given, edits, left)]})
        return pa.array(out, kind)

    return repair


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Find faulty turns and the cheapest edits that make every conversation alternate.

    Returns one row per run of turns, in order of ``run`` within ``conv_id``:
    ``edits`` (initials of Keep, Rerole, Delete and Insert) and the ``repaired``
    turns (array of role and text).  Every row also has the figures of its whole
    conversation: ``gaps`` (turn numbers missing between the lowest and the
    highest), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    neighbours and ``cost``.

    Turns are ordered by number, NULL first, then by role and text.  The first
    fault of a turn counts: blank text; role and text seen earlier in the
    conversation; no sentence end.  Blank and repeated turns are deleted.  NULL
    roles and texts count as empty.  Rows without a conversation id form one of
    their own.  Other columns are ignored.

    Texts stay in runs of about :data:`RUN` turns; only roles, faults and hashes
    of a whole conversation come together.
    """
    text = F.coalesce(text_col, F.lit(""))
    role = F.coalesce(role_col, F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    runs = written_table(
        rows.groupBy("conv", F.floor(F.col("turn") / RUN).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"), F.min("turn").alias("low"),
             F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers")), "turn-runs")

    def code(turn):
        initial, end = F.substring(turn.role, 1, 1), F.right(F.rtrim(turn.text, F.lit(BLANK)), F.lit(1))
        fault = F.when(end == "", "b").when(end.isin(*STOP), "-").otherwise("t")
        return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise(" "), fault)

    whole = runs.select("conv", "low", "high", "numbers", F.struct(
        "part", F.array_join(F.transform("turns", code), "").alias("codes"),
        F.transform("turns", lambda t: F.xxhash64(t.role, t.text)).alias("hashes")).alias("run"))
    found = (
        whole.groupBy("conv").agg(
            F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
            F.sort_array(F.collect_list("run")).alias("runs"))
        .select("conv", "gaps", _repairer()("runs").alias("found"))
        .select("conv", "gaps", *(f"found.{n}" for n in ("blank", "duplicate", "truncated", "illegal", "cost")), F.posexplode("found.runs").alias("run", "own")))
    places = runs.select(F.col("conv").alias("_conv"), F.col("part").alias("_part"), "turns")
    repaired = F.transform("own.left", lambda k: F.struct(
        F.coalesce(k.role, F.get("turns", k["at"]).role).alias("role"),
        F.when(k["at"].isNull(), "").otherwise(F.get("turns", k["at"]).text).alias("text")))
    return found.join(places, F.col("conv").eqNullSafe(F.col("_conv")) & F.col("own.part").eqNullSafe(F.col("_part"))).select(
        F.col("conv").alias(conv_col), "run", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.col("own.edits").alias("edits"), repaired.alias("repaired"))


def repair_digest(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its figures, all edits as ``audit``, and the SHA-256 of the repaired turns.

    The hash covers a line ``role:text`` per turn, joined by line breaks.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    figures = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    parts = repaired.groupBy(conv_col).agg(
        *(F.first(c).alias(c) for c in figures),
        F.sort_array(F.collect_list(F.struct("run", "edits", F.when(F.size("repaired") > 0, lines).alias("lines")))).alias("runs"))
    return parts.select(conv_col, *figures, F.array_join("runs.edits", "").alias("audit"),
                        F.sha2(F.array_join("runs.lines", "\n"), 256).alias("repaired_sha256"))
