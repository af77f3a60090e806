"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Its turns are aligned, by Wagner-Fischer, with the
alternating string of every length that could still be cheapest; the best
cost so far (the incumbent) narrows the band of cells that an alignment
visits, and among equally cheap ones the smallest audit, traced back, wins.

Conversations are cut into segments of at most ``SEGMENT`` turns, each aligned
by itself for every way of entering and leaving it, so one very long
conversation is shared among tasks. Only one letter and one position per turn
come together for a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch

SEGMENT = 32
BLANKS = " \t\n\x0b\f\r"
NAMES = {"s": "system", "u": "user", "a": "assistant"}
INSERT, REROLE, DELETE, CUT_SHORT = 2, 2, 3, 1
# States between turns: "" nothing yet, else the initial of the last turn.
AFTER = {"": "ua", "s": "ua", "u": "au", "a": "ua"}


def _gap_cost(shift: int) -> int:
    """Least cost of moving the target position by ``shift`` against the turn position."""
    return INSERT * shift if shift > 0 else -DELETE * shift


def align(codes: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits that turn ``codes`` into ``target`` and their least audit; None if they cost more than ``limit``.

    A code is the initial of a turn's role (x for any other), in upper case if
    its text is cut short, or - if the turn has to go.
    """
    n, m = len(codes), len(target)
    band = [d for d in range(-n, m + 1) if _gap_cost(d) + _gap_cost(m - n - d) <= limit]
    if not band:
        return None
    low, high, far = band[0], band[-1], limit + 1
    cost = [{} for _ in range(n + 1)]  # cost[i][j]: of the turns from i on against the target from j on
    for i in range(n, -1, -1):
        row, below = cost[i], cost[i + 1] if i < n else {}
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n and j == m:
                row[j] = 0
                continue
            best = row.get(j + 1, far) + INSERT if j < m and target[j] != "s" else far
            if i < n:
                best = min(best, below.get(j, far) + DELETE)
                if j < m:
                    best = min(best, below.get(j + 1, far) + _match(codes[i], target[j], far))
            row[j] = min(best, far)
    if cost[0].get(0, far) > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        here = cost[i][j]
        if i < n and cost[i + 1].get(j, far) + DELETE == here:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and cost[i].get(j + 1, far) + INSERT == here:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if codes[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


def _match(code: str, wanted: str, far: int) -> int:
    if code == "-":
        return far
    short = CUT_SHORT if code.isupper() else 0
    if code.lower() == wanted:
        return short
    return far if wanted == "s" else REROLE + short


def _targets(state: str, length: int) -> list[str]:
    """The strings of ``length`` turns that may follow ``state``."""
    pair = AFTER[state]
    plain = (pair * (length // 2 + 1))[:length]
    return [plain, "s" + plain[: length - 1]] if state == "" and length else [plain]


@lru_cache(maxsize=1 << 16)
def segment_table(codes: str, states: tuple[str, ...]) -> dict[tuple[str, str], tuple[int, str]]:
    """(cost, audit) of the best edits of a segment, for each of ``states`` before it and each state after it."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    stay = len(codes) - codes.count("-")
    for state in states:
        # every turn deleted and the shortest string put in is always possible: the first incumbent
        first = DELETE * len(codes) + 3 * INSERT
        for length in sorted(range(len(codes) + first // INSERT + 1), key=lambda k: abs(k - stay)):
            for target in _targets(state, length):
                key = state, target[-1:] or state
                limit = best[key][0] if key in best else first
                if DELETE * (len(codes) - stay) + _gap_cost(length - stay) > limit:
                    continue
                found = align(codes, target, limit)
                if found and (key not in best or found < best[key]):
                    best[key] = found
    return best


def join_tables(left: dict, right: dict) -> dict:
    """The table of two neighbouring segments taken as one."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for (enter, middle), (cost, audit) in left.items():
        for (again, leave), (more, rest) in right.items():
            if again == middle:
                found = cost + more, audit + rest
                if (enter, leave) not in best or found < best[enter, leave]:
                    best[enter, leave] = found
    return best


def _merge(tables: list[dict]) -> dict:
    while len(tables) > 1:
        tables = [reduce(join_tables, tables[i:i + 2]) for i in range(0, len(tables), 2)]
    return tables[0]


def apply_audit(audit: str, initials: str) -> list[tuple[int, str | None]]:
    """For each turn of the repaired conversation: how many original turns lie before it, and its new role.

    The role is None where the turn stays as it is.
    """
    out, at, last = [], 0, ""
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        last = initials[at] if edit == "K" else AFTER[last][0]
        out.append((at, None if edit == "K" else NAMES[last]))
        at += edit != "I"
    return out


_SEGMENT = ("conv array<long>, segment long, places array<long>, initials string, "
            "ways array<struct<enter: string, leave: string, cost: long, audit: string>>")


def _align_segments(batches):
    for batch in batches:
        ways = []
        for segment, codes in zip(batch.column("segment").to_pylist(), batch.column("codes").to_pylist()):
            table = segment_table(codes, ("",) if segment == 0 else tuple(AFTER))
            ways.append([{"enter": e, "leave": q, "cost": c, "audit": a} for (e, q), (c, a) in table.items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in ("conv", "segment", "places", "initials")]
            + [pa.array(ways, pa.list_(pa.struct([("enter", pa.string()), ("leave", pa.string()), ("cost", pa.int64()),
                                                  ("audit", pa.string())])))],
            names=["conv", "segment", "places", "initials", "ways"])


def _settle(batches):
    """The cheapest way through all segments of a conversation, as its audit and the turns that result."""
    step = pa.struct([("place", pa.int64()), ("part", pa.int64()), ("inserted", pa.bool_()), ("role", pa.string())])
    for batch in batches:
        costs, audits, illegal, steps = [], [], [], []
        for segments in batch.column("segments").to_pylist():
            places = [p for s in segments for p in s["places"]]
            initials = "".join(s["initials"] for s in segments)
            table = _merge([{(w["enter"], w["leave"]): (w["cost"], w["audit"]) for w in s["ways"]} for s in segments])
            cost, audit = min(found for (enter, leave), found in table.items() if enter == "" and leave in ("", "a"))
            costs.append(cost)
            audits.append(audit)
            illegal.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))))
            edits = [e for e in audit if e != "D"]
            steps.append([{"place": places[min(at, len(places) - 1)], "part": number, "inserted": edit == "I", "role": role}
                          for number, ((at, role), edit) in enumerate(zip(apply_audit(audit, initials), edits))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
             pa.array(illegal, pa.int64()), pa.array(steps, pa.list_(step))],
            names=["conv", "cost", "audit", "illegal", "steps"])


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Audit every conversation and return its repaired turns.

    The first table has one row per conversation: ``gaps`` in its turn numbers,
    the turns whose first fault is ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (no . ! or ? at the end), ``illegal`` neighbours,
    and the ``cost`` and ``audit`` of the cheapest edits: K keeps a turn, R
    gives it another role (2), D deletes it (3, required for the blank and
    the duplicate), I inserts an empty turn (2); a truncated turn that stays costs 1.

    The second has the repaired turns: ``part`` numbers a conversation's turns
    from 0, ``role`` and ``text`` are theirs.

    Turns are taken by number, those without one first, then by role and text,
    so equal rows in any order give the same result. NULL roles and texts
    count as empty. Rows with a NULL conversation form one conversation. Other
    columns are ignored; an empty table gives two empty tables.
    """
    scratch = Scratch(rows.sparkSession, "conversations")
    # an id is held in an array, so that NULL joins with NULL
    plain = rows.select(F.array(F.col(conv_col).cast("long")).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = ["conv", "turn", "role", "text"]
    # ranges of the whole order: a long conversation lies in several tasks, and places grow along it
    ordered = scratch.save(plain.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("place", F.monotonically_increasing_id()), "ordered")
    said = F.rtrim("text", F.lit(BLANKS))
    marks = ordered.select("conv", "turn", "place", F.left("role", F.lit(1)).alias("initial"), "role", F.md5("text").alias("print"),
                           (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"))
    first = marks.groupBy("conv", "role", "print").agg(F.min("place").alias("first"))
    span = marks.groupBy("conv").agg(F.min("place").alias("start"), F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(F.col("open"), "truncated"))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("known"))
            .otherwise(F.col("known")))
    turns = (marks.join(first, ["conv", "role", "print"]).join(span.select("conv", "start"), "conv")
             .withColumns({"known": known, "fault": fault}).withColumn("code", code)
             .withColumn("segment", F.floor((F.col("place") - F.col("start")) / SEGMENT).cast("long")))
    listed = F.array_sort(F.collect_list(F.struct("place", "code", "known")))
    segments = (turns.groupBy("conv", "segment")
                .agg(listed.alias("t"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
                .select("conv", "segment", "blank", "duplicate", "truncated", F.col("t.place").alias("places"),
                        F.array_join("t.code", "").alias("codes"), F.array_join("t.known", "").alias("initials")))
    segments = scratch.save(segments, "segments")
    faults = segments.groupBy("conv").agg(*[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    aligned = segments.select("conv", "segment", "places", "initials", "codes").mapInArrow(_align_segments, _SEGMENT)
    whole = aligned.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("segment", "places", "initials", "ways"))).alias("segments"))
    settled = scratch.save(whole.mapInArrow(
        _settle, "conv array<long>, cost long, audit string, illegal long, "
                 "steps array<struct<place: long, part: long, inserted: boolean, role: string>>"), "settled")
    audits = (settled.join(span, "conv").join(faults, "conv")
              .select(F.col("conv")[0].alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    steps = settled.select("conv", F.inline("steps")).withColumnRenamed("role", "given")
    repaired = steps.join(ordered.select("place", "role", "text"), "place").select(
        F.col("conv")[0].alias(conv_col), "part", F.coalesce("given", "role").alias(role_col),
        F.when(F.col("inserted"), "").otherwise(F.col("text")).alias(text_col))
    return audits, repaired


def _digest(batches):
    """SHA-256 of each run of equal ids, read as a stream: a hash has no parts that could be taken apart."""
    conv, state = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            line = f"{role}:{text}".encode()
            if state is not None and key == conv:
                state.update(b"\n" + line)
                continue
            if state is not None:
                done.append((conv[0], state.hexdigest()))
            conv, state = key, hashlib.sha256(line)
        yield _digests(done)
    if state is not None:
        yield _digests([(conv[0], state.hexdigest())])


def _digests(done):
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())],
                                      names=["conv", "sha256"])


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``sha256`` of the ``role:text`` lines of each repaired conversation, joined by newlines."""
    rows = repaired.select(F.array(conv_col).alias("conv"), "role", "text", "part")
    return (rows.repartition("conv").sortWithinPartitions("conv", "part").select("conv", "role", "text")
            .mapInArrow(_digest, "conv long, sha256 string").withColumnRenamed("conv", conv_col))
