"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from marketlake.llm.conversations import conversation_digests, join_tables, repair_conversations, segment_table

BLANKS = " \t\n\x0b\f\r"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(codes):
    """Least (cost, audit) by relaxing every edit from every state, turn by turn."""
    best = {"": (0, "")}
    for code in [*codes, None]:
        for _ in range(3):
            for (before, after) in list(STEPS):
                if before in best and after != "s":
                    found = best[before][0] + 2, best[before][1] + "I"
                    if after not in best or found < best[after]:
                        best[after] = found
        if code is None:
            break
        new = {}
        for state, (cost, audit) in best.items():
            options = [(state, 3, "D")]
            if code != "-":
                for (before, after) in STEPS:
                    if before == state and (after == code.lower() or after != "s"):
                        kept = after == code.lower()
                        options.append((after, (0 if kept else 2) + code.isupper(), "K" if kept else "R"))
            for after, more, edit in options:
                found = cost + more, audit + edit
                if after not in new or found < new[after]:
                    new[after] = found
        best = new
    return min(best[s] for s in ("", "a") if s in best)


def test_alignment_finds_the_cheapest_edits_and_the_least_audit():
    random.seed(4)
    for _ in range(400):
        codes = "".join(random.choices("uaUAsSx-X", (8, 8, 2, 2, 2, 1, 1, 2, 1), k=random.randrange(1, 10)))
        table = segment_table(codes, ("",))
        assert min(found for (_, leave), found in table.items() if leave in ("", "a")) == cheapest(codes), codes


def test_segments_joined_equal_the_whole():
    random.seed(5)
    for _ in range(60):
        codes = "".join(random.choices("uaUs-x", k=9))
        cut = random.randrange(1, 9)
        parts = segment_table(codes[:cut], ("",)), segment_table(codes[cut:], ("", "s", "u", "a"))
        joined, whole = join_tables(*parts), segment_table(codes, ("",))
        assert {k: v for k, v in joined.items() if k[1] in ("", "a")} == {k: v for k, v in whole.items() if k[1] in ("", "a")}


def expected(rows):
    """Audit and digest of one conversation's rows in order."""
    seen, codes, faults, roles = set(), "", defaultdict(int), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        fault = ("blank" if not text.strip(BLANKS) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(BLANKS)[-1] not in ".!?" else "")
        seen.add((role, text))
        faults[fault] += 1
        roles.append(role)
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
    cost, audit = cheapest(codes)
    lines, at, last = [], 0, ""
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        last = codes[at].lower() if edit == "K" else "a" if last == "u" else "u"
        role = rows[at][1] if edit == "K" else {"u": "user", "a": "assistant"}[last]
        lines.append(f"{role}:{'' if edit == 'I' else rows[at][2]}")
        at += edit != "I"
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_against_plain_python(spark):
    random.seed(6)
    rows = []
    for conv in [None, *range(80), 999]:
        for turn in range(150 if conv == 999 else random.randrange(1, 9)):
            role = random.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None])
            text = random.choice(["Yes.", "No!", "é? ", "and then", " \t", "", None, "Why? ", "long " * 400 + "."])
            turn = None if random.random() < 0.05 else turn * (1 + (turn > 4))
            rows += [(conv, turn, role, text, "extra")] * (1 + (random.random() < 0.1))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(7)
    audits, repaired = repair_conversations(table)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in audits.collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn, role, text))
    want = {conv: expected(sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")))
            for conv, turns in by_conv.items()}
    assert got == want


def test_no_conversations(spark):
    audits, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == repaired.count() == conversation_digests(repaired).count() == 0
