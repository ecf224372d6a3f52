"""Repairs against all possible edits of short conversations, and against a plain search on long ones."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from quarry.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, edits string"
SOLID = re.compile(r"[^\x20\x09-\x0D]")


def faults(rows):
    """First fault of each (turn, role, text) in order."""
    seen, out = set(), []
    for _, role, text in rows:
        solid = SOLID.findall(text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def choices(role, fault):
    """Edits of one turn: letter, cost and initial of the role that stays."""
    yield "D", 4, ""
    if fault in ("", "truncated"):
        extra = 3 * (fault == "truncated")
        yield from (("K", extra, role[:1] or "-"), ("R", 3 + extra, "u"), ("R", 3 + extra, "a"))


def cheapest_of_all(rows, limit=3):
    """Try every edit of every turn with up to ``limit`` insertions in each gap."""
    gaps = [(("I" * n), 3 * n, "".join(r)) for n in range(limit + 1) for r in itertools.product("ua", repeat=n)]
    ways = {("", 0, "")}
    sound = re.compile(r"(s?(ua)+)?$")
    begun = re.compile(r"(s|s?(ua)*u?)$")
    steps = [step for (_, role, _), fault in zip(rows, faults(rows), strict=True) for step in (gaps, list(choices(role, fault)))] + [gaps]
    for step in steps:
        ways = {(a + x, b + y, c + z) for a, b, c in ways for x, y, z in step if b + y <= 4 * len(rows) and begun.match(c + z)}
    return min((cost, edits) for edits, cost, roles in ways if sound.match(roles))


def cheapest(rows):
    """The same turn by turn: of all edits that leave the same roles expected next, only the best go on."""
    ways = {"start": (0, "")}
    after = {("start", "s"): "s", ("start", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    def insert(ways):
        for _ in range(2):
            more = [(after[k, r], (c + 3, e + "I")) for k, (c, e) in ways.items() for r in "ua" if (k, r) in after]
            for k, way in more:
                ways[k] = min(ways.get(k, way), way)
        return ways

    for (_, role, _), fault in zip(rows, faults(rows), strict=True):
        new = {}
        for (k, (c, e)), (letter, cost, stays) in itertools.product(insert(ways).items(), list(choices(role, fault))):
            to = after.get((k, stays)) if stays else k
            if to:
                new[to] = min(new.get(to, (c + cost, e + letter)), (c + cost, e + letter))
        ways = new
    return min(way for k, way in insert(ways).items() if k in ("start", "a"))


def report_of(rows, search):
    found = faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    cost, edits = search(rows)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, edits)


def repaired(rows, edits):
    """Role and text of each turn after the edits."""
    out, rest = [], iter(rows)
    for letter in edits:
        _, role, text = (None, None, "") if letter == "I" else next(rest)
        if letter != "D":
            expected = "assistant" if out and out[-1][0].startswith("u") else "user"
            out.append((role if letter == "K" else expected, text))
    return out


def made_up(seed, length):
    """Turns made up for the test: roles in any order, repeats, blanks and texts that stop early."""
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Sure. \n"] + [f"Line {k}." for k in range(length)]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(k + pick.randrange(2) * (k > 2), pick.choice(roles), pick.choice(texts)) for k in range(0, 2 * length, 2)]


def check(spark, conversations, search):
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    report = repair.repair_report(turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {c: report_of(t, search) for c, t in conversations.items()}
    want = {c: repaired(t, found[c][-1]) for c, t in conversations.items()}
    written = {c: [] for c in conversations}
    for r in sorted(repair.repaired_turns(turns, report).collect(), key=lambda r: r.turn):
        assert r.turn == len(written[r.conv_id])
        written[r.conv_id].append((r.role, r.text))
    assert written == want
    digest = lambda t: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in t).encode()).hexdigest()
    assert {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, report).collect()} == {c: digest(t) for c, t in want.items()}


def test_short_conversations_equal_a_search_of_all_edits(spark):
    check(spark, {c: made_up(c, 1 + c % 4) for c in range(150)}, cheapest_of_all)


def test_long_conversations_that_lie_on_many_tasks(spark):
    conversations = {c: made_up(c, n) for c, n in enumerate([900, 3, 400, 1, 250])} | {None: made_up(99, 40)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, conversations, cheapest)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_nulls_repeats_and_empty_tables(spark):
    check(spark, {1: [(None, " ", " "), (None, "user", "Hi."), (None, "user", "Hi."), (4, "user", "Hi.")], 2: [(7, "assistant", "Yes.")] * 3}, cheapest_of_all)
    blank = spark.createDataFrame([(3, None, None, None, "x")], SCHEMA)
    assert [tuple(r) for r in repair.repair_report(blank).collect()] == [(3, 0, 1, 0, 0, 0, 4, "D")]
    none = blank.limit(0)
    assert repair.repaired_turns(none, repair.repair_report(none)).count() == 0


@pytest.mark.parametrize("uses", [2, 5, 10**9])
def test_rules_change_no_result(uses):
    symbols = np.random.default_rng(5).choice([0, 1, 3, 3, 3, 5, 5, 5, 6, 7], 4000)
    starts = np.arange(0, 4000, 40)
    rules, plain = repair.Rules(symbols, starts, uses), repair.Rules(symbols, starts, 10**9)
    assert (len(rules.matrices) > 20) == (uses < 100)
    assert all(repair.finished(rules.through(k, 0)) == repair.finished(plain.through(k, 0)) for k in range(100))
