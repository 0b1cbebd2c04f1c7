"""Vector search, filter interactions and conversation repair against brute force, odd rows included. All rows are made up."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import frame, odd_rows, words
from vercat.llm import conversation_repair, filter_audit, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE", 16)
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 0.1)]) for _ in range(9)], "clash") for i in range(90)]
    rows += [(100 + i, rows[10][1], None) for i in range(12)]  # ties
    rows += [(200, None, ""), (205, [], ""), (210, [0.1, None], ""), (215, [math.nan], ""), (220, [math.inf], ""), (225, [0.5], ""), (230, [1e300, -1e300], ""),
             (None, [0.1], ""), (240, [0.3, 0.2], ""), (240, [0.3, 0.2], "")]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for r in vector_search.top_matches(data.repartition(3), F.col("vec_id") % 5 == 0, k=7).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    usable = [(i, [max(-1 << 27, min(1 << 27, math.floor(64 * x))) for x in v]) for i, v, _ in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = {}
    for q, v in usable:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)[:7]
            expected[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert {q: sorted(r) for q, r in found.items()} == expected and len(expected) > 20
    assert vector_search.top_matches(data.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert vector_search.top_matches(data.where("vec_id = 5"), F.col("vec_id") % 5 == 0).count() == 0


def plain_audit(rows: list[tuple], marks: dict) -> dict:
    least, docs = {}, defaultdict(list)
    for i, text, *_ in rows:
        key = math.inf if i is None else i
        least[text or ""] = min(least.get(text or "", math.inf), key)
    for i, text, _, source, *_ in rows:
        text, own = text or "", WORD.findall(text or "")
        fails = {"A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": (math.inf if i is None else i) > least[text]}
        docs[source or ""].append(({k for k, v in fails.items() if v}, *marks.get(i, (0, 0))))
    out = {}
    for part, own in docs.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order):
                gone, after = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removals[f] += len(gone)
                out[part, "".join(order), step + 1] = [len(after), len(gone), sum(f in d[0] for d in own) - len(gone), sum(d[0] == {f} for d in own),
                                                       sum(d[1] for d in gone), sum(d[2] for d in gone)]
                left = after
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                out[part, "".join(order), step + 1].append(removals[f])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_interactions_equal_replayed_orders(spark):
    rng = random.Random(4)
    rows = odd_rows()
    for i in range(150):
        text = words(rng.randrange(60), rng.choice([20, 55, 70]))
        text = text.upper() if rng.random() < 0.2 else text + " $" if rng.random() < 0.2 else " ".join(text.split()[:12] * 6) if rng.random() < 0.3 else text
        rows.append((30 + i, text, "en", rng.choice("ab"), 1, "", 1, ""))
    marks = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 180, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1), (999, 1, 1), (31, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audited_documents(frame(spark, rows), labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows, marks)
    assert len(found) == 600 * len({r[3] or "" for r in rows})
    assert filter_audit.audited_documents(frame(spark, []), labels).count() == 0


def plain_repair(rows: list[tuple[str, str]], turns: list) -> tuple:
    """By trying all edits in order of cost, then of initials."""
    seen, faults, doomed, cut = set(), Counter(), [], []
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        doomed.append(fault in ("blank", "duplicate"))
        cut.append(5 * (fault == "truncated"))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        # What may follow depends on whether the roles are empty, and on the last one.
        if (i, roles[-1:]) in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role[0], lines + (f"{role}:",)))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, lines))
            if not doomed[i]:
                heapq.heappush(queue, (cost + cut[i], audit + "K", i + 1, roles + (role[:1] or "?"), lines + (f"{role}:{text}",)))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + cut[i], audit + "R", i + 1, roles + new[0], lines + (f"{new}:{text}",)))
    known = [t for t in turns if t is not None]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_cheapest_repair_equals_search_in_order_of_cost(spark):
    rng = random.Random(5)
    rows = [(None, 1, "user", "No id."), (900, None, None, None), (901, None, "user", "Only one."), (902, 1, "system", "Be kind."), (903, 1, "", "No role.")]
    for conv in range(250):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = rng.choice([f"Words {rng.randrange(5)}."] * 4 + ["Cut off", " \n", "", None, "Really?!", "\x1c"])
            rows.append((conv, rng.choice([turn] * 9 + [turn + 3, None]), role, text))
    data = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    gone = spark.createDataFrame([(5,), (5000,), (5000,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repaired_conversations(data.repartition(5), gone).collect()}
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text, turn))
    expected = {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    for conv, own in groups.items():
        own.sort(key=lambda r: r[:4])
        expected[conv] = plain_repair([r[2:4] for r in own], [r[4] for r in own])
    assert found == expected
    assert conversation_repair.repaired_conversations(data.limit(0)).count() == 0


@pytest.mark.parametrize("roles", ["uuuuuuuuua", "sua", "tsuau", "aaaau"])
def test_long_conversations_take_linear_work(roles):
    codes = bytes(conversation_repair.ROLES.get(r, conversation_repair.OTHER) for r in roles) * 20_000
    audit, cost = conversation_repair.cheapest_edits(codes)
    assert len(audit.replace("I", "")) == len(codes) and 0 < cost < 2 * len(codes)
