"""Conversations repaired with the cheapest edits, found by iterative-deepening A*."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from struct import Struct
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
LEGAL_NEIGHBOURS = frozenset(("su", "ua", "au"))

#: What a row offers the search: its role (user, assistant, system, any other) and its fault.
ROLES = {"u": 0, "a": 1, "s": 2}
OTHER = 3
SOUND, TRUNCATED, DOOMED = 0, 4, 8  # blank and duplicate rows are doomed: they must be deleted
END = 12

#: Where a repaired conversation stands: nothing yet, after a system, user or assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DONE = (START, AFTER_ASSISTANT)
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5


def _edits(code: int, state: int) -> tuple[tuple[str, int, int, int], ...]:
    """``(initial, cost, rows used, next state)`` of every edit open to a row in a state, in ASCII order.

    The state fixes the only role that a changed or new turn can take. Giving a
    turn the role that it has is no edit.
    """
    wanted, then = (1, AFTER_ASSISTANT) if state == AFTER_USER else (0, AFTER_USER)
    out = [] if code == END else [("D", DELETE, 1, state)]
    out.append(("I", INSERT, 0, then))
    if code < DOOMED:
        role, fault = code & 3, CUT if code & TRUNCATED else 0
        if role == wanted:
            out.append(("K", KEEP + fault, 1, then))
        else:
            if role == ROLES["s"] and state == START:
                out.append(("K", KEEP + fault, 1, AFTER_SYSTEM))
            out.append(("R", REROLE + fault, 1, then))
    return tuple(out)


EDITS = [[_edits(code, state) for state in range(4)] for code in range(END + 1)]


def estimates(codes: bytes) -> list[bytearray | memoryview]:
    """A lower bound for the cost of repairing the rows from each position on, by state.

    The bound comes from a smaller puzzle that doesn't tell a system turn from
    an assistant turn before the next one: it only errs where a conversation
    would end after its system turn. It is so close that the search hardly
    leaves the best path, however long the conversation.
    """
    merged = (0, 1, 2, 1)
    rest = [memoryview(bytearray(8 * (len(codes) + 1))).cast("q") for _ in range(3)]
    after = (0, 0, INSERT)
    for k, row in enumerate(rest):
        row[len(codes)] = after[k]
    for i in range(len(codes) - 1, -1, -1):
        own = [min(cost + after[merged[then]] for _, cost, used, then in EDITS[codes[i]][state] if used)
               for state in (START, AFTER_ASSISTANT, AFTER_USER)]
        after = tuple(min(own[k], INSERT + own[2 if k < 2 else 1]) for k in range(3))
        for k, row in enumerate(rest):
            row[i] = after[k]
    return [rest[k] for k in merged]


def cheapest_edits(codes: bytes) -> tuple[str, int]:
    """The cheapest edits' initials, the least in ASCII order among equals, and their cost.

    Iterative-deepening A*: a depth-first search tries edits in ASCII order and
    turns back where cost and estimate pass the bound; the bound then rises to
    the least sum that was turned down. ``failed`` keeps, per position and
    state, the largest budget that led nowhere. Costs never sink below the
    bound, so the first path to the end is the answer. Only initials
    and states of the path are kept, two bytes an edit.
    """
    guess, size, failed = estimates(codes), len(codes), {}
    bound = guess[START][0]
    while True:
        audit, states = bytearray(), bytearray([START])
        i = spent = 0
        last, turned_down = 0, None
        while True:
            state = states[-1]
            if i == size and state in DONE and not last:
                return audit.decode(), spent
            for initial, cost, used, then in EDITS[codes[i] if i < size else END][state]:
                if ord(initial) <= last:
                    continue
                total = spent + cost + guess[then][i + used]
                if total > bound:
                    turned_down = total if turned_down is None else min(total, turned_down)
                elif failed.get((i + used, then), -1) < bound - spent - cost:
                    audit.append(ord(initial))
                    states.append(then)
                    i, spent, last = i + used, spent + cost, 0
                    break
            else:
                failed[i, state] = max(failed.get((i, state), -1), bound - spent)
                if not audit:
                    break
                last = audit.pop()
                states.pop()
                i -= last != ord("I")
                spent -= next(c for e, c, _, _ in EDITS[codes[i] if i < size else END][states[-1]] if ord(e) == last)
        bound = turned_down


class Conversation:
    """One conversation's rows, taken in order: counts, a code per row, and the texts that may stay."""

    sizes = Struct("<qq")

    def __init__(self):
        self.codes, self.seen, self.turns = bytearray(), set(), [None, None, 0]
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.before = None
        self.texts = SpooledTemporaryFile(1 << 22)  # a task's own scratch; long conversations leave memory

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            low, high, distinct = self.turns
            self.turns = [turn if low is None else low, turn, distinct + (turn != high)]
        initial = role[:1]
        if self.before is not None and self.before + initial not in LEGAL_NEIGHBOURS:
            self.counts["illegal"] += 1
        self.before = initial
        bare, raw = text.strip(SPACE), (role.encode("utf-8", "surrogatepass"), text.encode("utf-8", "surrogatepass"))
        head = self.sizes.pack(len(raw[0]), len(raw[1]))
        print_ = hashlib.blake2b(head + raw[0] + raw[1], digest_size=16).digest()
        fault = "blank" if not bare else "duplicate" if print_ in self.seen else "truncated" if bare[-1] not in ".!?" else None
        self.seen.add(print_)
        if fault:
            self.counts[fault] += 1
        self.codes.append(ROLES.get(initial, OTHER) + {None: SOUND, "truncated": TRUNCATED}.get(fault, DOOMED))
        if self.codes[-1] < DOOMED:
            self.texts.write(head + raw[0] + raw[1])

    def report(self) -> dict:
        audit, cost = cheapest_edits(bytes(self.codes))
        low, high, distinct = self.turns
        return {"gaps": 0 if low is None else high - low + 1 - distinct, **self.counts, "cost": cost, "audit": audit,
                "repaired_sha256": self._digest(audit)}

    def _digest(self, audit: str) -> str:
        """SHA-256 of the repaired ``role:text`` lines."""
        self.texts.seek(0)
        out, i, state, first = hashlib.sha256(), 0, START, True
        for edit in audit:
            code = self.codes[i] if i < len(self.codes) else END
            own = None
            if edit != "I":
                i += 1
                if code < DOOMED:
                    sizes = self.sizes.unpack(self.texts.read(self.sizes.size))
                    own = [self.texts.read(n) for n in sizes]
            if edit == "D":
                continue
            role = own[0] if edit == "K" else b"assistant" if state == AFTER_USER else b"user"
            out.update((b"" if first else b"\n") + role + b":" + (own[1] if own else b""))
            first = False
            state = next(then for e, _, _, then in EDITS[code][state] if e == edit)
        return out.hexdigest()


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report per conversation from rows sorted by conversation and turn."""
    names = [c.split()[0] for c in REPORT.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in REPORT.split(", ")]
    current, one, done = None, None, []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in done], t) for n, t in zip(names, types)], names)

    for b in batches:
        for conv, turn, role, text, present in zip(*[c.to_pylist() for c in b.columns]):
            if one is None or conv != current:
                if one is not None:
                    done.append({"conv_id": current, **one.report()})
                current, one = conv, Conversation()
            if present:
                one.add(turn, role, text)
        if len(done) >= 1000:
            yield packed()
            done = []
    if one is not None:
        done.append({"conv_id": current, **one.report()})
    if done:
        yield packed()


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    A repaired conversation is empty, or an optional system turn and then user
    and assistant in turn. Blank and duplicate turns must go; a truncated one
    (its last character ends no sentence) costs more to keep. Edits cost 0 to
    keep a turn, 1 to give it another role, 2 to delete it and 5 to insert an
    empty one. ``audit`` lists them by their initials D, I, K, R, and
    ``repaired_sha256`` is the hash of the result's ``role:text`` lines.

    Turns are taken by number, null first; those of one number by role and
    text. A null role or text counts as one space, and only the first letter
    of a role matters. Rows without ``conv_id`` are one conversation.
    ``conversations`` names ids to report even if no turn is left: they get
    zeros and the hash of nothing. An empty table gives no rows. Extra columns are ignored.

    Rows are sorted by conversation, not gathered: a task reads them one by
    one and keeps a byte and a hash per turn, and long texts on its own disk. The hash
    of a conversation has to see its texts in order, so one task reads them all.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")], F.lit(True).alias("present"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("present")).distinct(),
                                allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(_repaired, REPORT))
