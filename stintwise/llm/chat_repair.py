"""Chat transcripts with legal role order, repaired at least cost and rendered.

A legal chat is an optional system turn, then user and assistant turns in alternation, ending
with the assistant.  Each turn of a transcript can keep its role, take another, or join the turn
before it, and empty turns can be put in; dynamic programming over the states of that
automaton finds the cheapest combination.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import share
from stintwise.operators.ordinal import checkpointed
from stintwise.sources.tables import read_table

#: States name the turn that is open: none yet, system, user or assistant.
ROLES = ("", "system", "user", "assistant")
#: Turns that may follow each state.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Cost of joining the turn before, of putting in an empty turn, and of another role; unknown roles are cheap to name.
#: Whole numbers, so that equal costs compare as equal.
MERGE, INSERT, RELABEL, NAME = 10, 16, 25, 5
#: Turns that are decided together.
CHUNK = 2_000


def _steps() -> list[tuple[int, int, int, tuple[int, ...]]]:
    """(from state, to state, merges, empty turns put in between) for one given turn; at most two turns are put in."""
    steps = [(s, s, 1, ()) for s in (1, 2, 3)]
    paths = [(s, ()) for s in FOLLOWS]
    for _ in range(3):
        paths, before = [], paths
        for s, between in before:
            for t in FOLLOWS[between[-1] if between else s]:
                steps.append((s, t, 0, between))
                paths.append((s, (*between, t)))
    return steps


STEPS = _steps()


def _moves() -> list[list[tuple[int, int, int]]]:
    """For each state the cheapest step into it from every other: (from state, cost, place in STEPS), by place."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for k, (s, t, merged, between) in enumerate(STEPS):
        best[s, t] = min(best.get((s, t), (math.inf, k)), (MERGE * merged + INSERT * len(between), k))
    return [sorted(((s, c, k) for (s, to), (c, k) in best.items() if to == t), key=lambda m: m[2]) for t in range(len(ROLES))]


MOVES = _moves()


def role_costs(role: str | None) -> list[float]:
    """Cost of reading a turn as each state's role."""
    known = (role or "").strip().lower()
    return [math.inf] + [0 if known == r else RELABEL if known in ROLES[1:] else NAME for r in ROLES[1:]]


def forward(roles: list[str | None], start: list[float]) -> tuple[list[float], list[list[int]]]:
    """Least cost of each state after the turns, and the step taken into it at each turn; ties take the first step."""
    cost, taken, known = start, [], {r: role_costs(r) for r in set(roles)}
    for role in roles:
        own, after, by = known[role], [math.inf] * 4, [-1] * 4
        for t in (1, 2, 3):
            least = math.inf
            for s, c, k in MOVES[t]:
                if cost[s] + c < least:
                    least, by[t] = cost[s] + c, k
            after[t] = least + own[t]
        cost = after
        taken.append(by)
    return cost, taken


def _at(state: int) -> list[float]:
    return [0 if s == state else math.inf for s in range(4)]


def _cheapest_end(cost: list[float]) -> int:
    """The last state, given what is then still missing: a question and its answer, an answer, or nothing."""
    return min(range(4), key=lambda s: cost[s] + INSERT * (2, 2, 1, 0)[s])


def repaired(roles: list[str | None], start: int = 0, end: int | None = None) -> list[tuple[int, int, tuple[int, ...]]]:
    """The cheapest (role, merged, turns put in before) of each turn from state ``start`` to ``end``, by default the best."""
    cost, taken = forward(roles, _at(start))
    end, out = _cheapest_end(cost) if end is None else end, []
    for by in reversed(taken):
        s, t, merged, between = STEPS[by[end]]
        out.append((t, merged, between))
        end = s
    return out[::-1]


def _runs(chats: list) -> list[tuple[int, int]]:
    """First and past-last row of each chat in sorted rows."""
    cuts = [i for i in range(1, len(chats)) if chats[i] != chats[i - 1]]
    return list(zip([0, *cuts], [*cuts, len(chats)]))


def _open(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


def repair_chats(turns: DataFrame, *, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per given turn, in repaired form; a chat's ``rendered`` pieces joined in order of ``position`` are its text.

    Columns: ``chat``, position, ``turn``, role (repaired), action (keep, name, relabel or merge),
    inserted (empty turns put in before it) and rendered.  A missing answer at the end of a chat is
    put in by its last piece.  Turns go by ``turn`` (nulls first), then role and text, so repeated
    turns stay and are merged.  A null chat is one of its own; a null text is an empty turn; a role
    that is null or unknown is named by its place.

    Turns are spread by range and decided in chunks, which hold many short chats or a part of a long
    one.  A chat that may go on in another chunk yields its part's least cost between any two
    states; only these small tables meet per chat and say in which states its parts begin and end.
    """
    cols = [F.col(chat).alias("chat"), F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text")]
    order = ["chat", "turn", "role", "text"]
    share(turns)
    spread = turns.select(*cols).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = dict(spread.dtypes)["chat"]
    place = F.monotonically_increasing_id()
    rows = checkpointed(spread.withColumn("place", place).withColumn("chunk", F.floor(F.col("place") / CHUNK)))

    def summarise(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        roles, runs = rows["role"].to_pylist(), _runs(rows["chat"].to_pylist())
        edge = sorted({runs[0], runs[-1]})
        costs = [[c for s in range(4) for c in forward(roles[a:b], _at(s))[0]] for a, b in edge]
        own = rows.select(["chat", "chunk"]).take([a for a, _ in edge])
        return own.append_column("costs", pa.array(costs, pa.list_(pa.float64())))

    def choose(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("chunk")
        cost, back = _at(0), []
        for table in parts["costs"].to_pylist():
            total = [[cost[s] + table[4 * s + t] for s in range(4)] for t in range(4)]
            back.append([row.index(min(row)) for row in total])
            cost = [min(row) for row in total]
        states = [_cheapest_end(cost)]
        for by in reversed(back):
            states.append(by[states[-1]])
        states.reverse()
        last = [False] * (len(back) - 1) + [True]
        fields = {"start": pa.array(states[:-1], pa.int32()), "end": pa.array(states[1:], pa.int32()), "last": pa.array(last)}
        return pa.table({"chat": parts["chat"], "chunk": parts["chunk"], **fields})

    def render(rows: pa.Table, parts: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        given, words, chats = (rows[c].to_pylist() for c in ("role", "text", "chat"))
        fixed = {p["chat"]: (p["start"], p["end"], p["last"]) for p in parts.to_pylist()}
        roles, actions, inserted, pieces = [], [], [], []
        for a, b in _runs(chats):
            start, end, last = fixed.get(chats[a], (0, None, True))
            for (t, merged, between), role, body in zip(repaired(given[a:b], start, end), given[a:b], words[a:b]):
                known = (role or "").strip().lower()
                roles.append(ROLES[t])
                actions.append("merge" if merged else "keep" if known == ROLES[t] else "relabel" if known in ROLES[1:] else "name")
                inserted.append(len(between))
                pieces.append("".join(_open(s) + "\n" for s in between) + ("" if merged else _open(t)) + (body or "") + "\n")
            if last:
                pieces[-1] += "".join(_open(s) + "\n" for s in range(ROLES.index(roles[-1]) + 1, 4))
        made = {"role": pa.array(roles, pa.string()), "action": pa.array(actions, pa.string()), "inserted": pa.array(inserted, pa.int32()), "rendered": pa.array(pieces, pa.string())}
        return pa.table({"chat": rows["chat"], "position": rows["place"], "turn": rows["turn"], **made})

    parts = rows.select("chat", "chunk", "place", "role").groupBy("chunk").applyInArrow(summarise, f"chat {kind}, chunk long, costs array<double>")
    chosen = parts.groupBy("chat").applyInArrow(choose, f"chat {kind}, chunk long, start int, end int, last boolean")
    out = rows.groupBy("chunk").cogroup(chosen.groupBy("chunk")).applyInArrow(
        render, f"chat {kind}, position long, turn long, role string, action string, inserted int, rendered string"
    )
    return out.withColumnRenamed("chat", chat)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the conversations table with its repaired role and its piece of the rendered chat."""
    return repair_chats(read_table(spark, data_dir, "conversations"))
