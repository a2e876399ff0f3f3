"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

Whole conversations have the role initials ``(s?(ua)+)?``.  The cheapest edits that lead there are a
shortest path through the four states of that pattern, so a turn is a min-plus matrix of 4 x 4 costs,
each with its audit: the edits taken, as a rope.  Conversations have few kinds of turns and repeat each other.
A grammar is therefore learned by Re-Pair, which names the most frequent pairs of neighbours again and
again; each name gets its matrix once, and all conversations share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import SPACE_CHARS, written
from tessera.llm.conversations import order_keys, turn_rows

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States of the pattern: nothing yet, after a system turn, after a user's, after an assistant's.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
WANTED = "uuau"
ENDINGS = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]
ROLES = {"u": "user", "a": "assistant"}
# Turns whose symbols form one row, rounds and rules per round of the grammar.
BLOCK = 512
ROUNDS, RULES = 6, 12
FIRST_NAME = 0xE000
REMEMBERED = 100_000

# A rope is a string or a pair of ropes; an entry its cost and audit; None is out of reach.
Rope = str | tuple
Entry = tuple[int, Rope] | None
Matrix = list[list[Entry]]


def flat(rope: Rope) -> str:
    out, rest = [], [rope]
    while rest:
        x = rest.pop()
        if isinstance(x, str):
            out.append(x)
        else:
            rest += (x[1], x[0])
    return "".join(out)


def before(x: Rope, y: Rope) -> bool:
    """Whether ``x`` comes before ``y``.  Parts that both share are skipped unread."""
    a, b = [x], [y]
    while a and b:
        x, y = a.pop(), b.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            a += (x[1], x[0])
            b.append(y)
        elif isinstance(y, tuple):
            a.append(x)
            b += (y[1], y[0])
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            a += [x[n:]] * (len(x) > n)
            b += [y[n:]] * (len(y) > n)
    return any(map(flat, b)) and not any(map(flat, a))


def better(x: Entry, y: Entry) -> Entry:
    if x is None or y is None:
        return x or y
    return x if x[0] < y[0] or x[0] == y[0] and before(x[1], y[1]) else y


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn from each state to each: turns inserted before it, then what happens to itself.

    Inserted turns count to the turn after them.  So no audit of a stretch begins another one of
    the same stretch, and the lesser of two stays so whatever follows.
    """
    made: Matrix = [[None for _ in STATES] for _ in STATES]
    initial, more = symbol.lower(), CUT_OFF * symbol.isupper()
    for start in STATES:
        state = start
        for inserted in range(4):
            edits = [("D", DELETE, state)]
            if initial != "x":
                edits.append(("R", REROLE + more, NEXT[state, WANTED[state]]))
            if (state, initial) in NEXT:
                edits.append(("K", more, NEXT[state, initial]))
            for letter, cost, end in edits:
                made[start][end] = better(made[start][end], (inserted * INSERT + cost, "I" * inserted + letter))
            state = NEXT[state, WANTED[state]]
    return made


def after(row: list[Entry], m: Matrix) -> list[Entry]:
    """Min-plus product of one row and a matrix."""
    out: list[Entry] = [None for _ in STATES]
    for entry, steps in zip(row, m, strict=True):
        if entry:
            for end, step in enumerate(steps):
                if step and (out[end] is None or entry[0] + step[0] <= out[end][0]):
                    out[end] = better(out[end], (entry[0] + step[0], (entry[1], step[1])))
    return out


def product(a: Matrix, b: Matrix) -> Matrix:
    return [after(row, b) for row in a]


def _learn_grammar(blocks: DataFrame) -> dict[str, str]:
    """Names for frequent pairs of neighbours, in the order in which they replace them.

    Each round counts the pairs of all conversations and names the most frequent ones that share no symbol.
    """
    distinct = written(blocks.groupBy("symbols").count(), "repair-symbols")
    rules: dict[str, str] = {}
    for _ in range(ROUNDS):
        rest = named(F.col("symbols"), rules)
        pairs = distinct.select("count", rest.alias("s")).where("length(s) > 1").select(
            "count", F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring("s", i, F.lit(2)))).alias("pair")
        )
        frequent = pairs.groupBy("pair").agg(F.sum("count").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(4 * RULES).collect()
        taken: set[str] = set()
        for r in frequent:
            if taken.isdisjoint(r.pair) and len(taken) < 2 * RULES:
                taken |= set(r.pair)
                rules[r.pair] = chr(FIRST_NAME + len(rules))
        if not taken:
            break
    return rules


def named(symbols: Column, rules: dict[str, str]) -> Column:
    for pair, name in rules.items():
        symbols = F.replace(symbols, F.lit(pair), F.lit(name))
    return symbols


def rule_matrices(rules: dict[str, str]) -> dict[str, Matrix]:
    """The matrix of every symbol and, from the bottom up, of every name."""
    made = {s: turn_matrix(s) for s in "suaoSUAOx"}
    for (left, right), name in rules.items():
        made[name] = product(made[left], made[right])
    return made


SCRIPTS = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _scripts(blocks: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation: ``conv_id, cost, audit``."""
    rules = _learn_grammar(blocks)
    matrices = rule_matrices(rules)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Matrix] = {}
        conv, row = None, []

        def solved() -> tuple[int, int, str]:
            ends = [entry and (entry[0] + cost, (entry[1], more)) for entry, (cost, more) in zip(row, ENDINGS, strict=True)]
            best = None
            for e in ends:
                best = better(best, e)
            return conv, best[0], flat(best[1])

        for b in batches:
            out = []
            for c, symbols in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if c != conv:
                    if row:
                        out.append(solved())
                    conv, row = c, [(0, ""), None, None, None]
                if symbols not in known:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    m = matrices[symbols[0]]
                    for s in symbols[1:]:
                        m = product(m, matrices[s])
                    known[symbols] = m
                row = after(row, known[symbols])
            yield pa.RecordBatch.from_pylist([dict(zip(SCRIPTS.names, x, strict=True)) for x in out], SCRIPTS)
        if row:
            yield pa.RecordBatch.from_pylist([dict(zip(SCRIPTS.names, solved(), strict=True))], SCRIPTS)

    in_order = blocks.select("conv_id", "block", named(F.col("symbols"), rules).alias("symbols")).repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return in_order.select("conv_id", "symbols").mapInArrow(solve, "conv_id long, cost long, audit string")


def _marked(rows: DataFrame) -> DataFrame:
    """Each turn without its text: place, faults and symbol.

    A symbol is the role's initial (o for any but s, u and a), as a capital if the text is cut off; x marks
    a turn that must go.
    """
    trimmed = F.rtrim("text", F.lit(SPACE_CHARS))
    lean = rows.select(
        "conv_id", *order_keys(), F.xxhash64("text", "role").alias("second"), F.substring("role", 1, 1).alias("initial"),
        (trimmed == "").alias("blank"), (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("open"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "beginning", "digest")
    placed = lean.withColumns({
        "place": F.row_number().over(in_order),
        "illegal": ~F.concat(F.lag("initial").over(in_order), "initial").isin("su", "ua", "au"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
    })
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest", "second").orderBy("place")) > 1
    marked = placed.withColumn("duplicate", again & ~F.col("blank")).withColumn("truncated", F.col("open") & ~F.col("blank") & ~F.col("duplicate"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper(letter)).otherwise(letter)
    return marked.select("conv_id", "place", "turn", "new_turn", "blank", "duplicate", "truncated", "illegal", symbol.alias("symbol"))


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it: ``conv_id``, the ``COUNTS`` and ``audit``.

    See :func:`repaired_conversations` for what the columns mean.
    """
    rows = turn_rows(turns)
    ids = rows if conversations is None else conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).unionByName(rows.select("conv_id"))
    marked = written(_marked(rows), "repair-turns")
    count = {c: F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = marked.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *count.values())
    blocks = marked.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "symbol")))["symbol"], "").alias("symbols")
    )
    found = ids.select("conv_id").distinct().join(faults, "conv_id", "left").join(_scripts(blocks), "conv_id", "left")
    return found.fillna(0, COUNTS).fillna("", "audit").select("conv_id", *COUNTS, "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """Each conversation's plan, with no turn, and then with each turn that the edits leave or insert."""
    plan, script, at, last = None, "", 0, ""

    def inserted() -> Iterator[tuple[dict, str, str]]:
        nonlocal at, last
        while at < len(script) and script[at] == "I":
            at, last = at + 1, "a" if last == "u" else "u"
            yield plan, ROLES[last], ""

    for b in batches:
        for r in b.to_pylist():
            if r["audit"] is not None:
                if plan:
                    yield from inserted()
                plan, script, at, last = r, r["audit"], 0, ""
                yield plan, None, None
                continue
            yield from inserted()
            edit, role = script[at], r["role"]
            at += 1
            if edit == "D":
                continue
            last = role[0] if edit == "K" else "a" if last == "u" else "u"
            yield plan, role if edit == "K" else ROLES[last], r["text"]
    if plan:
        yield from inserted()


def _with_texts(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows of each conversation together: its plan, then its turns in order."""
    rows = turn_rows(turns)
    rows = rows.select("conv_id", F.lit(1).alias("below"), *order_keys(), "text")
    return plans.withColumn("below", F.lit(0)).unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "below", F.col("turn").asc_nulls_first(), "role", "beginning", "digest"
    ).select("conv_id", *COUNTS, "audit", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = [], 0
        for plan, role, text in _edited(batches):
            if role is None:
                n = 0
                continue
            out.append({"conv_id": plan["conv_id"], "turn": n, "role": role, "text": text})
            n += 1
            if len(out) == 1_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return _with_texts(turns, repair_plans(turns)).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, the cheapest edits that mend it, and a digest of the result.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, as are rows without
    ``conv_id``.  A null role or text is empty.  Turns are ordered by ``turn``, null first, equal ones by role and
    text.  ``conversations`` may name, as ``conv_id``, conversations without turns; they have no faults and no edits.

    The first fault of a turn counts: ``blank`` (no visible character), ``duplicate`` (role and text of an earlier
    turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    role initials are not ``su``, ``ua`` or ``au``.  Edits are K (keep), R (set the role to user or assistant, cost 1), D (delete, 2) and
    I (insert an empty turn, 5); blank and duplicate turns must go, and a truncated one that stays costs 5 more.
    ``audit`` lists the cheapest edits in order, the least of equally cheap ones.  ``repaired_sha256`` is a digest of
    the repaired turns as lines ``role:text``.
    """
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, digest, begun = [], None, None, False
        for plan, role, text in _edited(batches):
            if role is None:
                if current:
                    out.append({k: current[k] for k in schema.names[:-1]} | {"repaired_sha256": digest.hexdigest()})
                current, digest, begun = plan, hashlib.sha256(), False
                if len(out) == 1_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
                continue
            digest.update(f"{'\n' * begun}{role}:{text}".encode())
            begun = True
        if current:
            out.append({k: current[k] for k in schema.names[:-1]} | {"repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, schema)

    result = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
    return _with_texts(turns, repair_plans(turns, conversations)).mapInArrow(run, result)
