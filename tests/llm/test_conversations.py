"""Conversation operators on small, odd rows.  All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from tessera.llm import prefix_trie, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, depth string, place int, symbols string, owner long"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA)


def made_up(seed, n):
    rnd = random.Random(seed)
    rows = []
    for c in range(n):
        for t in range(rnd.randint(0, 9)):
            rows.append((c, rnd.choice([t, t, t, t + 2, None]), rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rnd.choice(["Hi.", "Yes!", "Why", "", "  ", None, "One more.", "漢字?"])))
    return rows + [(None, 0, "user", "Lost."), *[(n, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(1500)]]


def in_order(rows):
    found = defaultdict(list)
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found[c].append((role or "", text or ""))
    return found


def test_trie_nodes(spark):
    rows = made_up(1, 60)
    members = defaultdict(list)
    for c, turns in in_order(rows).items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    got = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(table(spark, rows).repartition(4)).collect()}
    assert set(got) == {(min(m), len(node)) for node, m in members.items()}
    children = defaultdict(int)
    for node, m in members.items():
        r = got[min(m), len(node)]
        assert (r.n_convs, r.parent_conv_id) == (len(m), min(members[node[:-1]]) if node else None)
        children[node[:-1]] += bool(node)
    assert all(got[min(m), len(node)].n_children == children[node] for node, m in members.items())
    root = got[min(members[()]), 0]
    assert root.n_leaves == sum(children[node] == 0 for node in members)
    assert root.saved_tokens == sum((len(m) - 1) * len(node[-1][1]) for node, m in members.items() if node)


def test_conversations_without_turns(spark):
    rows = table(spark, [(5, 0, "user", "Hi.")])
    ids = spark.createDataFrame([(3,), (5,), (12,), (None,)], "conv_id long")
    root = prefix_trie.prefix_trie(rows, ids).where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.ends_sha256) == (3, 3, hashlib.sha256(b"3,12").hexdigest())
    repaired = {r.conv_id: (r.cost, r.audit) for r in turn_repair.repaired_conversations(rows, ids).collect()}
    assert repaired == {3: (0, ""), 5: (2, "D"), 12: (0, "")}


def test_empty_tables(spark):
    rows = table(spark, [(1, 0, "user", "Hi.")]).limit(0)
    assert prefix_trie.prefix_trie(rows).count() == 0
    assert turn_repair.repaired_conversations(rows).count() == 0
    assert turn_repair.repaired_turns(rows).count() == 0


def cheapest(turns):
    """Least cost and audit of ``(initial, must go, cut off)`` turns, found from the end."""
    following = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @cache
    def best(i, last, inserts):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        steps = [(5, "I", i, r, inserts - 1) for r in "ua" if inserts]
        if i < len(turns):
            initial, gone, cut = turns[i]
            steps.append((2, "D", i + 1, None, 3))
            if not gone:
                steps += [(5 * cut, "K", i + 1, initial, 3), *[(1 + 5 * cut, "R", i + 1, r, 3) for r in "ua"]]
        for cost, letter, j, role, left in steps:
            to = last if role is None else following[last].get(role)
            if to is not None and (rest := best(j, to, left)):
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    return best(0, "", 3)


@pytest.mark.parametrize("seed", range(4))
def test_grammar_finds_the_cheapest_audit(seed):
    rnd = random.Random(seed)
    pairs = ["ua", "\ue000\ue000", "UA", "oA", "xU"]
    rules = {pair: chr(turn_repair.FIRST_NAME + i) for i, pair in enumerate(pairs)}
    matrices = turn_repair.rule_matrices(rules)
    for _ in range(400):
        symbols = "".join(rnd.choice("suaoSUAOx") for _ in range(rnd.randint(0, 9)))
        row = [(0, ""), None, None, None]
        short = symbols
        for pair, name in rules.items():
            short = short.replace(pair, name)
        for s in short:
            row = turn_repair.after(row, matrices[s])
        ends = [(e[0] + cost, turn_repair.flat(e[1]) + more) for e, (cost, more) in zip(row, turn_repair.ENDINGS, strict=True) if e]
        assert min(ends) == cheapest(tuple((s.lower(), s == "x", s.isupper()) for s in symbols)), symbols


def test_repaired_turns_alternate(spark):
    rows = [r for r in made_up(2, 40) if r[0] != 40] + [(40, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(700)]
    found = defaultdict(list)
    turns = table(spark, rows).repartition(3)
    for r in turn_repair.repaired_turns(turns).orderBy("conv_id", "turn").collect():
        found[r.conv_id].append(r)
    assert all(re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in x)) and [r.turn for r in x] == list(range(len(x))) for x in found.values())
    given = in_order(rows)
    for r in turn_repair.repaired_conversations(turns).collect():
        assert len(re.sub("I", "", r.audit)) == len(given[r.conv_id])
        lines = "\n".join(f"{x.role}:{x.text}" for x in found[r.conv_id])
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
