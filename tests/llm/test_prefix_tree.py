"""The tree of shared conversation openings against a plain count of all prefixes."""

import hashlib
import random
from collections import Counter, defaultdict

from marketlane.llm.prefix_tree import number_turns, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, position string, name string"


def _tree(convs):
    """All prefixes of the sequences of (role, text), each with its figures."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, tokens = Counter(), Counter()
    for p, ids in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            tokens[p[:depth]] += (len(ids) - 1) * len(p[-1][1].split()) if p else 0
    ends = {p: ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(p)) for p, ids in members.items()}
    return {
        (min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], tokens[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, ids in members.items()
    }


def _turns(spark, rows):
    return spark.createDataFrame([(*row, "theirs", "theirs") for row in rows], TURNS)


def test_tree_equals_a_count_of_all_prefixes(spark):
    rng = random.Random(5)
    # Made-up turns from a small set, so that many conversations share openings of several turns.
    convs = {c: [(rng.choice(["user", "bot"]), rng.choice(["a b", "c", ""])) for _ in range(rng.randrange(1, 7))] for c in range(0, 900, 3)}
    convs |= {c: [("user", "hello there")] * 2 for c in range(5000, 9000, 7)}  # one opening that very many share
    convs[-4] = [("user", f"turn {i % 50}") for i in range(70)]
    convs[10**12] = convs[-4][:33] + [("bot", "x " * 30_000)]
    rows = [(c, i, *turn) for c, turns in convs.items() for i, turn in enumerate(turns)] + [(None, 1, "user", "no id")]
    rng.shuffle(rows)
    silent = spark.createDataFrame([(1,), (7001,), (0,), (None,)], "conv_id long")
    convs |= {1: [], 7001: []}
    result = prefix_tree(_turns(spark, rows), silent)
    assert [kind for _, kind in result.dtypes] == ["bigint"] * 7 + ["string"]
    got = list(map(tuple, result.collect()))
    assert len(got) == len(set(got)) and set(got) == _tree(convs)


def test_turns_are_ordered_with_null_first_and_repeats_kept(spark):
    rows = [(1, 2, "b", "two"), (1, None, None, None), (1, 1, "a", "one"), (1, 1, "a", "one"), (2, 5, None, "x")]
    got = sorted((r.conv_id, r.position, r.role, r.text) for r in number_turns(_turns(spark, rows)).collect())
    assert got == [(1, 0, "", ""), (1, 1, "a", "one"), (1, 2, "a", "one"), (1, 3, "b", "two"), (2, 0, "", "x")]


def test_no_conversations_and_only_silent_ones(spark):
    none = _turns(spark, [])
    assert prefix_tree(none).count() == 0
    silent = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert list(map(tuple, prefix_tree(none, silent).collect())) == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
