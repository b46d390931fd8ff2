import random
from collections import Counter
from itertools import combinations

from sitestream.operators.action_patterns import frequent_action_patterns


def test_equals_counting_all_subsequences(spark):
    draw = random.Random(8)
    sessions = [[draw.choice(["click", "view", "scroll", None]) for _ in range(draw.randrange(9))] for _ in range(120)] + [None, [], ["click"] * 14]
    with_actions = [[a for a in s if a is not None] for s in sessions if s is not None]
    held = Counter(p for s in with_actions for p in {c for n in range(1, len(s) + 1) for c in combinations(s, n)})
    want = {p: n for p, n in held.items() if n >= 0.05 * len(with_actions)}
    got = frequent_action_patterns(spark.createDataFrame([(s,) for s in sessions], "actions array<string>"), 0.05).collect()
    assert {tuple(r.pattern): r.sessions for r in got} == want and len(got) == len(want) > 20
    assert all(abs(r.share - r.sessions / len(with_actions)) < 1e-12 for r in got)


def test_patterns_of_more_than_ten_actions(spark):
    rows = spark.createDataFrame([(["a"] * 25,)], "actions array<string>")
    assert {len(r.pattern) for r in frequent_action_patterns(rows).collect()} == set(range(1, 26))


def test_no_sessions(spark):
    assert frequent_action_patterns(spark.createDataFrame([(None,)], "actions array<string>")).collect() == []
