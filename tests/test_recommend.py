"""Recommendations that are worked out in several blocks."""

from collections import Counter, defaultdict

from setlist.operators import recommend


def test_blocks_of_sets_and_members_add_up_to_the_whole(spark, monkeypatch):
    """Made-up sets: every set takes its members from a few neighbouring numbers, and all share one."""
    held = {f"s{i}": {f"m{(i * 7 + j * j) % 40:02d}" for j in range(3 + i % 5)} | {"common"} for i in range(30)}
    scores = defaultdict(Counter)
    for a, mine in held.items():
        for b, theirs in held.items():
            like = 1000 * len(mine & theirs) // len(mine | theirs) if a != b else 0
            for m in theirs - mine if like else ():
                scores[a][m] += like
    want = {(a, n, m, s) for a, c in scores.items() for n, (m, s) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    monkeypatch.setattr(recommend, "LIKES", 200)
    monkeypatch.setattr(recommend, "MEMBERS", 50)
    members = spark.createDataFrame([(s, m) for s, ms in held.items() for m in ms], "set_id string, member string")
    assert {tuple(r) for r in recommend.missing_members(members, 4, holders=7).collect()} == want
