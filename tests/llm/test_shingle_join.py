import random

import pytest

from pricepoint.llm import shingle_join
from tests.llm.helpers import DOCS, documents


def plain_sets(rows, width):
    out = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        out.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    return out


def plain_groups(rows, width=4, percent=85):
    """All pairs compared."""
    sets, root = plain_sets(rows, width), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids.setdefault(find(i), []).append(doc_id)
    return sorted(((rows[i][0], len(s), min(ids.get(find(i), [None]), default=None)) for i, s in enumerate(sets)), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def edited(draw, words, edits):
    """``words`` with some replaced, dropped or added."""
    out = list(words)
    for _ in range(edits):
        at = draw.randrange(len(out))
        out[at:at + 1] = draw.choice([[f"new{draw.random()}"], [], [out[at], "more"]])
    return " ".join(out)


def families(seed):
    """Near-copies of few and many edits, among texts that share a common line and unlike ones."""
    draw = random.Random(seed)
    words = ["river", "Stone", "lamp", "über", "wheel", "grain", "CLOUD", "path", "salt", "horn", *(f"w{i}" for i in range(200))]
    line = " ".join(draw.choice(words) for _ in range(30))
    texts = []
    for size in (8, 20, 60, 150, 400):
        base = [draw.choice(words) for _ in range(size)]
        texts += [edited(draw, base, draw.randrange(0, 2 + size // 15)) for _ in range(25)]
        texts += [line + " " + " ".join(draw.choice(words) for _ in range(draw.choice([3, 6, size]))) for _ in range(8)]
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 60), (3, 100)])
def test_groups_equal_brute_force(spark, width, percent):
    texts = families(width)
    odd = [None, "", " \t\x0b", "one", "ONE", "two words", "Two  Words", "a b c", "a b c d", "É é", "é É", "many words here " * 20_000]
    rows = list(enumerate([*texts, *odd, *texts[:9], texts[0].upper()], start=7))
    draw = random.Random(1)
    draw.shuffle(rows)
    rows += [rows[0], (None, rows[1][1]), (None, "alone without an id"), (None, "alone without an id"), (rows[2][0], "another text of this id")]
    assert found(shingle_join.join_similar(documents(spark, rows), width, percent)) == plain_groups(rows, width, percent)


def test_chains_without_a_common_text(spark):
    """Each text shares nine tenths with the next one, and nothing with those far away."""
    words = [f"w{i}" for i in range(700)]
    rows = [(i, " ".join(words[5 * i:5 * i + 150])) for i in range(80, -1, -1)]
    assert found(shingle_join.join_similar(documents(spark, rows))) == plain_groups(rows)


def test_one_large_family_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "SHARD_BYTES", 5000)
    draw = random.Random(4)
    base = [f"w{draw.randrange(400)}" for _ in range(147)]
    rows = [(i, edited(draw, base, draw.choice([0, 1, 1, 2, 2, 3, 3, 4, 5, 9]))) for i in range(400)]
    assert found(shingle_join.join_similar(documents(spark, rows, 16))) == plain_groups(rows)


def test_no_rows(spark):
    assert shingle_join.join_similar(spark.createDataFrame([], DOCS)).count() == 0
    assert found(shingle_join.join_similar(documents(spark, [(1, None), (2, "")]))) == [(1, 0, 1), (2, 0, 2)]
