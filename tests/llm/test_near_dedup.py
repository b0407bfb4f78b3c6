import random

import pytest
import xxhash

from pricepoint.llm import near_dedup
from tests.llm.helpers import DOCS, documents


def plain_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def sample_texts():
    draw = random.Random(7)
    words = ["river", "Stone", "lamp", "über", "wheel", "grain", "CLOUD", "path", "salt", "horn"]
    base = [" ".join(draw.choice(words) for _ in range(150)) for _ in range(12)]
    near = [f"{t} {draw.choice(words)}" for t in base for _ in range(4)]
    odd = [None, "", " \t\n", "one", "ONE", "two words", "a\x0bb c", "x y z w", "long " * 60_000]
    return [*base, *near, *base[:3], *odd]


def test_groups_equal_brute_force(spark):
    rows = list(enumerate(sample_texts(), start=5))
    out = near_dedup.near_copies(documents(spark, rows)).collect()
    prints = {i: plain_simhash(t) for i, t in rows}
    groups = plain_groups(set(prints.values()), 2)
    lowest = {}
    for i, p in sorted(prints.items()):
        lowest.setdefault(groups[p], i)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in out) == [
        (i, f"{p:016x}", lowest[groups[p]]) for i, p in sorted(prints.items())]


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_exactly_the_close_fingerprints(spark, max_bits):
    draw = random.Random(3)
    prints = {0, -1}
    for _ in range(60):
        p = draw.getrandbits(64) - 2**63
        for _ in range(4):
            prints.add(p)
            for _ in range(draw.choice([1, 1, 2, 3])):
                bit = draw.randrange(64)
                p ^= 1 << bit if bit < 63 else -2**63
    links = near_dedup.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    found = {}
    for p in prints:
        found[p] = p

    def find(p):
        while found[p] != p:
            p = found[p]
        return p

    for a, b in links.collect():
        assert bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits
        found[find(a)] = find(b)
    wanted = plain_groups(prints, max_bits)
    assert len({find(p) for p in prints}) == len(set(wanted.values()))


def test_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 905), (905, 905), (None, 4)], "a long, b long")
    from pricepoint.llm.components import connected_components
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {
        *((i, 0) for i in range(301)), (900, 900), (905, 900)}


def test_empty_table(spark):
    assert near_dedup.near_copies(spark.createDataFrame([], DOCS)).count() == 0
