import hashlib
from collections import defaultdict

import numpy as np
import pytest

from pricepoint.llm import exact_dedup, near_dedup
from tests.llm.helpers import DOCS, documents

ROWS = [(1, "Alpha"), (2, "aLPHA"), (3, "beta"), (4, None), (5, ""), (6, "Ünder"), (7, "ünder"), (8, "x" * 300_000),
        (9, "X" * 300_000), (10, " alpha"), (None, "beta"), (None, "gamma"), (None, "gamma"), (12, "same"), (12, "same")]


def expected(rows):
    groups = defaultdict(list)
    digest = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    for i, t in rows:
        groups[digest(t)].append(i)
    return sorted(((i, max((x for x in groups[digest(t)] if x is not None), default=None), len(groups[digest(t)]),
                    digest(t)) for i, t in rows), key=str)


def test_groups_equal_brute_force(spark):
    out = exact_dedup.exact_copies(documents(spark, ROWS)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out), key=str) == expected(ROWS)
    kept = defaultdict(int)
    for r in out:
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1}


def test_one_very_common_text(spark):
    rows = [(i, "common" if i % 3 else f"text {i}") for i in range(3000)]
    out = exact_dedup.exact_copies(documents(spark, rows, 7)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out), key=str) == expected(rows)


def test_history_wins_and_new_texts_group_apart(spark):
    history = exact_dedup.build_index(exact_dedup.text_digests(documents(spark, [(1, "old"), (2, "old"), (3, "other")])))
    out = {r.doc_id: r for r in exact_dedup.exact_copies(
        documents(spark, [(10, "OLD"), (11, "new"), (12, "new"), (13, "alone")]), history).collect()}
    assert (out[10].keep_id, out[10].group_size, out[10].kept) == (2, 2, False)
    assert [(out[i].keep_id, out[i].kept) for i in (11, 12, 13)] == [(12, False), (12, True), (13, True)]


@pytest.mark.parametrize("keep", [exact_dedup.keep_one_copy, near_dedup.keep_one_of_each_group])
def test_null_and_reused_ids_cost_no_other_text(spark, keep):
    def left(rows):
        return sorted(r.text for r in keep(documents(spark, rows)).collect())

    assert left([(3, "beta"), (None, "beta"), (None, "gamma"), (None, "gamma")]) == ["beta", "gamma"]
    assert left([(9, "A"), (5, "A"), (5, "B"), (5, "B")]) == ["A", "B"]
    assert left([(5, "A"), (9, "A"), (9, "B"), (9, "Ü"), (9, "ü")]) == ["A", "B", "Ü", "ü"]


def test_empty_table(spark):
    assert exact_dedup.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_slots_are_a_permutation_and_strangers_fail_the_byte_check():
    words = np.random.default_rng(1).integers(0, 2**63, (20_000, 4)).astype("<u8")
    levels = exact_dedup.perfect_hash(words[:15_000])
    slots = exact_dedup.slots_of(levels, words)
    assert sorted(slots[:15_000]) == list(range(15_000))
    held = words[:15_000][np.argsort(slots[:15_000])]
    assert not (held[slots[15_000:]] == words[15_000:]).all(1).any()
