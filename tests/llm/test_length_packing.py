import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from pricepoint.llm import length_packing
from pricepoint.llm.tokenizer import encoding, rank_file
from tests.llm.helpers import DOCS, documents


def padded(histogram, bounds):
    return sum(n * min(b for b in bounds if b >= length) for length, n in histogram.items())


@pytest.mark.parametrize("seed", range(5))
def test_bounds_need_the_least_padding(seed):
    draw = random.Random(seed)
    histogram = {draw.randrange(1, 60): draw.randrange(1, 30) for _ in range(9)}
    for k in (1, 2, 4, 20):
        bounds = length_packing.best_bounds(histogram, k)
        assert len(bounds) <= k and bounds[-1] == max(histogram)
        best = min(padded(histogram, [*c, max(histogram)]) for c in itertools.combinations(histogram, min(k, len(histogram)) - 1))
        assert padded(histogram, bounds) == best


def test_every_token_is_in_one_full_batch(spark):
    draw = random.Random(3)
    rows = [(i, "word " * draw.randrange(0, 60)) for i in range(200)] + [(500, None), (501, "long text " * 5000), (None, "a"), (1, "again")]
    out = length_packing.pack_by_length(documents(spark, rows), sequence_tokens=64, batch_tokens=256, n_buckets=4).collect()
    tokens, counted = encoding(rank_file()), defaultdict(int)
    for i, t in rows:
        counted[i] += len(tokens.encode_ordinary(t or ""))
    packed, batches = defaultdict(int), defaultdict(list)
    for r in out:
        packed[r.doc_id] += r.n_tokens
        if r.n_tokens:
            assert r.n_tokens <= r.padded_tokens
            batches[r.padded_tokens, r.batch].append(r.position)
    assert packed == counted and len({k for k, _ in batches}) == 4
    for (size, number), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) == 256 // size or number == max(b for s, b in batches if s == size)


def test_sequences_decode_to_the_texts(spark):
    rows = [(1, "A river, two bridges. " * 90), (2, "Ça coule déjà 🙂 中文 <|endoftext|>"), (3, ""), (4, None), (None, "no id"), (5, "same"), (6, "same")]
    out = length_packing.pack_by_length(documents(spark, rows), sequence_tokens=16, batch_tokens=64, n_buckets=3).collect()
    pieces = defaultdict(list)
    for r in sorted(out, key=lambda r: r.start_token):
        ids = np.frombuffer(r.tokens, length_packing.token_type(rank_file())).tolist()
        assert len(ids) == r.n_tokens and r.start_token == len(pieces[r.doc_id])
        pieces[r.doc_id] += ids
    assert {i: encoding(rank_file()).decode(ids) for i, ids in pieces.items()} == {i: text or "" for i, text in rows}


def test_empty_table(spark):
    assert length_packing.pack_by_length(spark.createDataFrame([], DOCS)).count() == 0
