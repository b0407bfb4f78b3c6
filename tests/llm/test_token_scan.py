import random

import numpy as np
import pytest

from pricepoint.llm.token_scan import scan_documents

END = 9


def plain(tokens):
    sizes, n = [], 0
    for t in tokens:
        if t == END:
            sizes.append((n, True))
            n = 0
        else:
            n += 1
    return sizes + [(n, False)] * (n > 0)


@pytest.mark.parametrize("block_bytes", [2, 6, 64, 1 << 20])
def test_documents_cross_blocks(spark, tmp_path, block_bytes):
    draw = random.Random(block_bytes)
    files = {"a": [1] * 50, "b": [END], "c": [END, END, 1, END], "d": [], "e": [2] * 90 + [END],
             **{f"r{i}": [draw.choice([1, 2, 3, END]) for _ in range(draw.randrange(1, 120))] for i in range(6)}}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
    out = {}
    for r in scan_documents(spark, str(tmp_path), END, block_bytes=block_bytes).collect():
        out.setdefault(r.path.rsplit("/", 1)[1], {})[r.document] = (r.n_tokens, r.ended)
    assert {n: [d[i] for i in range(len(d))] for n, d in out.items()} == {n: plain(t) for n, t in files.items() if t}
