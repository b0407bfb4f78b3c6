import random

import pytest

from pricepoint.llm import byte_bpe
from pricepoint.llm.tokenizer import encoding, rank_file, read_ranks
from tests.llm.helpers import DOCS, documents

TEXTS = ["", None, " ", "  \n", "a  b\n\n c's  's d'll\t", "1a2!?… x 　y\x85z\x1c \x1cq", "tail \n ", "été\xa0été", "\r\n \n\n  word",
         "😀 👍🏽 ok<|endoftext|>", "x" * 70_000, "abcabcab" * 2_000 + "!", "word " * 100_000, "word"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    encode = encoding(rank_file()).encode_ordinary
    docs = documents(spark, list(enumerate(TEXTS)) + [(None, "no id"), (4, TEXTS[4])])
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert len(out) == len(TEXTS) + 2
    for r in out:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert (r.ids, r.decoded) == (encode(text), text.encode())
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(spark.createDataFrame([], DOCS))).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_both_merges_agree(seed):
    draw, ranks = random.Random(seed), read_ranks(rank_file())
    piece = bytes(draw.choice(b"abtheinor s" if seed % 2 else bytes(range(256))) for _ in range(draw.randrange(2, 120)))
    assert byte_bpe.merge_long(piece, ranks) == byte_bpe.merge_short(piece, ranks)
