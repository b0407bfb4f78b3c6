import hashlib
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricepoint.llm import token_alignment
from tests.llm.helpers import DOCS, documents

# Made-up texts: control strings of tokenizers as plain text, odd spaces, and characters that no vocabulary has.
ODD = [None, "", " ", "a", "  two  spaces ", "tab\there\n\nline ", "</s><|endoftext|> <s> <unk> <0x0A>", "mark▁inside",
       "plain ▁ mark", "\x00\x1c \x85 　x\xa0y", "𐌰𐌱 日本語の文 é ﬁne", "it's 12,345 o'clock... (really)!",
       "x" * 3000, "long words " * 4000, "same text", "same text"]


def spans(pieces):
    at, found = 0, []
    for piece in pieces:
        found.append((at, at + len(piece)))
        at += len(piece)
    return found


def plain_alignments(rows):
    """Whole texts at a time, with every pair of tokens compared within reach."""
    a = Tokenizer.from_file(token_alignment.byte_tokenizer_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=token_alignment.piece_tokenizer_file())
    found, docs_with = {}, defaultdict(set)
    for doc_id, text in rows:
        whole = (" " + (text or "")).encode()
        coded = a.encode(whole.decode(), add_special_tokens=False)
        a_bytes = [whole.decode()[x:y].encode() for x, y in coded.offsets]
        letters = token_alignment._byte_letters()
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in coded.ids]
        b_ids = b.encode(text or "")
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found[doc_id] = [], [], [], []
            continue
        sa, sb = spans(a_bytes), spans(b_bytes)
        common = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [[[], []] for _ in common]
        for side, (ids, at) in enumerate(((coded.ids, sa), (b_ids, sb))):
            group = 0
            for i, (_, end) in zip(ids, at):
                groups[group][side].append(i)
                group += end == common[group]
        links, first = [], 0
        for i, (start, end) in zip(coded.ids, sa):
            while sb[first][1] <= start:
                first += 1
            for j in range(first, len(sb)):
                if sb[j][0] >= end:
                    break
                links.append((i, b_ids[j]))
        for pair in links:
            docs_with[pair].add(doc_id)
        found[doc_id] = coded.ids, b_ids, groups, links
    count = {pair: len(ids) for pair, ids in docs_with.items()}
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    out = {}
    for doc_id, (x, y, groups, links) in found.items():
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[doc_id] = (len(x), len(y), len(groups), len(links), hashlib.sha256(shown.encode()).hexdigest() if shown else "",
                       shown, sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links))
    return out


@pytest.mark.parametrize("chunk_links", [50, 4_000_000])
def test_alignments_equal_brute_force(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk_links)
    draw = random.Random(2)
    letters = "abcdeéß日 ,.'-\n  AB12"
    rows = list(enumerate([*ODD, *("".join(draw.choice(letters) for _ in range(200)) for _ in range(60))]))
    out = token_alignment.align_documents(documents(spark, rows), show_groups=True).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == plain_alignments(rows)
    assert len(out) == len(rows)


def test_null_ids_extra_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (3, None, 3)], "doc_id long, text string, chunk int")
    out = token_alignment.align_documents(docs)
    assert sorted((str(r.doc_id), r.n_a, r.count_sum) for r in out.collect()) == [("3", 0, 0), ("None", 2, 4), ("None", 2, 4)]
    assert "groups" not in out.columns
    assert token_alignment.align_documents(spark.createDataFrame([], DOCS)).count() == 0
