import random
import re
from itertools import permutations

from pricepoint.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fails(rows):
    """The filters that each row fails, as a set of letters."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        conditions = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy}
        out.append({name for name, fails in conditions.items() if fails})
    return out


def plain_audit(rows, good, toxic):
    """Every order is applied filter by filter to the rows."""
    fails, out = plain_fails(rows), {}
    for part in {source or "" for _, _, source in rows}:
        mine = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, start=1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(removed_by[key[1][key[2] - 1]])
    return out


def sample_rows():
    draw = random.Random(5)
    long = [" ".join(draw.choice(["plain", "word", f"w{i}", "Über", "x"]) for i in range(draw.choice([150, 200, 260]))) for _ in range(14)]
    texts = [None, "", "", "A", " \x0b\x1c word", "BIG LETTERS here", "é" * 49 + "A", "é" * 50 + "A", "price | tag", *long, *long[:6],
             *(t + " #" for t in long[:4]), *(t.upper() for t in long[:3]), "ten words " * 30_000]
    draw.shuffle(texts)
    rows = [(i, t, draw.choice(["web", "", None, "news"])) for i, t in enumerate(texts, start=-3)]
    return [*rows, (None, texts[0], "web"), (None, "alone", None), rows[4], (rows[5][0], "another text", "news")]


def test_audit_equals_brute_force(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, mask int").repartition(5)
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, 0, None), (3, None, 1), (None, 1, 1), (900, 1, 1), (9, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    out = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in out} == plain_audit(rows, {1, 2, 9}, {2, 3})
    assert len(out) == 3 * 120 * 5


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
