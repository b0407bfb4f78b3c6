import random

from pricepoint.llm import fingerprints
from tests.llm.helpers import DOCS, documents


def distance(a, b):
    return bin(int(a, 16) ^ int(b, 16)).count("1")


def test_likeness_follows_shared_text(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    texts = [" ".join(word() for _ in range(200)) for _ in range(2)]
    texts += [texts[0] + " more", texts[0].upper(), None, "", "  ", "one", "long " * 200_000]
    out = {r.doc_id: r.p for r in fingerprints.add_fingerprints(
        documents(spark, list(enumerate(texts))), {"text": "p"}).collect()}
    assert out[0] == out[3] and distance(out[0], out[2]) < 12 < distance(out[0], out[1])
    assert out[4] == out[5] == out[6] == "0" * 32 != out[7]
    assert fingerprints.add_fingerprints(spark.createDataFrame([], DOCS), {"text": "p"}).count() == 0


def test_tables_find_all_within_the_radius(spark):
    draw = random.Random(9)
    prints = []
    for _ in range(25):
        p = draw.getrandbits(128)
        for flips in (0, 0, 1, 2, 3, 4, 5):
            q = p
            for bit in draw.sample(range(128), flips):
                q ^= 1 << bit
            prints.append(f"{q:032x}")
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    for radius in (0, 1, 3):
        out = {r.fingerprint: r.n_alike for r in fingerprints.count_alike(df, df, radius).collect()}
        assert out == {p: sum(distance(p, q) <= radius for q in prints) for p in prints}
