import random

from pricepoint.llm.repeated_passages import cut_repeated_passages, units
from tests.llm.helpers import DOCS, documents


def sentences(draw, n):
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(3, 9)))
    return " ".join(" ".join(word() for _ in range(8)).capitalize() + "." for _ in range(n))


def test_shared_passage_stays_in_the_first_document_only(spark):
    draw = random.Random(5)
    passage = sentences(draw, 8)
    own = {i: [sentences(draw, 3), sentences(draw, 2)] for i in range(1, 9)}
    rows = [(i, f"{a}\n{passage if i % 2 else passage.upper()} {b}") for i, (a, b) in own.items()]
    clean = [(20, sentences(draw, 9)), (21, "Yes.\nNo.\nYes.\nNo."), (22, None), (23, ""), (24, own[1][1])]
    out = {r.doc_id: r for r in cut_repeated_passages(documents(spark, rows + clean)).collect()}
    texts = dict(rows + clean)
    for i, r in out.items():
        if 1 < i < 9:
            assert r.text == f"{own[i][0]}\n{own[i][1]}"
            assert [texts[i][s.start:s.end].strip().lower() for s in r.removed] == [passage.lower()]
        else:
            assert (r.text, r.removed) == (texts[i], [])


def test_repeat_inside_a_document_and_repeated_rows(spark):
    draw = random.Random(6)
    passage, rest = sentences(draw, 6), sentences(draw, 2)
    twice = f"{passage}\n{rest}\n{passage}"
    out = cut_repeated_passages(documents(spark, [(1, twice), (1, twice), (None, passage)])).collect()
    assert sorted(r.text for r in out) == sorted(["", f"{passage}\n{rest}\n", f"{passage}\n{rest}\n"])


def test_short_repeated_line_stays_at_its_first_place_only(spark):
    draw = random.Random(9)
    line = "Share this page with friends. Thanks!"
    own = [sentences(draw, 2) for _ in range(8)]
    rows = [(1, f"{own[0]}\n{line}\n{own[1]}\n{line}\n{own[2]}"), (2, f"{own[3]}\n  {line.upper()}\n{own[4]}"),
            (3, f"{own[5]} {line} {own[6]}"), (4, line), (5, f"{own[7]}\nThanks!")]
    out = {r.doc_id: r.text for r in cut_repeated_passages(documents(spark, rows)).collect()}
    assert out == {1: f"{own[0]}\n{line}\n{own[1]}\n{own[2]}", 2: f"{own[3]}\n  {own[4]}", 3: rows[2][1], 4: "",
                   5: rows[4][1]}


def test_passages_in_scripts_without_blanks_between_words(spark):
    passages = ["河水从古老的石桥下面缓缓流过。孩子们在岸边放风筝和唱歌。傍晚时分所有的灯都亮了起来。",
                "แม่น้ำไหลผ่านใต้สะพานหินเก่าแก่ เด็กเด็กเล่นว่าวอยู่ริมฝั่งแม่น้ำ ตอนเย็นไฟทุกดวงก็สว่างขึ้นมา "]
    before = ["今天早上天气非常好。", "昨天夜里下了一场大雨。", "วันนี้อากาศดีมากจริงจริง ", "เมื่อคืนนี้ฝนตกหนักมาก "]
    after = ["我们吃过早饭就出发了。", "他一个人留在家里看书。", "เราออกเดินทางหลังอาหารเช้า", "เขาอยู่บ้านอ่านหนังสือคนเดียว"]
    rows = [(i, before[i] + passages[i // 2] + after[i]) for i in range(4)]
    out = {r.doc_id: r.text for r in cut_repeated_passages(documents(spark, rows)).collect()}
    assert out == {0: rows[0][1], 1: before[1] + after[1], 2: rows[2][1], 3: before[3] + after[3]}


def test_units_cover_the_text():
    for text in ("", "a", "One. Two!  Three\n\n four。五。", " \n.\n", "No end", "x" * 100_000):
        ends, n_words, digests = units(text)
        assert ends[-1] == len(text) and sorted(set(ends)) == ends and len(ends) == len(n_words) == len(digests)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], DOCS + ", removed int")
    assert cut_repeated_passages(docs).columns == ["doc_id", "text", "lang", "source", "n_chars", "removed"]
    assert cut_repeated_passages(docs).count() == 0
