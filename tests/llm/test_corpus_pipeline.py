import random

import pytest

from tests.llm.test_repeated_passages import sentences

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_effect_in_order(spark, tmp_path):
    draw = random.Random(8)
    texts = [sentences(draw, 12) for _ in range(30)]
    passage = sentences(draw, 8)
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(40, texts[3].upper().lower()), (41, texts[4] + "\n" + passage), (42, texts[5] + "\n" + passage)]
    rows += [(50, "&%$ #@! " * 90), (51, None), (52, "")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows + [rows[7]]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(25)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    left = docs
    ids = {}
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).cache()
        assert left.columns == docs.columns and left.dtypes == docs.dtypes
        ids[name] = sorted(r.doc_id for r in left.select("doc_id").collect())
    assert ids["quality classifier"] == sorted([*range(30), 7, 40, 41, 42])
    assert ids["exact dedup"] == sorted([*range(3), *range(4, 30), 40, 41, 42])
    final = {r.doc_id: r for r in left.collect()}
    assert final[41].text == passage and 42 not in final  # all of 42 stands in earlier documents
    assert all(r.n_chars == len(r.text) for r in final.values())
    batches = pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert {r.doc_id for r in batches.collect()} == set(final)
    assert pipeline.run(spark, str(tmp_path)).count() == batches.count()
