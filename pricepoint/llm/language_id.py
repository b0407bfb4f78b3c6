"""The language of a text, by one character model for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pricepoint.llm.quality_model import N_GRAMS, n_gram_costs
from pricepoint.llm.storage import stored
from pricepoint.llm.symbols import N_SYMBOLS, letters

UNKNOWN = "und"
CHUNK = 1 << 20
LEAD_STEPS = 100


def _hashes(text: str) -> np.ndarray:
    """An 18-bit hash for each letter class with the two before it, starting after a gap."""
    s = np.concatenate([[0, 0], letters(text)]).astype(np.int32)
    return (s[:-2] * N_SYMBOLS + s[1:-1]) * N_SYMBOLS + s[2:]


class LanguageModels:
    """Interpolated Kneser-Ney costs of all languages in sorted hash arrays.

    ``hashes`` has, in order, the trigrams that any language has seen, and
    ``costs`` a column for each language.  Trigrams that none has seen take
    the average cost of such trigrams in each language.  An array has at most
    ``N_GRAMS`` entries, so the models have a fixed largest size.
    """

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        every = np.array([n_gram_costs(counts[lang]) for lang in self.languages]).reshape(-1, N_GRAMS)
        seen = np.array([counts[lang] > 0 for lang in self.languages]).reshape(-1, N_GRAMS).any(0)
        self.hashes = np.flatnonzero(seen)
        self.costs = np.vstack([every[:, seen].T, every[:, ~seen].mean(1)[None]]).astype(np.float32)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Costs of each trigram, one column for each language."""
        at = np.searchsorted(self.hashes, hashes)
        hit = self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes
        return self.costs[np.where(hit, at, len(self.hashes))]

    def cross_entropies(self, texts: list[str | None]) -> np.ndarray:
        """Mean cost of a letter for each text and language; NaN for texts without letters."""
        grams = [_hashes(text or "") for text in texts]
        found, distinct = pd.factorize(np.concatenate(grams))
        owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        costs = self.look_up(distinct)
        sums = np.array([np.bincount(owner, costs[found, i], len(texts)) for i in range(len(self.languages))])
        n = np.array([len(g) if g.any() else 0 for g in grams], float)
        return np.where(n > 0, sums / np.maximum(n, 1), np.nan).T


def train(labelled: DataFrame) -> LanguageModels:
    """Models of all languages in ``labelled`` (``lang``, ``text``), from every letter of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in pd.Series(np.arange(batch.num_rows)).groupby(batch.column(0).to_pylist()):
                grams = [_hashes(batch.column(1)[int(row)].as_py()) for row in rows]
                counts[lang] = counts.get(lang, 0) + np.bincount(np.concatenate(grams), minlength=N_GRAMS)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), seen, n[seen]], ["lang", "gram", "n"])

    total: dict[str, np.ndarray] = {}
    rows = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    for row in rows.toLocalIterator():
        total.setdefault(row.lang, np.zeros(N_GRAMS, np.int64))[row.gram] = row.n
    return LanguageModels(total)


def identify_languages(docs: DataFrame, learn: Column, quantile: float = 0.999, slack: float = 1.25) -> DataFrame:
    """The language of each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows for which ``learn`` is true and ``lang`` is known train the models;
    a prediction uses nothing but the text.  The language with the lowest mean
    cost of a letter wins.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and
    ``accepted``.  ``score`` is the share of learning rows with a similar lead
    over the second language that were right.  ``accepted`` is false for texts
    that fit no learned language: those whose cost is over ``slack`` times the
    ``quantile`` of the learning rows of their language, and those with a score
    below a half.  A text that is null or has no letter is 'und' with score 0,
    and so is every text if nothing could be learned.  Repeated rows and null
    ids are treated like any others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang", F.coalesce(learn, F.lit(False)).alias("learn"))
    models = train(docs.where("learn"))
    if not models.languages:
        return docs.selectExpr("doc_id", f"'{UNKNOWN}' lang_pred", "0D score", "cast(null as double) cross_entropy",
                               "false accepted")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            texts, size, start = [], 0, 0
            for row, text in enumerate(batch.column(1), start=1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size < CHUNK and row < batch.num_rows:
                    continue
                costs = models.cross_entropies(texts)
                ranked = np.sort(np.hstack([costs, np.full((len(texts), 1), np.inf)]), axis=1)
                best, none = np.argmin(np.nan_to_num(costs, nan=np.inf), axis=1), np.isnan(costs[:, 0])
                names = [UNKNOWN if no else models.languages[i] for i, no in zip(best, none)]
                part = batch.slice(start, row - start)
                with np.errstate(invalid="ignore"):
                    lead = np.clip(ranked[:, 1] - ranked[:, 0], 0, 1)
                yield pa.record_batch([part.column(0), part.column(2), part.column(3), pa.array(names),
                                       pa.array(ranked[:, 0], mask=none), pa.array(lead, mask=none)],
                                      ["doc_id", "lang", "learn", "lang_pred", "cross_entropy", "lead"])
                texts, size, start = [], 0, row

    found = stored(docs.mapInArrow(predict, "doc_id long, lang string, learn boolean, lang_pred string, "
                                            "cross_entropy double, lead double"), "languages")
    known = found.where("learn and lang is not null and lead is not null")
    step = F.floor(F.col("lead") * LEAD_STEPS).cast("int")
    right, n = np.ones(LEAD_STEPS + 1), np.full(LEAD_STEPS + 1, 2.0)
    for row in known.groupBy(step.alias("step")).agg(F.count_if(F.col("lang") == F.col("lang_pred")).alias("ok"),
                                                     F.count("*").alias("n")).collect():
        right[row.step] += row.ok
        n[row.step] += row.n
    # A longer lead never scores less than a shorter one.
    scores = np.maximum.accumulate(right / n)
    limits = {r.lang: r.limit for r in known.groupBy("lang").agg(
        (slack * F.percentile_approx("cross_entropy", quantile, 10_000)).alias("limit")).collect()}
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang_pred")]
    score = F.coalesce(F.get(F.lit(scores.tolist()), step), F.lit(0.0))
    return found.select("doc_id", "lang_pred", score.alias("score"), "cross_entropy",
                        F.coalesce((F.col("cross_entropy") <= limit) & (score >= 0.5), F.lit(False)).alias("accepted"))
