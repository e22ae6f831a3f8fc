"""Toxicity grades by cumulative-link ordinal regression on the terms of a text.

Terms are words and, since endings vary, the first five letters of longer words.
The model has one weight per term and one threshold per grade:
P(severity >= k) = 1 / (1 + exp(threshold_k - sum of the weights of the terms)).
Weights and thresholds maximise the likelihood of the observed grades; all
thresholds share the weights and stay in order.  Only terms that set toxic
documents clearly apart become features.

Labels only say toxic or not, so the grades of toxic documents count their
telling terms: the severity says how much of such language a text holds, not
how bad it is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import run_dir, ship_package, write_and_reload

#: Chi-squared value (1 degree of freedom) above which chance doesn't explain a term's share of toxic documents, for millions of terms.
CLEAR = 40.0

#: Working column, named so that no column of the documents is lost.
TOTAL = "_total_weight_of_terms"

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SeverityModel:
    """Weights by term, and the thresholds of grades 1, 2, ... in order."""

    weights: dict[str, float]
    thresholds: list[float]


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-case words of a text and beginnings (``begin-``) of words over five letters; none for NULL."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {word[:5] + "-" for word in words if len(word) > 5}


def telling_terms(labelled: DataFrame, least_documents: int = 5) -> list[str]:
    """Terms whose share of toxic documents stands out among ``labelled`` (terms, toxic), the clearest first."""
    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    if not totals.t or totals.t == totals.n:
        return []
    n, t = float(totals.n), float(totals.t)
    seen = labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    expected = F.col("n") * t / n
    chi_squared = (F.col("t") - expected) ** 2 / (expected * (1 - t / n) * (1 - F.col("n") / (n + 1)))
    clear = seen.where((F.col("n") >= least_documents) & (F.col("term") != "")).select("term", chi_squared.alias("clear"), (F.col("t") > expected).alias("more"))
    return [r.term for r in clear.where(f"more AND clear > {CLEAR}").orderBy(F.desc("clear"), "term").collect()]


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, most_steps: int = 300, memory: int = 10) -> np.ndarray:
    """A minimum of ``loss`` (value and gradient) from ``x`` on, by limited-memory BFGS steps that always go down."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most_steps):
        step, used = -slope, []
        for moved, turned in reversed(past):
            used.append(moved @ step / (moved @ turned))
            step = step - used[-1] * turned
        if past:
            moved, turned = past[-1]
            step = step * (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(past, reversed(used), strict=True):
            step = step + (share - turned @ step / (moved @ turned)) * moved
        size = 1.0
        while (new := loss(x + size * step))[0] > value + 1e-4 * size * (slope @ step):
            size /= 2
            if size < 1e-12:
                return x
        moved, turned = size * step, new[1] - slope
        if moved @ turned > 1e-12 * (turned @ turned):
            past = [*past[1 - memory :], (moved, turned)]
        x, gain, (value, slope) = x + moved, value - new[0], new
        if gain < 1e-10 * max(1.0, abs(value)) and np.abs(slope).max() < 1e-6:
            break
    return x


def severity_loss(documents: np.ndarray, terms: np.ndarray, grade: np.ndarray, times: np.ndarray, size: int, penalty: float) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Mean negative log-likelihood of the cumulative-link model, with its gradient.

    ``documents`` and ``terms`` pair the rows with the positions of their terms;
    ``grade`` and ``times`` hold each row's grade and how often it occurs.  The
    parameters are ``size`` weights, the first threshold and the logarithms of
    the steps from each threshold to the next, which keep them in order.
    """
    share = times / times.sum()

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, steps = x[:size], np.exp(x[size + 1 :])
        thresholds = np.concatenate([[-np.inf], x[size] + np.concatenate([[0.0], np.cumsum(steps)]), [np.inf]])
        total = np.bincount(documents, weights[terms], len(grade))
        reached, next_one = total - thresholds[grade], total - thresholds[grade + 1]
        # P(grade) = P(reached) * P(next one missed) * between
        between = -np.expm1(next_one - reached)
        log_chance = -np.logaddexp(0, -reached) - np.logaddexp(0, next_one) + np.log(between)
        up, low = np.exp(-np.logaddexp(0, -reached)), np.exp(-np.logaddexp(0, -next_one))
        by_total = share * (1 - up - low)
        by_reached = share * np.exp(np.logaddexp(0, next_one) - np.logaddexp(0, reached)) / between
        by_next = share * np.exp(np.logaddexp(0, -reached) - np.logaddexp(0, -next_one)) / between
        by_threshold = (np.bincount(grade + 1, by_next, len(thresholds)) - np.bincount(grade, by_reached, len(thresholds)))[1:-1]
        slope = np.concatenate([np.bincount(terms, by_total[documents], size), [by_threshold.sum()], steps * np.cumsum(by_threshold[:0:-1])[::-1]])
        slope[:size] -= penalty * weights
        return -(share @ log_chance) + penalty / 2 * (weights @ weights), -slope

    return loss


def fit_severity(graded: DataFrame, vocabulary: list[str], grades: int, penalty: float = 1e-6) -> SeverityModel:
    """Fit the ordinal model to ``graded`` (terms, grade from 0 to ``grades``), a bounded sample of labelled rows.

    Rows with the same telling terms and grade count as one with a number of
    times, so clean documents take next to no room on Spark's driver.
    """
    hits = F.array_sort(F.array_intersect("terms", F.array(*map(F.lit, vocabulary)))).alias("hits")
    rows = graded.select(hits, "grade").groupBy("hits", "grade").agg(F.count("*").alias("times")).orderBy("hits", "grade").collect()
    place = {term: i for i, term in enumerate(vocabulary)}
    documents = np.repeat(np.arange(len(rows)), [len(r.hits) for r in rows])
    terms = np.array([place[term] for r in rows for term in r.hits], int)
    grade, times = np.array([r.grade for r in rows], int), np.array([r.times for r in rows], float)
    loss = severity_loss(documents, terms, grade, times, len(vocabulary), penalty)
    found = minimise(loss, np.zeros(len(vocabulary) + grades))
    thresholds = found[len(vocabulary)] + np.concatenate([[0.0], np.cumsum(np.exp(found[len(vocabulary) + 1 :]))])
    return SeverityModel(dict(zip(vocabulary, found.tolist(), strict=False)), thresholds.tolist())


def grade_severity(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> tuple[DataFrame, list[str]]:
    """Labelled documents with a severity grade, and the terms that tell toxic ones.

    ``labels`` (doc_id, toxic) only says which documents are toxic.  Grade 0
    is clean; toxic documents have grade 1, 2 or 3 by how many different
    telling terms they hold (up to one, two, more).  At most about
    ``most_labelled`` labelled rows are used, chosen by a hash of their id.
    """
    clean = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_labelled / max(1, clean.count()))
    used = clean.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    ship_package(documents.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                terms = pa.array([sorted(terms_of(text.as_py())) for text in part.column(0)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([terms, part.column(1)], ["terms", "toxic"])

    joined = documents.select("doc_id", "text").join(used, "doc_id").select("text", "toxic").mapInArrow(split, "terms array<string>, toxic int")
    labelled = write_and_reload(joined, run_dir(documents.sparkSession, "severity_labels"))
    vocabulary = telling_terms(labelled)
    hits = F.size(F.array_intersect("terms", F.array(*map(F.lit, vocabulary)).cast("array<string>")))
    return labelled.select("terms", F.when(F.col("toxic") == 0, 0).otherwise(F.greatest(F.lit(1), F.least(F.lit(3), hits))).alias("grade")), vocabulary


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with expected_severity (the sum of the chances to reach each grade) and toxic (a grade of 1 or more is likelier than not)."""
    if not model.weights:
        return documents.withColumns({"expected_severity": F.lit(0.0), "toxic": F.lit(False)})
    ship_package(documents.sparkSession)
    known = model.weights.keys()

    @F.arrow_udf("double")
    def total_weight(texts: pa.Array) -> pa.Array:
        return pa.array([sum(model.weights[t] for t in sorted(known & terms_of(text.as_py()))) for text in texts], pa.float64())

    chances = [1 / (1 + F.exp(F.lit(t) - F.col(TOTAL))) for t in model.thresholds]
    scored = documents.withColumn(TOTAL, total_weight("text"))
    return scored.withColumns({"expected_severity": sum(chances[1:], chances[0]), "toxic": chances[0] > 0.5}).drop(TOTAL)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the severity of toxic documents to ``labels`` and score every row of ``documents`` (doc_id, text).

    Adds expected_severity (0 to 3) and toxic to the columns of
    ``documents``, replacing columns of those names.  NULL and empty texts
    score as texts without telling terms; rows with equal or NULL ids are
    scored each by itself.  Without labels of both kinds, or without telling
    words, nothing is toxic.
    """
    graded, vocabulary = grade_severity(documents, labels)
    model = fit_severity(graded, vocabulary, 3) if vocabulary else SeverityModel({}, [])
    return score_severity(documents, model)
