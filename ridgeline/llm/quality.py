"""Text quality from overlapping heuristics, without labelled documents.

Simple labellers vote on every document. Expectation-maximisation over the
counts of their vote patterns estimates how reliable each one is, and a linear
scorer over hashed character features learns from the resulting posteriors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.near_dedup import shingle_sets
from ridgeline.llm.scratch import Scratch

#: Kinds of bytes, for features of three in a row: other letters, a-z, A-Z,
#: digits, blanks, ends of sentences, other punctuation, symbols.
_KIND = np.full(256, 7, np.int64)
for _kind, _bytes in enumerate([range(0x80, 0x100), range(97, 123), range(65, 91), range(48, 58), b" \t\r\n", b".!?", b",;:'\"()-"]):
    _KIND[list(_bytes)] = _kind
_KINDS = 8
_FEATURES = _KINDS**3 + 16

#: Texts whose features are held at a time.
_BATCH = 128

LABELLERS = ("symbols", "capitals", "letters", "sentences", "repetition", "word_length")


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features (one row per text, of length one) and each labeller's
    vote: 0 for poor, 1 for no opinion, 2 for good."""
    features = np.zeros((len(texts), _FEATURES), np.float32)
    votes = np.ones((len(texts), len(LABELLERS)), np.int64)
    distinct = [len(s) for s in shingle_sets(texts, 2)]
    for i, text in enumerate(texts):
        data = _KIND[np.frombuffer((text or "").encode(), np.uint8)]
        if not len(data):
            continue
        share = np.bincount(data, minlength=_KINDS) / len(data)
        words = 1 + int(np.count_nonzero((data[1:] == 4) & (data[:-1] != 4)))
        fresh = min(1.0, distinct[i] / max(1, words - 1))
        symbols, letters = share[7], share[0] + share[1] + share[2]
        capitals = share[2] / max(1e-9, letters)
        votes[i] = (
            _vote(symbols < 0.005, symbols > 0.03),
            _vote(capitals < 0.2, capitals > 0.5),
            _vote(letters > 0.78, words > 10 and letters < 0.74),
            _vote(share[5] * len(data) / words > 0.03, words > 30 and share[5] * len(data) / words < 0.015),
            _vote(fresh > 0.7, words > 20 and fresh < 0.4),
            _vote(3 < len(data) / words < 9, words > 10 and not 2.5 < len(data) / words < 11),
        )
        if len(data) > 2:
            triples = (data[:-2] * _KINDS + data[1:-1]) * _KINDS + data[2:]
            features[i, : _KINDS**3] = np.sqrt(np.bincount(triples, minlength=_KINDS**3) / len(triples))
        features[i, _KINDS**3 + int(15 * fresh)] = 1
    return features, votes


def _vote(good: bool, poor: bool) -> int:
    return 0 if poor else 2 if good else 1


def label_model(
    patterns: np.ndarray, counts: np.ndarray, flaws: int = 4, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern means good text, and each labeller's
    accuracy, by expectation-maximisation.

    A document is good or has one of a few kinds of flaw, and votes are
    independent given that. The most frequent patterns with two or more votes
    for poor are the first guess at the kinds.
    """
    poor = (patterns == 0).sum(1) >= 2
    order = np.flatnonzero(poor)[np.argsort(-counts[poor], kind="stable")][:flaws]
    like = (patterns[:, None, :] == patterns[order]).sum(2)
    kind = np.where(poor, 1 + like.argmax(1), 0) if len(order) else np.zeros(len(patterns), np.int64)
    share = np.eye(len(order) + 1)[kind] * 0.96 + 0.04 / (len(order) + 1)
    one_hot = (patterns[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        weight = share * counts[:, None]
        votes = np.einsum("pk,plv->klv", weight, one_hot) + 0.1
        votes /= votes.sum(2, keepdims=True)
        log = np.einsum("plv,klv->pk", one_hot, np.log(votes)) + np.log(weight.sum(0) + 1)
        share = np.exp(log - log.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
    size = (share * counts[:, None]).sum(0)
    right = size[0] * votes[0, :, 2] + (size[1:, None] * votes[1:, :, 0]).sum(0)
    return share[:, 0], right / max(1, size.sum())


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft targets by accelerated gradient descent;
    the last weight is the constant. Both classes weigh the same."""
    x = np.hstack((features, np.ones((len(features), 1), np.float32)))
    balance = np.where(target >= 0.5, 0.5 / max(1, (target >= 0.5).sum()), 0.5 / max(1, (target < 0.5).sum()))
    weights = look = np.zeros(x.shape[1])
    for k in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ look, -50, 50)))
        step = look - 1.3 * (x.T @ (balance * (p - target)) + ridge * look)
        look = step + k / (k + 3) * (step - weights)
        weights = step
    return weights


def quality_scorer(
    docs: DataFrame, max_training: int = 6000, id_col: str = "doc_id", text_col: str = "text"
) -> Callable[[Column], Column]:
    """Fit a function from a text column to ``struct<score, weak_label>``.

    The labellers vote on all documents; only the number of documents per vote
    pattern (at most 729) reaches the driver. The scorer learns from at most
    ``max_training`` documents, chosen by a hash of their id. ``score`` is from
    0 to 1, higher for better text, and ``weak_label`` what the votes alone
    say. Null and empty texts score 0.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = plain.schema["doc_id"].dataType.simpleString()
    place = 3 ** np.arange(len(LABELLERS))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in _parts(batches):
            votes = text_features(texts)[1] @ place
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(votes), pa.array([bool(t) for t in texts])], names=["doc_id", "pattern", "filled"])

    def features_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in _parts(batches):
            features, votes = text_features(texts)
            rows = [f.astype(np.float16).tobytes() for f in features]
            yield pa.RecordBatch.from_arrays([pa.array(votes @ place), pa.array(rows)], names=["pattern", "features"])

    with Scratch(docs.sparkSession) as scratch:
        voted = scratch.store(plain.mapInArrow(vote, f"doc_id {id_type}, pattern long, filled boolean").where("filled"), "votes")
        counted = sorted((r["pattern"], r["n"]) for r in voted.groupBy("pattern").agg(F.count("*").alias("n")).collect())
        chosen = scratch.store(
            voted.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training), "training-ids"
        )
        training = (
            plain.join(F.broadcast(chosen), "doc_id", "left_semi").limit(2 * max_training)
            .mapInArrow(features_of, "pattern long, features binary").collect()
        )
    codes = np.array([c for c, _ in counted], np.int64)
    counts = np.array([n for _, n in counted], float)
    good = label_model(codes[:, None] // place % 3, counts)[0] if counted else np.zeros(0)
    weak = dict(zip(codes.tolist(), good.tolist(), strict=True))
    features = np.array([np.frombuffer(r["features"], np.float16) for r in training], np.float32).reshape(-1, _FEATURES)
    weights = fit_linear(features, np.array([weak.get(r["pattern"], 0.5) for r in training]))

    @F.arrow_udf("score double, weak_label double")
    def score(texts: pa.Array) -> pa.Array:
        scores, labels = [], []
        for k in range(0, len(texts), _BATCH):
            part = texts.slice(k, _BATCH).to_pylist()
            features, votes = text_features(part)
            own = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -50, 50)))
            scores += [float(s) if t else 0.0 for s, t in zip(own, part, strict=True)]
            labels += [weak.get(p, 0.0) if t else 0.0 for p, t in zip((votes @ place).tolist(), part, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(labels, pa.float64())], names=["score", "weak_label"]
        )

    return score


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit: int) -> DataFrame:
    """Score the quality of every whole text with a model fitted on the corpus.

    Returns one row per input row: ``doc_id, score, weak_label`` and ``kept`` (a
    score of at least 0.5, so never for null and empty texts). Other columns are
    ignored; rows that repeat an id are scored one by one.
    """
    scorer = quality_scorer(docs, id_col=id_col, text_col=text_col, **fit)
    scored = docs.select(F.col(id_col).alias("doc_id"), scorer(F.col(text_col)).alias("s"))
    return scored.select("doc_id", "s.score", "s.weak_label", (F.col("s.score") >= 0.5).alias("kept"))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    for batch in batches:
        for k in range(0, batch.num_rows, _BATCH):
            part = batch.slice(k, _BATCH)
            yield part.column("doc_id"), part.column("text").to_pylist()
