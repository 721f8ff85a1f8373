"""Toxicity by the nearest labelled examples under TF-IDF cosine similarity."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.scratch import Scratch

_WORD = regex.compile(r"\p{L}+")
#: Examples of an index block, for which the index holds each term's largest weight.
_BLOCK = 256
#: Beginnings of words of these lengths are terms too where they mark toxic
#: texts, since insults are inflected and compounded.
_STEMS = (7, 6, 5)
#: So many of the most frequent terms have their postings in a full table.
_FREQUENT = 1024
#: Texts that are multiplied with that table at once.
_BATCH = 256
#: Weight of terms that don't mark toxic texts beside those that do.
_PLAIN = 0.02


def word_counts(text: str | None) -> Counter[str]:
    return Counter(_WORD.findall((text or "").lower()))


def _stems(word: str) -> list[str]:
    """Beginnings of a word; the star keeps them apart from whole words."""
    return [word[:k] + "*" for k in _STEMS if len(word) > k]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + size``, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class ExampleIndex:
    """Inverted index of labelled examples that finds exact nearest ones.

    Every word of the examples is a term. Its postings are cut into blocks of
    examples with the largest weight in each. The sum of those over a text's
    terms bounds every similarity in the block, so blocks are read from the
    best bound down, until none can hold a nearer example than those found. The
    most frequent terms stand in nearly every block and would only loosen the
    bounds; their share of the similarity is taken exactly, for many texts at once.

    A term's weight is its inverse document frequency, in full for terms that
    mark toxic texts more surely than chance explains, and ``_PLAIN`` of it for
    all others.
    """

    def __init__(self, examples: pa.MapArray, toxic: list[int], class_weight: float = 1.0) -> None:
        self.toxic = np.array(toxic, float)
        # the examples hold a share of each class; votes undo the difference
        self.vote = np.where(self.toxic > 0, 1.0, class_weight)
        self.prior = float(self.vote @ self.toxic + 0.05) / float(self.vote.sum() + 1)
        words = examples.keys.dictionary_encode()
        term = words.indices.to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(examples)), np.diff(examples.offsets.to_numpy()))
        count = examples.items.to_numpy().astype(float)
        # columns of postings, a table for the words and one for each length of stem
        names, idf = words.dictionary.to_pylist(), [self._idf(term, row, len(words.dictionary))[0]]
        postings = [(term, row, count)]
        self.stems: dict[str, int] = {}
        for k in _STEMS:
            stems = pc.utf8_slice_codeunits(words.dictionary, 0, k).dictionary_encode()
            longer = pc.greater(pc.utf8_length(words.dictionary), k).to_numpy(zero_copy_only=False)[term]
            of_word = stems.indices.to_numpy().astype(np.int64)[term][longer]
            pair, at = np.unique(of_word * max(1, len(examples)) + row[longer], return_inverse=True)
            stem, stem_row = np.divmod(pair, max(1, len(examples)))
            weight, marks = self._idf(stem, stem_row, len(stems.dictionary))
            chosen = np.flatnonzero(marks)
            first = len(names) + len(self.stems)
            self.stems |= {stems.dictionary[int(i)].as_py() + "*": first + j for j, i in enumerate(chosen)}
            idf.append(weight[chosen])
            used = marks[stem]
            postings.append((first + np.searchsorted(chosen, stem[used]), stem_row[used],
                             np.bincount(at, count[longer], len(pair))[used]))
        self.terms = {w: i for i, w in enumerate(names)}
        self.heads = re.compile("|".join(sorted({s[: min(_STEMS)] for s in self.stems})))
        self.idf = np.concatenate(idf)
        self.unseen = math.log(1 + len(examples)) * _PLAIN
        self._index(*(np.concatenate(column) for column in zip(*postings, strict=True)))

    def _idf(self, term: np.ndarray, row: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each term, and whether it marks toxic texts."""
        n = np.bincount(term, minlength=terms)
        share = np.bincount(term, self.toxic[row], terms) / np.maximum(n, 1)
        base = min(max(float(self.toxic.mean()) if len(self.toxic) else 0.0, 1e-6), 1 - 1e-6)
        # how unlikely that share is by chance, in nats; of as many terms as
        # there are, some reach the log of their number
        clean = np.maximum(1 - share, 1e-12)
        surprise = n * (share * np.log(np.maximum(share, 1e-12) / base) + clean * np.log(clean / (1 - base)))
        marks = (share >= max(base, 0.8)) & (surprise > math.log(1 + terms))
        return np.log(1 + len(self.toxic) / np.maximum(n, 1)) * np.where(marks, 1, _PLAIN), marks

    def _index(self, term: np.ndarray, row: np.ndarray, count: np.ndarray) -> None:
        weight = (1 + np.log(count)) * self.idf[term]
        weight /= np.sqrt(np.bincount(row, weight**2, len(self.toxic)))[row]
        self.blocks = -(-len(self.toxic) // _BLOCK)
        frequent = np.argsort(-np.bincount(term, minlength=len(self.idf)), kind="stable")[:_FREQUENT]
        self.column = np.full(len(self.idf), -1)
        self.column[frequent] = np.arange(len(frequent))
        full = self.column[term] >= 0
        self.of_frequent = self.column[term[full]], row[full], weight[full]
        term, row, weight = term[~full], row[~full], weight[~full]
        order = np.lexsort((row, term))
        term, self.row, self.weight = term[order], row[order], weight[order]
        _, self.start, self.size = np.unique(
            term * max(1, self.blocks) + self.row // _BLOCK, return_index=True, return_counts=True)
        self.block = self.row[self.start] // _BLOCK
        self.largest = np.maximum.reduceat(self.weight, self.start) if len(term) else self.weight
        self.of_term = np.searchsorted(term[self.start], np.arange(len(self.idf) + 1))

    @cached_property
    def table(self) -> np.ndarray:
        """Weights of the frequent terms in all examples, filled up to whole
        blocks. Each task makes its own, so it isn't sent around."""
        out = np.zeros((_FREQUENT, self.blocks * _BLOCK))
        column, row, weight = self.of_frequent
        out[column, row] = weight
        return out

    def vector(self, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights. Words that no example has count
        towards the length, which is one."""
        at = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        count = np.fromiter(words.values(), float, len(words))
        known = at >= 0
        others = float(((1 + np.log(count[~known])) ** 2).sum())
        at, count = at[known], count[known]
        stems: dict[int, int] = {}
        for w in filter(self.heads.match, words) if self.stems else ():
            for stem in _stems(w):
                if stem in self.stems:
                    stems[self.stems[stem]] = stems.get(self.stems[stem], 0) + words[w]
        if stems:
            at, count = np.append(at, list(stems)), np.append(count, list(stems.values()))
        weight = (1 + np.log(count)) * self.idf[at]
        return at, weight / (math.sqrt(weight @ weight + others * self.unseen**2) or 1)

    def nearest(self, texts: list[dict[str, int]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` nearest examples that share a term, and their
        similarities."""
        for first in range(0, len(texts), _BATCH):
            vectors = [self.vector(words) for words in texts[first : first + _BATCH]]
            frequent = np.zeros((len(vectors), _FREQUENT))
            for i, (at, weight) in enumerate(vectors):
                column = self.column[at]
                frequent[i, column[column >= 0]] = weight[column >= 0]
            for near, (at, weight) in zip(frequent @ self.table, vectors, strict=True):
                yield self._nearest(near, at, weight, k)

    def _nearest(self, near: np.ndarray, at: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the other terms to ``near``, the similarities by frequent ones,
        in those blocks that can hold one of the ``k`` nearest examples."""
        size = self.of_term[at + 1] - self.of_term[at]
        entry, weight = _ranges(self.of_term[at], size), np.repeat(weight, size)
        block = self.block[entry]
        near = near.reshape(self.blocks, _BLOCK)
        bounds = near.max(1, initial=0) + np.bincount(block, weight * self.largest[entry], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(self.blocks, np.int64)
        place[order] = np.arange(self.blocks)
        place = place[block]
        rows, best = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 2
        while done < self.blocks and bounds[order[done]] > 0:
            # sums in another order may differ in their last digits
            if len(best) == k and bounds[order[done]] * (1 + 1e-9) < best[-1]:
                break
            here = (place >= done) & (place < done + step)
            some = entry[here]
            posting = _ranges(self.start[some], self.size[some])
            sums = np.bincount(self.row[posting], np.repeat(weight[here], self.size[some]) * self.weight[posting],
                               near.size).reshape(near.shape)
            read = np.sort(order[done : done + step])
            sums = (near[read] + sums[read]).ravel()
            hits = np.flatnonzero(sums)
            if len(hits) > k:
                # all that reach the k-th largest, ties included
                hits = hits[sums[hits] >= np.partition(sums[hits], -k)[-k]]
            rows = np.concatenate((rows, read[hits // _BLOCK] * _BLOCK + hits % _BLOCK))
            best = np.concatenate((best, sums[hits]))
            first = np.lexsort((rows, -best))[:k]
            rows, best = rows[first], best[first]
            done, step = done + step, step * 2
        return rows, best

    def scores(self, texts: list[str | None], k: int) -> Iterator[tuple[float, list[int]]]:
        """Share of toxic votes, each weighted by similarity, and the voters."""
        smooth = 0.01
        for first in range(0, len(texts), _BATCH):
            for rows, near in self.nearest([word_counts(t) for t in texts[first : first + _BATCH]], k):
                votes = near**2 * self.vote[rows]
                yield float((votes @ self.toxic[rows] + smooth * self.prior) / (votes.sum() + smooth)), rows.tolist()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [list(word_counts(t).items()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(counts, pa.map_(pa.string(), pa.int64()))],
            names=["doc_id", "toxic", "counts"],
        )


def toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column | None = None,
    max_examples: int = 2500,
    neighbours: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Callable[[Column], Column]:
    """Fit a function from a text column to ``struct<score, evidence>``.

    The examples are at most ``max_examples`` labelled documents of each class,
    chosen by a hash of their id and never where ``held_out`` is true; of near
    copies among them, one stays. Everything that grows with the corpus stays
    distributed; the index holds the words of these examples only and is sent
    to each task.

    ``score`` is from 0 to 1, the vote of the ``neighbours`` nearest examples
    by the cosine over all words of the text, and ``evidence`` their ids,
    nearest first. Texts that share no word with an example, null and empty ones
    among them, get the share of toxic documents; so do all texts where there
    are no labels. Null labels are ignored.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where(
        "toxic in (0, 1)"
    )
    if held_out is not None:
        known = known.where(~held_out)
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for c in (0, 1)]
    id_type = plain.schema["doc_id"].dataType.simpleString()
    with Scratch(docs.sparkSession) as scratch:
        ids = scratch.store(chosen[0].union(chosen[1]), "example-ids")
        examples = scratch.store(
            plain.join(F.broadcast(ids), "doc_id").withColumn("row", F.monotonically_increasing_id()), "examples")
        first = near_duplicates(examples, id_col="row").where("kept").select(F.col("doc_id").alias("row"))
        # the words of a bounded number of examples
        rows = (
            examples.join(first, "row", "left_semi")
            .select("doc_id", "toxic", "text")
            .mapInArrow(_count_words, f"doc_id {id_type}, toxic int, counts map<string,long>")
            .orderBy("doc_id")
            .toArrow()
        )
    toxic = rows.column("toxic").to_pylist()
    n = [toxic.count(0), toxic.count(1)]
    class_weight = (totals[0] / n[0]) / (totals[1] / n[1]) if all(n) else 1.0
    index = docs.sparkSession.sparkContext.broadcast(
        ExampleIndex(rows.column("counts").combine_chunks(), toxic, class_weight)
    )
    example_ids = rows.column("doc_id").to_pylist()
    id_array = pa.list_(pa.int64() if id_type in ("bigint", "int") else pa.string())

    @F.arrow_udf(f"score double, evidence array<{id_type}>")
    def score(texts: pa.Array) -> pa.Array:
        scored = list(index.value.scores(texts.to_pylist(), neighbours))
        evidence = [[example_ids[i] for i in near] for _, near in scored]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in scored], pa.float64()), pa.array(evidence, id_array)], names=["score", "evidence"]
        )

    return score


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **fit: object
) -> DataFrame:
    """Score every whole text by the labelled examples most similar to it.

    Returns one row per input row: ``doc_id, score, predicted`` (1 from a score
    of 0.5 on) and ``evidence``. Other columns are ignored; rows that repeat an
    id are scored one by one. See ``toxicity_scorer`` for ``fit`` and the rest.
    """
    scorer = toxicity_scorer(docs, labels, id_col=id_col, text_col=text_col, **fit)
    scored = docs.select(F.col(id_col).alias("doc_id"), scorer(F.col(text_col)).alias("s"))
    return scored.select(
        "doc_id", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence"
    )
