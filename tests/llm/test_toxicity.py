"""The block-wise search for nearest examples against a look at every one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ridgeline.llm.toxicity import ExampleIndex, word_counts


def example_index(examples, toxic):
    counts = pa.array([list(e.items()) for e in examples], pa.map_(pa.string(), pa.int64()))
    return ExampleIndex(counts, toxic)


def test_nearest_examples_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    # made-up words with very different frequencies; one marks toxic texts
    vocabulary = [a + b + c + d for a in "bdfgk" for b in "aeiou" for c in "lmnrst" for d in ("", *"aeioubdfgk")]

    def text(toxic: bool) -> str:
        words = [vocabulary[int(i)] for i in rng.zipf(1.2, 60) % len(vocabulary)]
        return " ".join(words + ["grobianish"] * toxic)

    toxic = [int(i % 4 == 0) for i in range(700)]
    examples = [word_counts(text(bool(t))) for t in toxic]
    index = example_index(examples, toxic)
    assert "grobi*" in index.stems
    dense = np.zeros((len(examples), len(index.idf)))
    for row, words in enumerate(examples):
        at, weight = index.vector(words)
        dense[row, at] = weight
    np.testing.assert_allclose(np.linalg.norm(dense, axis=1), 1)
    assert len(index.idf) > 1024 and len(index.row) > 0  # both kinds of postings
    texts = [word_counts(text(i % 3 == 0) + " unheardof") for i in range(300)]
    for words, (rows, near) in zip(texts, index.nearest(texts, 15), strict=True):
        at, weight = index.vector(words)
        every = dense[:, at] @ weight
        np.testing.assert_allclose(near, np.sort(every)[::-1][:15])
        np.testing.assert_allclose(near, every[rows])


def test_texts_without_a_known_word_and_no_examples():
    index = example_index([word_counts("calm words"), word_counts("")], [0, 1])
    texts = [None, "", "123 !?", "unknown", "calm"]
    *others, calm = index.scores(texts, 5)
    assert others == [(index.prior, [])] * 4 and calm[1] == [0]
    assert [near for _, near in example_index([], []).scores(texts, 5)] == [[]] * 5
