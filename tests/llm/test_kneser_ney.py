import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from tabwright.llm import kneser_ney
from tabwright.llm.kneser_ney import (
    _sum_by_ngram,
    load_language_model,
    score_texts,
    train_language_model,
)
from tabwright.llm.support.blocks import Router
from tests.llm import prose


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            t = Counter(ngram_counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(t[k] for k in (1, 2, 3, 4)):
                estimated_discounts = [
                    k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                    for k in (1, 2, 3)
                ]
                if min(estimated_discounts) > 0:
                    self.discounts[n] = [0, *estimated_discounts]

    def ngrams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[k:] for k in range(self.order)), strict=False))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers.get(ngram[:-1])
        if not next_word_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())


def generate_markov_text(seed, length):
    """Generate text from a first-order Markov chain, where each word depends on the previous one."""
    rng, word_id = random.Random(seed), 0
    steps = rng.choices(range(60), [1 / (k + 1) ** 1.5 for k in range(60)], k=length)
    return " ".join(f"W{(word_id := (word_id * 7 + step) % 211)}" for step in steps)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(docs, monkeypatch, order):
    monkeypatch.setattr(
        kneser_ney, "Router", partial(Router, fan_out=3 if order == 2 else 99)
    )
    train_texts = [generate_markov_text(n, n % 70) for n in range(120)] + [
        None,
        "",
        generate_markov_text(5, 5),
        generate_markov_text(5, 5),
    ]
    eval_texts = [
        *train_texts[:9],
        None,
        "",
        "never seen w7",
        *(generate_markov_text(-n - 900, 40) for n in range(9)),
    ]
    model = train_language_model(
        docs(enumerate(train_texts)), order=order, shard_bytes=4_000
    )
    actual = prose.collect_by_id(score_texts(docs(enumerate(eval_texts)), model))
    reference = ReferenceKneserNey(train_texts, order)
    unigram_counts = Counter(
        ngram[-1] for text in train_texts for ngram in reference.ngrams(text)
    )
    assert (model.n_tokens, model.n_words) == (
        unigram_counts.total(),
        len(unigram_counts),
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    for doc_id, text in enumerate(eval_texts):
        ngrams = reference.ngrams(text)
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        unigram_score = sum(
            math.log10((unigram_counts[ngram[-1]] + 0.1) / smoothed_total)
            for ngram in ngrams
        )
        n_known = sum(ngram[-1] in unigram_counts for ngram in ngrams)
        expected = (
            len(ngrams),
            n_known,
            score,
            unigram_score,
            10 ** (-score / len(ngrams)),
        )
        assert actual[doc_id][1:] == pytest.approx(expected)

    context = reference.ngrams(train_texts[9])[4][:-1]
    assert sum(
        reference.probability((*context, word)) for word in [*unigram_counts, "?"]
    ) == pytest.approx(1)


def test_reloaded_model_beats_unigram_baseline_on_long_unseen_text(
    spark, docs, tmp_path
):
    model_dir = str(tmp_path / "model")
    model = train_language_model(
        docs((n, generate_markov_text(n, 400)) for n in range(100)), folder=model_dir
    )
    assert load_language_model(spark, model_dir) == model
    rows = [(None, generate_markov_text(-1000, 50_000))] * 2
    first, second = score_texts(
        docs(rows), load_language_model(spark, model_dir)
    ).collect()
    assert first == second and first.n_tokens == 50_001
    assert first.log10_probability > 0.6 * first.unigram_log10_probability


def test_frequent_bigram_does_not_skew_shard_sizes(docs, tmp_path):
    rows = [(n, " ".join(f"of the w{n}x{k}" for k in range(100))) for n in range(100)]
    model = train_language_model(docs(rows), folder=str(tmp_path), shard_bytes=10_000)
    shard_sizes = [(tmp_path / name).stat().st_size for name in model.files[3]]
    assert len(shard_sizes) > 10 and max(shard_sizes) < 1.25 * min(shard_sizes)


def test_handles_empty_input(docs):
    model = train_language_model(docs([]))
    assert score_texts(docs([(1, "any words")]), model).first() == (1, 3, 0, 0, 0, 1)
    assert score_texts(docs([]), model).collect() == []


def test_sum_by_ngram_is_exact_for_large_token_ids():
    token_ids = np.array(
        [[2**40, 1, 2**40, 1], [2**41, 5, 2**41, 5], [2**42, 7, 2**42, 8]]
    )
    distinct_ngrams, sums = _sum_by_ngram(token_ids, np.array([[1, 2, 3, 4]]))
    assert distinct_ngrams.T.tolist() == [[1, 5, 7], [1, 5, 8], [2**40, 2**41, 2**42]]
    assert sums.tolist() == [[2, 4, 4]]
