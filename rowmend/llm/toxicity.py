"""Toxicity scoring with a string-kernel support vector machine (SVM).

A sentence is scored by its most toxic word or phrase. A word-level SVM is trained on labelled sentences as bags of
words (multiple-instance learning): a toxic sentence is represented by its *witness*, the word that best explains the
label, and a clean one by its highest-scoring word. Labels may be given per sentence or per text. All sentences in a
clean text are clean; a sentence in a toxic text is toxic if it contains a word far more common in toxic texts.

The kernel tolerates inserted and deleted letters. Inserted whitespace is handled beforehand: consecutive single
letters are merged into one word, as are adjacent tokens that together form a word the SVM classifies as toxic.

If a sentence has no toxic word, its witness may be a phrase of any number of ordinary words. A second SVM learns
these phrases, using subsequences that span spaces, and scores all sliding windows with the same word counts.

The final score is a logistic regression on the margins of a text's highest-scoring words and phrases.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowmend.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    sorted_lists,
    is_run_start,
    to_list_array,
)
from rowmend.llm.batches import BatchFunction, BatchCache, iter_slices, apply_text_udf
from rowmend.llm.parity_sketch import ShingleSets
from rowmend.llm.phrases import SPACE, PhraseScorer, Windows
from rowmend.llm.split_words import SplitWords
from rowmend.llm.string_kernel import NystromMap, SubsequenceKernel, WordScorer, fit_svm
from rowmend.llm.training import bounded_sample, sigmoid
from rowmend.llm.words import Words

MAX_WORD_LETTERS = 40
"""Longer tokens are scored in chunks of this length."""

MIN_SPELLED_OUT = 3
"""Minimum number of consecutive single letters that are also scored as one word."""

INSERTION_POSITIONS = (0.2, 0.4, 0.6, 0.8)
"""Relative positions at which a noise character is inserted into each witness for data augmentation."""

STEM_LETTERS = (5, 7)
MIN_WITNESS_PRECISION = 0.7
MINING_PASSES = 3
SVM_COST = 10.0
WORST_RANKS = (1, 2, 3)
WORST_SHARES = (0.005, 0.01, 0.015)
CLEAN_MARGIN = -1.0

_WORD_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier whose size depends only on the number of landmarks."""

    scorer: WordScorer
    insults: SplitWords
    phrases: PhraseScorer
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, computed over the full ``text``. Null and empty texts score as clean."""
        return apply_text_udf(docs, "score double", self._start)

    def _start(self) -> BatchFunction:
        margin_cache = BatchCache(lambda words: self.scorer.margins(words).tolist())
        toxic_word_margins = self.scorer.margins(self.insults.words.to_pylist())

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            tokens, words = _extract_normalised_words(texts)
            margins = np.array(margin_cache(tokens.dictionary.to_pylist()))[
                tokens.indices.to_numpy()
            ]
            positions, match_ids = self.insults.find(tokens, words.bounds)
            np.maximum.at(margins, positions, toxic_word_margins[match_ids])
            features = _word_margin_features(margins, words.bounds)
            if self.phrases.widths:
                windows = self.phrases.find(tokens, _ends_sentence(words), CLEAN_MARGIN)
                features = np.hstack(
                    [features, _phrase_margin_features(windows, words.bounds)]
                )
            return [sigmoid(features @ self.calibration)]

        return score_batch


def fit_toxicity(
    labelled: DataFrame,
    max_rows: int = 200_000,
    max_bytes: int = 32 * 2**20,
    landmarks: int = 768,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a model on rows of ``doc_id``, ``text`` and ``label`` (1 for toxic), each a sentence or a whole text.

    Training uses a `bounded_sample` of at most ``max_rows`` rows and ``max_bytes`` of text, in which near-duplicates
    count once. ``landmarks`` limits the model size; up to twice that many toxic words are learned from the sample.
    If no word or phrase separates toxic from clean texts, as with an empty table, all texts get the same score: the
    smoothed fraction of toxic rows.
    """
    table = bounded_sample(labelled, max_rows, max_bytes).toArrow()
    table = table.sort_by([("checksum", "ascending"), ("row", "ascending")])
    sample = _Sample.of(table["text"].combine_chunks(), table["label"].to_numpy() == 1)
    word_scorer = _fit_word_scorer(sample, kernel, landmarks)
    margins = word_scorer.margins(sample.vocabulary.tolist()).astype(np.float32)
    toxic_words = _top_toxic_words(sample, margins, 2 * landmarks)
    phrase_scorer = _fit_phrase_scorer(
        sample,
        margins > 0,
        replace(kernel, start_mark=SPACE, end_mark=SPACE),
        landmarks,
    )
    features = _word_margin_features(margins[sample.words], sample.bounds)
    if phrase_scorer.widths:
        features = np.hstack(
            [
                features,
                _phrase_margin_features(sample.windows(phrase_scorer), sample.bounds),
            ]
        )
    # In short sentences several ranks select the same word. Only the first of these duplicate features may get weight.
    is_distinct = ~pd.Index([feature.tobytes() for feature in features.T]).duplicated()
    return ToxicityModel(
        word_scorer,
        toxic_words,
        phrase_scorer,
        _fit_logistic(features * is_distinct, sample.is_toxic),
    )


def _extract_normalised_words(texts: pa.Array) -> tuple[pa.DictionaryArray, Words]:
    """Tokenise into lowercase alphanumeric words. A spelled-out word replaces the token of its first letter."""
    words = Words(texts)
    if np.any(words.ends - words.starts > MAX_WORD_LETTERS):
        words = Words(
            pc.replace_substring_regex(
                texts, rf"[^\x20\x09-\x0D]{{{MAX_WORD_LETTERS}}}", r"\0 "
            )
        )
    raw_tokens = words.strings().dictionary_encode()
    token_ids = raw_tokens.indices.to_numpy().copy()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.dictionary), r"[^\pL\pM\pN]+", ""
    )

    first, last = words.runs(pc.utf8_length(normalised).to_numpy()[token_ids] == 1)
    sizes = last - first + 1
    first = first[sizes >= MIN_SPELLED_OUT]
    sizes = sizes[sizes >= MIN_SPELLED_OUT]
    joined = pc.binary_join(
        to_list_array(
            normalised.take(token_ids[concat_ranges(first, sizes)]),
            sizes_to_offsets(sizes),
        ),
        "",
    )
    token_ids[first] = len(normalised) + np.arange(len(first))
    encoded = pa.concat_arrays([normalised, joined]).dictionary_encode()
    return (
        pa.DictionaryArray.from_arrays(
            encoded.indices.take(token_ids), encoded.dictionary
        ),
        words,
    )


def _ends_sentence(words: Words) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    is_end = np.isin(data[words.ends - 1], list(b".!?")) | (
        data[words.ends] == ord("\n")
    )
    is_end[words.bounds[1:][words.counts > 0] - 1] = True
    return is_end


@dataclass(frozen=True)
class _Sample:
    """Tokenised labelled texts. ``words`` holds ``vocabulary`` indices and ``bounds`` holds each text's offsets."""

    vocabulary: np.ndarray
    words: np.ndarray
    ends_sentence: np.ndarray
    bounds: np.ndarray
    is_toxic: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_toxic: np.ndarray) -> "_Sample":
        is_original = _is_first_copy(texts, is_toxic)
        texts = texts.filter(is_original)
        token_chunks = []
        sentence_ends = []
        counts = []
        for chunk in [*iter_slices(texts), slice(0, 0)]:
            tokens, words = _extract_normalised_words(texts[chunk])
            token_chunks.append(tokens)
            sentence_ends.append(_ends_sentence(words))
            counts.append(words.counts)
        all_tokens = (
            pa.chunked_array(token_chunks).unify_dictionaries().combine_chunks()
        )
        vocabulary = all_tokens.dictionary.to_numpy(zero_copy_only=False)
        offsets = sizes_to_offsets(np.concatenate(counts))
        return cls(
            vocabulary,
            all_tokens.indices.to_numpy(),
            np.concatenate(sentence_ends),
            offsets,
            is_toxic[is_original],
        )

    def text_counts(self, word_to_term: np.ndarray) -> np.ndarray:
        """Return the document frequency of each word's term in clean texts and in toxic texts."""
        counts = np.zeros((2, word_to_term.max(initial=0) + 1), np.int64)
        for label, start, end in zip(
            self.is_toxic.astype(int), self.bounds[:-1], self.bounds[1:]
        ):
            counts[label, word_to_term[self.words[start:end]]] += 1
        return counts[:, word_to_term]

    def in_toxic_text(self) -> np.ndarray:
        return np.repeat(self.is_toxic, np.diff(self.bounds))

    def windows(self, phrase_scorer: PhraseScorer) -> Iterator[Windows]:
        """Yield the position, phrase and margin of every window that is not clearly clean, in batches of texts."""
        vocabulary = pa.array(self.vocabulary, pa.string())
        for start, end in pairwise(
            [
                *self.bounds[is_run_start(self.bounds // _WORD_BATCH_SIZE)],
                len(self.words),
            ]
        ):
            tokens = pa.DictionaryArray.from_arrays(self.words[start:end], vocabulary)
            for positions, phrases, margins in phrase_scorer.find(
                tokens, self.ends_sentence[start:end], CLEAN_MARGIN
            ):
                yield start + positions, phrases, margins


def _is_first_copy(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return False for texts sharing a MinHash and label with an earlier one, as duplicates would skew word scores."""
    minhashes = np.zeros((3, len(texts)), np.uint64)
    for chunk in iter_slices(texts):
        shingles = ShingleSets.of(texts[chunk], shingle_words=5)
        non_empty = np.flatnonzero(shingles.sizes)
        for seed, row in enumerate(minhashes):
            row[chunk.start + non_empty] = np.minimum.reduceat(
                mix64(shingles.hashes + np.uint64(seed)), shingles.bounds[non_empty]
            )
    return ~np.any([pd.Index(row + is_toxic).duplicated() for row in minhashes], axis=0)


def _log_likelihood_ratio(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's toxic rate against the prior, or 0 if its precision is too low."""
    precision = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(np.maximum(precision, 1e-9) / toxic_prior)
    llr += clean_counts * np.log(np.maximum(1 - precision, 1e-9) / (1 - toxic_prior))
    return np.where(precision >= max(MIN_WITNESS_PRECISION, toxic_prior), llr, 0)


def _score_toxic_words(
    sample: _Sample, clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return the best log-likelihood ratio of each word or its stems, or 0 if some word could reach it by chance."""
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    llr = _log_likelihood_ratio(clean_counts, toxic_counts, toxic_prior)
    for stem_length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            pa.array(sample.vocabulary, pa.string()), 0, stem_length
        ).dictionary_encode()
        llr = np.maximum(
            llr,
            _log_likelihood_ratio(
                *sample.text_counts(stems.indices.to_numpy()), toxic_prior
            ),
        )
    llr_threshold = np.log1p(np.count_nonzero(toxic_counts > 1))
    return np.where((llr > llr_threshold) & (toxic_counts > clean_counts), llr, 0)


def _select_witnesses(sample: _Sample, scores: np.ndarray) -> np.ndarray:
    """Return the distinct words that have the highest positive score in some sentence of a toxic text."""
    positions = np.flatnonzero((scores > 0)[sample.words] & sample.in_toxic_text())
    word_ids = sample.words[positions]
    sentence_ids = np.searchsorted(np.flatnonzero(sample.ends_sentence), positions)
    order = np.lexsort([-scores[word_ids], sentence_ids])
    return np.unique(word_ids[order[is_run_start(sentence_ids[order])]])


def _fit_word_scorer(
    sample: _Sample, kernel: SubsequenceKernel, landmarks: int
) -> WordScorer:
    """Alternate between fitting the word SVM and using it to mine new witnesses and hard negatives."""
    clean_counts, toxic_counts = sample.text_counts(np.arange(len(sample.vocabulary)))
    has_features = (
        np.fromiter(map(len, sample.vocabulary), np.int64) + 2 >= kernel.length
    )
    positives = _select_witnesses(
        sample, _score_toxic_words(sample, clean_counts, toxic_counts) * has_features
    )
    if not len(positives):
        return _constant_clean_scorer(kernel)

    def fit_scorer(priority: np.ndarray) -> WordScorer:
        witnesses = _top_k(positives, toxic_counts, 2 * landmarks)
        landmark_ids = witnesses[: landmarks // 2]
        landmark_ids = np.append(
            landmark_ids, _top_k(negatives, priority, landmarks - len(landmark_ids))
        )
        nystrom = NystromMap(kernel, sample.vocabulary[landmark_ids].tolist())
        words = sample.vocabulary
        return _fit_kernel_svm(
            nystrom,
            words[witnesses],
            toxic_counts[witnesses],
            words[negatives],
            clean_counts[negatives],
        )

    candidates = np.flatnonzero(has_features)
    negatives = _top_k(
        candidates[(clean_counts >= toxic_counts)[candidates]], clean_counts, landmarks
    )
    scorer = fit_scorer(clean_counts)
    margins = np.full(len(clean_counts), CLEAN_MARGIN)
    for _ in range(MINING_PASSES):
        margins[candidates] = scorer.margins(sample.vocabulary[candidates].tolist())
        priority = (margins - CLEAN_MARGIN) * np.log1p(clean_counts)
        negatives = np.union1d(
            negatives,
            _top_k(
                candidates[(clean_counts >= toxic_counts)[candidates]],
                priority,
                landmarks,
            ),
        )
        positives = np.union1d(
            positives,
            _select_witnesses(sample, margins * (toxic_counts > clean_counts + 1)),
        )
        # Words with strongly negative margins will not become support vectors, so skip rescoring them.
        candidates = _top_k(
            candidates, margins, max(len(candidates) // 3, 4 * landmarks)
        )
        scorer = fit_scorer(priority)
    return scorer


def _fit_kernel_svm(
    nystrom: NystromMap,
    witnesses: Sequence[str],
    toxic_counts: Sequence[int],
    negatives: Sequence[str],
    clean_counts: Sequence[int],
) -> WordScorer:
    """Fit an SVM separating ``witnesses`` from ``negatives``, weighting each by the log of its count in its class."""
    augmented = [
        variant
        for witness in witnesses
        for variant in _augment_with_insertions(witness)
    ]
    num_variants = 1 + len(INSERTION_POSITIONS)
    sample_weights = np.append(
        np.repeat(np.log1p(toxic_counts) / num_variants, num_variants),
        np.log1p(clean_counts),
    )
    # The empty string represents words unlike any landmark. These must score as clean, or mining would select them.
    features = nystrom.coordinates([*augmented, *negatives, ""])
    labels = np.repeat([1.0, -1.0], [len(augmented), len(negatives) + 1])
    return nystrom.scorer(
        *fit_svm(
            features, labels, SVM_COST * np.append(sample_weights, sample_weights.sum())
        )
    )


def _select_phrase_witnesses(
    sample: _Sample, is_toxic_word: np.ndarray
) -> Counter[str]:
    """Select the most predictive phrase in each toxic-text sentence with no toxic word, and count sentences per phrase.

    N-grams are extended one word at a time while they also occur in clean texts and have enough support in toxic texts.
    """
    sentence_ids = (
        np.cumsum(sample.ends_sentence, dtype=np.int32) - sample.ends_sentence
    )
    in_toxic = sample.in_toxic_text()
    has_toxic_word = np.zeros(np.count_nonzero(sample.ends_sentence), bool)
    has_toxic_word[sentence_ids[is_toxic_word[sample.words] & in_toxic]] = True
    is_candidate = (sample.vocabulary != "")[sample.words] & ~has_toxic_word[
        sentence_ids
    ]
    text_indices = np.repeat(
        np.arange(len(sample.is_toxic), dtype=np.int32), np.diff(sample.bounds)
    )[is_candidate]
    toxic_prior = (np.count_nonzero(in_toxic) + 1) / (len(in_toxic) + 2)
    word_ids = sample.words[is_candidate]
    sentence_ids = sentence_ids[is_candidate]
    in_toxic = in_toxic[is_candidate]
    llr_threshold = np.log1p(np.count_nonzero(in_toxic))

    # ``ngram_ids`` identifies the n-gram of ``width`` words starting at each position, or is -1 if it was pruned.
    ngram_ids = word_ids
    width = 1
    best_by_sentence = {}
    while (
        ngram_ids := _extend_ngrams(
            ngram_ids, sentence_ids[:-width] == sentence_ids[width:], in_toxic
        )
    ).max(initial=-1) >= 0:
        width += 1
        counts = np.zeros((2, ngram_ids.max() + 2), np.int32)
        for start, end in pairwise(run_offsets(text_indices).tolist()):
            counts[int(in_toxic[start]), ngram_ids[start:end]] += 1
        llr = np.append(_log_likelihood_ratio(*counts[:, :-1], toxic_prior), 0)
        for position in np.flatnonzero(
            ((llr > llr_threshold) & (counts[1] > 1))[ngram_ids]
            & in_toxic[: len(ngram_ids)]
        ):
            if (
                llr[ngram_ids[position]]
                > best_by_sentence.get(sentence_ids[position], (0,))[0]
            ):
                best_by_sentence[sentence_ids[position]] = (
                    llr[ngram_ids[position]],
                    word_ids[position : position + width],
                )
        may_improve = (counts[0] > 0) & (
            counts[1] * -np.log(toxic_prior) > llr_threshold
        )
        ngram_ids[~may_improve[ngram_ids]] = -1
    return Counter(
        SPACE.join(sample.vocabulary[phrase]) for _, phrase in best_by_sentence.values()
    )


def _extend_ngrams(
    ngram_ids: np.ndarray, in_same_sentence: np.ndarray, in_toxic: np.ndarray
) -> np.ndarray:
    """Assign an id to each pair of adjacent ``ngram_ids`` that occurs in a toxic text, and -1 to all other pairs."""
    is_pair = (ngram_ids[:-1] >= 0) & (ngram_ids[1:] >= 0) & in_same_sentence
    pairs = np.column_stack([ngram_ids[:-1], ngram_ids[1:]]).view(np.int64).ravel()
    pairs[~is_pair] = -1
    return (
        pd.Index(pd.unique(pairs[is_pair & in_toxic[: len(pairs)]]))
        .get_indexer(pairs)
        .astype(np.int32)
    )


def _fit_phrase_scorer(
    sample: _Sample,
    is_toxic_word: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
) -> PhraseScorer:
    """Fit the phrase SVM with the witnesses' own words as negatives, then mine hard negatives from clean texts."""
    witness_counts = _select_phrase_witnesses(sample, is_toxic_word)
    if not witness_counts:
        return PhraseScorer(_constant_clean_scorer(kernel), ())
    witnesses, toxic_counts = zip(*witness_counts.most_common())
    widths = tuple(sorted({phrase.count(SPACE) + 1 for phrase in witnesses}))
    # Without a negative that differs at both ends, the model would rely solely on the letters around the spaces.
    negatives = Counter(
        part
        for phrase in witness_counts.elements()
        for part in [*phrase.split(SPACE), f"*{phrase[1:-1]}*"]
    )

    def fit_scorer() -> PhraseScorer:
        positive_landmarks = witnesses[: landmarks // 2]
        nystrom = NystromMap(
            kernel,
            [
                *positive_landmarks,
                *dict(negatives.most_common(landmarks - len(positive_landmarks))),
            ],
        )
        return PhraseScorer(
            _fit_kernel_svm(nystrom, witnesses, toxic_counts, *zip(*negatives.items())),
            widths,
        )

    scorer = fit_scorer()
    in_toxic = sample.in_toxic_text()
    for _ in range(MINING_PASSES):
        clean_counts, margin_violations = Counter(), {}
        for positions, phrases, margins in sample.windows(scorer):
            clean_phrases = (
                phrases.filter(~in_toxic[positions]).dictionary_decode().to_pylist()
            )
            clean_counts.update(clean_phrases)
            margin_violations.update(
                zip(
                    clean_phrases,
                    (margins[~in_toxic[positions]] - CLEAN_MARGIN).tolist(),
                )
            )
        priority = Counter(
            {
                phrase: margin_violations[phrase] * np.log1p(clean_counts[phrase])
                for phrase in clean_counts
                if phrase not in witness_counts
            }
        )
        negatives |= Counter(
            {
                phrase: clean_counts[phrase]
                for phrase, _ in priority.most_common(landmarks)
            }
        )
        scorer = fit_scorer()
    return scorer


def _constant_clean_scorer(kernel: SubsequenceKernel) -> WordScorer:
    return WordScorer(kernel, pd.Index([], dtype=np.int64), np.zeros(0), CLEAN_MARGIN)


def _augment_with_insertions(word: str) -> list[str]:
    positions = (round(fraction * len(word)) for fraction in INSERTION_POSITIONS)
    return [word, *(f"{word[:position]}*{word[position:]}" for position in positions)]


def _top_toxic_words(
    sample: _Sample, margins: np.ndarray, max_words: int
) -> SplitWords:
    """Return the most frequent words with a positive margin, excluding any formed by adjacent tokens in clean texts."""
    frequency = np.bincount(sample.words, minlength=len(margins))
    words = sample.vocabulary[_top_k(np.flatnonzero(margins > 0), frequency, max_words)]
    tokens = pa.DictionaryArray.from_arrays(
        sample.words, pa.array(sample.vocabulary, pa.string())
    )
    positions, match_ids = SplitWords.of(words).find(tokens, sample.bounds)
    is_false_positive = ~sample.is_toxic[
        np.searchsorted(sample.bounds, positions, side="right") - 1
    ]
    return SplitWords.of(np.delete(words, match_ids[is_false_positive]))


def _top_k(word_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")[:k]]


def _word_margin_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and clipped word margins at a few top ranks, relative to `CLEAN_MARGIN`."""
    counts = np.diff(offsets)[:, None]
    ranks = np.hstack(
        [
            np.tile(WORST_RANKS, (len(counts), 1)),
            (counts * WORST_SHARES).astype(int) + 1,
        ]
    )
    sorted_margins = np.append(sorted_lists(margins, offsets), CLEAN_MARGIN)
    top_margins = sorted_margins[
        np.where(ranks <= counts, offsets[1:, None] - ranks, -1)
    ]
    return np.column_stack(
        [
            np.ones(len(counts)),
            np.clip(top_margins, CLEAN_MARGIN, -CLEAN_MARGIN) - CLEAN_MARGIN,
        ]
    )


def _phrase_margin_features(
    windows: Iterable[Windows], offsets: np.ndarray
) -> np.ndarray:
    """Build `_word_margin_features`, without the intercept, from the highest-scoring window starting at each word."""
    margins = np.full(offsets[-1], CLEAN_MARGIN, np.float32)
    for positions, _, window_margins in windows:
        margins[positions] = np.maximum(margins[positions], window_margins)
    return _word_margin_features(margins, offsets)[:, 1:]


def _fit_logistic(
    features: np.ndarray,
    is_positive: np.ndarray,
    l2_penalty: float = 0.1,
    num_steps: int = 50,
) -> np.ndarray:
    """Fit a logistic regression on Platt's smoothed targets using damped Newton steps.

    Features that get a negative weight are dropped, so that a more toxic word can never lower a score.
    """
    num_positives = np.count_nonzero(is_positive)
    targets = np.where(
        is_positive,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(is_positive) - num_positives + 2),
    )
    weights = np.zeros(features.shape[1])
    for _ in range(num_steps):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
    if weights[1:].min() < 0:
        feature_mask = np.arange(len(weights)) != 1 + weights[1:].argmin()
        return _fit_logistic(
            features * feature_mask, is_positive, l2_penalty, num_steps
        )
    return weights
