"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

The labeling functions are noisy and overlap. Expectation-maximization uses their agreement to
estimate each one's accuracy on good and bad texts without ground-truth labels (Dawid and Skene,
1979). Fitting needs only the count of each vote pattern, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlift.llm.words import Words, mix_hashes

ABSTAIN, BAD, GOOD = 0, 1, 2


@dataclass(frozen=True)
class LabelingFunction:
    """Labels a text by the fraction of its words that match the junk signal named by `sign`.

    Abstains when the fraction is between the two thresholds or the text is under `min_words` long.
    """

    sign: str
    good_up_to: float
    bad_from: float
    min_words: int


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 0.05, 0.25, 2),
    LabelingFunction("piled_punctuation", 0.1, 0.4, 2),
    LabelingFunction("not_a_word", 0.2, 0.4, 5),
    LabelingFunction("no_letter", 0.1, 0.35, 10),
    LabelingFunction("capitals", 0.2, 0.6, 3),
    LabelingFunction("exclamation", 0.05, 0.3, 3),
    LabelingFunction("stutter", 0.05, 0.4, 4),
    LabelingFunction("commonest_word", 0.15, 0.3, 10),
    LabelingFunction("repeated_phrase", 0.3, 0.6, 10),
)

# Priors: half of all texts are good, and each labeling function has one pseudo-vote per class
# that is correct with probability 0.8.
_PRIOR_CLASS_COUNTS = np.array(
    [1, *[1 / len(LABELING_FUNCTIONS)] * len(LABELING_FUNCTIONS)]
)
_PRIOR_NEGATIVE_VOTE_PROBS = np.array([0.2, *[0.8] * len(LABELING_FUNCTIONS)])[:, None]
_TOLERANCE = 1e-8


def detect_spelling_signals(words: pa.Array) -> dict[str, np.ndarray]:
    """Return a boolean mask for each junk signal that can be detected from a single word."""
    stripped = pc.utf8_trim(words, ".,;:!?'\"()«»“”‘’¿¡")
    is_alpha = pc.utf8_is_alpha(stripped).to_numpy(zero_copy_only=False)
    trimmed_bytes = pc.subtract(
        pc.binary_length(words), pc.binary_length(stripped)
    ).to_numpy()
    # Most words are letters with at most one punctuation mark. Skip them, as no regex can match.
    candidate_indices = np.flatnonzero(~is_alpha | (trimmed_bytes > 1))

    def match_regex(pattern: str) -> np.ndarray:
        mask = np.zeros(len(words), bool)
        mask[candidate_indices] = pc.match_substring_regex(
            words.take(candidate_indices), pattern
        )
        return mask

    return {
        "symbols": match_regex(r"[#*$%&|<>^~{}\\]"),
        "piled_punctuation": match_regex(r"[[:punct:]]{2}$"),
        "not_a_word": match_regex(r"[^\pL\pM\pP]|[#*%&@/_]|[!?]{2}"),
        "no_letter": match_regex(r"^\PL+$"),
        "capitals": pc.utf8_is_upper(words).to_numpy(zero_copy_only=False),
        "exclamation": pc.ends_with(words, "!").to_numpy(zero_copy_only=False),
    }


def repeats_at_lag(
    word_ids: np.ndarray, text_indices: np.ndarray, lag: int
) -> np.ndarray:
    """Return whether each word equals the word `lag` positions earlier in the same text."""
    is_repeat = np.zeros(len(word_ids), bool)
    is_repeat[lag:] = (word_ids[lag:] == word_ids[:-lag]) & (
        text_indices[lag:] == text_indices[:-lag]
    )
    return is_repeat


def vote_patterns(texts: pa.Array) -> pa.Array:
    """Encode the votes on each full text as an integer, one base-3 digit per labeling function."""
    words = Words.of(texts)
    signal_counts = _count_junk_signals(words)
    patterns = np.zeros(len(texts), np.int64)
    for digit, labeler in enumerate(LABELING_FUNCTIONS):
        fraction = signal_counts[labeler.sign] / np.maximum(words.counts, 1)
        vote = GOOD * (fraction <= labeler.good_up_to) + BAD * (
            fraction >= labeler.bad_from
        )
        patterns += 3**digit * np.where(
            words.counts >= labeler.min_words, vote, ABSTAIN
        )
    return pa.array(patterns)


@dataclass(frozen=True)
class LabelModel:
    """Latent class model with class priors (`shares`) and BAD vote probabilities (`objecting`).

    It uses several classes because a labeling function that reliably detects one type of junk may
    miss another. A class is junk if at least two labeling functions usually vote BAD on it.
    """

    shares: np.ndarray
    objecting: np.ndarray

    @classmethod
    def fit(cls, pattern_counts: Mapping[int, int]) -> LabelModel:
        """Run expectation-maximization until the likelihood converges, ignoring abstentions."""
        patterns = np.array(sorted(pattern_counts), np.int64)
        counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
        votes = _decode_votes(patterns)

        # Initialize one class from the passing texts, and one from each function's BAD votes.
        bad_votes = (votes == BAD).T
        joint = np.vstack([0.5 ** bad_votes.sum(axis=0), bad_votes])
        log_likelihood = -np.inf
        while True:
            soft_counts = joint / joint.sum(axis=0) * counts
            bad_vote_probs = (
                soft_counts @ bad_votes.T + _PRIOR_NEGATIVE_VOTE_PROBS
            ) / (soft_counts @ (votes != ABSTAIN) + 1)
            class_counts = soft_counts.sum(axis=1) + _PRIOR_CLASS_COUNTS
            model = cls(class_counts / class_counts.sum(), bad_vote_probs)
            joint = model._joint(votes)
            previous = log_likelihood
            log_likelihood = counts @ np.log(joint.sum(axis=0)) / class_counts.sum()
            if abs(log_likelihood - previous) < _TOLERANCE:
                return model

    @property
    def is_junk(self) -> np.ndarray:
        """Whether each latent class is junk."""
        return (self.objecting > 0.5).sum(axis=1) >= 2

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function when it does not abstain."""
        return self.shares @ np.where(
            self.is_junk[:, None], self.objecting, 1 - self.objecting
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote pattern."""
        joint = self._joint(_decode_votes(patterns))
        return joint[~self.is_junk].sum(axis=0) / joint.sum(axis=0)

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        log_p_bad = np.log(self.objecting)
        log_p_good = np.log1p(-self.objecting)
        log_likelihoods = log_p_bad @ (votes == BAD).T + log_p_good @ (votes == GOOD).T
        return self.shares[:, None] * np.exp(log_likelihoods)


def _decode_votes(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELING_FUNCTIONS)) % 3


def _count_junk_signals(words: Words) -> dict[str, np.ndarray]:
    """Count the words in each text that match each junk signal."""
    vocabulary, word_ids = words.encoded()
    text_indices = words.owners
    n_texts = len(words.counts)
    masks = {
        signal: mask[word_ids]
        for signal, mask in detect_spelling_signals(vocabulary).items()
    }
    masks["stutter"] = repeats_at_lag(word_ids, text_indices, 1)
    counts = {
        signal: np.bincount(text_indices[mask], minlength=n_texts)
        for signal, mask in masks.items()
    }

    # Pack the text index into the high bits so that one sort groups equal values within each text.
    word_keys, frequencies = np.unique(
        text_indices << 32 | word_ids, return_counts=True
    )
    counts["commonest_word"] = np.zeros(n_texts, np.int64)
    np.maximum.at(counts["commonest_word"], word_keys >> 32, frequencies)

    ids_u64 = word_ids.astype(np.uint64)
    trigram_hashes = mix_hashes(
        mix_hashes(ids_u64[:-2] << np.uint64(32) | ids_u64[1:-1]) + ids_u64[2:]
    )
    trigram_keys = text_indices[2:] << 32 | (trigram_hashes >> np.uint64(32)).view(
        np.int64
    )
    trigram_keys = np.sort(trigram_keys[text_indices[2:] == text_indices[:-2]])
    duplicate_keys = trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]]
    counts["repeated_phrase"] = np.bincount(duplicate_keys >> 32, minlength=n_texts)
    return counts
