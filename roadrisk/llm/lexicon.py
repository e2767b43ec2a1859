"""Lexicon for the clause grammar: seed words plus insults learned from labelled examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from roadrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    parent_indices,
    run_start_mask,
)
from roadrisk.llm.clause_grammar import Token
from roadrisk.llm.words import LOW_BYTE_MASKS, Words, hash_words

# Seed words for each token class, in English, German, French and Spanish.
SEED_WORDS = {
    Token.INSULT: """asshole bastard bitch dumbass idiot idiots imbecile jerk moron morons scumbag
        stupid arschloch dummkopf trottel vollidiot abruti connard crétin salaud estúpido gilipollas
        idiota imbécil""",
    Token.VIOLENCE: """beat destroy hurt kill murder punch shoot stab strangle schlage töte frapper
        tuer golpear matar""",
    Token.INTENT: "going gonna ll shall wanna want will werde werden allons vais vamos voy",
    Token.TARGET: "you your yourself yourselves dich dir du euch toi tu vous eres tú usted",
    Token.NEGATION: """ain aren didn doesn don isn never no nobody not wasn weren won wouldn kein
        keine nicht nie jamais pas nunca""",
    Token.SAYING: """called claimed claims said says shouted told wrote nannte sagt sagte schrieb
        dit traité dice dijo llamó""",
}
# A term is the hash of a whole word or of a stem with one of these byte lengths. The lowest three
# bits encode the kind: 0 for a whole word, and higher values for progressively shorter stems.
_STEM_BYTES = (8, 7, 6, 5, 4)
_KIND_MASK = np.uint64(7)

# Approximate number of terms that each toxic label is attributed to.
_CREDIT_PER_EXAMPLE = 4.0
_CREDIT_ROUNDS = 3
_MIN_WEIGHT = 0.25


class Vocabulary:
    """The distinct words in a block of texts and the terms derived from them."""

    def __init__(self, texts: list[bytes]):
        self.words = Words.of(texts, plain_marks=True)
        self.numbers, self.hashes = pd.factorize(self.words.hashes)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each term kind, yield the vocabulary indices of eligible words and their terms."""
        yield np.arange(len(self.hashes)), self.hashes & ~_KIND_MASK
        occurrence_idx = np.empty(len(self.hashes), np.int64)
        occurrence_idx[self.numbers] = np.arange(len(self.numbers))
        starts = self.words.starts[occurrence_idx]
        sizes = self.words.ends[occurrence_idx] - starts
        prefixes = self.words.heads(starts, sizes)
        for kind, size in enumerate(_STEM_BYTES, 1):
            eligible_idx = np.flatnonzero(sizes >= size)
            yield eligible_idx, mix64(
                prefixes[eligible_idx] & LOW_BYTE_MASKS[size]
            ) & ~_KIND_MASK | kind

    def occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each term kind, yield its unique terms and distinct (term code, text index) pairs."""
        n_texts = len(self.words.counts)
        word_idx, text_idx = np.divmod(
            distinct(self.numbers * n_texts + parent_indices(self.words.bounds)),
            n_texts,
        )
        for eligible_idx, terms in self.terms():
            term_codes = np.full(len(self.hashes), -1)
            term_codes[eligible_idx], unique_terms = pd.factorize(terms)
            pairs = term_codes[word_idx] * n_texts + text_idx
            yield unique_terms, *np.divmod(distinct(pairs[pairs >= 0]), n_texts)


_SEED_TOKENS_BY_HASH = pd.concat(
    pd.Series(token.value, hash_words(words), np.int8)
    for token, words in SEED_WORDS.items()
)


@dataclass(frozen=True)
class Lexicon:
    """Learned insult terms, each with a weight of at most 1."""

    terms: pd.Index
    weights: np.ndarray

    @classmethod
    def learn(
        cls, terms: np.ndarray, example_ids: np.ndarray, is_toxic: np.ndarray
    ) -> Lexicon:
        """Learn term weights from one row per (term, example) pair.

        Each toxic example distributes a fixed credit among its terms in proportion to their scores.
        After a few iterations, words that only co-occur with real insults retain little credit.
        A term's weight is its squared precision, discounted when its credit is low.
        """
        codes, unique_terms = pd.factorize(terms)
        n_terms = len(unique_terms)
        # Deduplicate terms that occur in exactly the same examples, keeping the most specific.
        fingerprints = np.zeros(n_terms, np.uint64)
        np.add.at(
            fingerprints, codes, mix64(example_ids.view(np.uint64) + GOLDEN_RATIO_64)
        )
        order = np.lexsort((unique_terms, unique_terms & _KIND_MASK, fingerprints))
        is_most_specific = np.zeros(n_terms, bool)
        is_most_specific[order[run_start_mask(fingerprints[order])]] = True

        credit = np.bincount(codes, is_toxic, n_terms) * is_most_specific
        precision = credit / np.maximum(np.bincount(codes, minlength=n_terms), 1)
        is_candidate = is_toxic & is_most_specific[codes]
        codes = codes[is_candidate]
        example_codes = pd.factorize(example_ids[is_candidate])[0]
        for _ in range(_CREDIT_ROUNDS):
            scores = (np.sqrt(credit) * precision**4)[codes]
            attribution = (
                _CREDIT_PER_EXAMPLE
                * scores
                / np.bincount(example_codes, scores)[example_codes]
            )
            credit = np.bincount(codes, np.minimum(attribution, 1), n_terms)
        weights = precision**2 * credit / (credit + 1)
        is_selected = weights >= _MIN_WEIGHT
        return cls(pd.Index(unique_terms[is_selected]), weights[is_selected])

    def read(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return the token class and weight (0 if not abusive) of each word in the texts."""
        weights = np.zeros(len(vocabulary.hashes))
        padded_weights = np.append(self.weights, 0.0)
        for eligible_idx, terms in vocabulary.terms():
            learned_weights = padded_weights[self.terms.get_indexer(terms)]
            weights[eligible_idx] = np.maximum(weights[eligible_idx], learned_weights)
        seed_tokens = _SEED_TOKENS_BY_HASH.reindex(
            vocabulary.hashes, fill_value=Token.OTHER.value
        ).to_numpy()
        tokens = np.where(
            (seed_tokens == Token.OTHER) & (weights > 0),
            Token.INSULT.value,
            seed_tokens,
        )
        is_abusive = (seed_tokens == Token.INSULT) | (seed_tokens == Token.VIOLENCE)
        weights = np.where(seed_tokens == Token.OTHER, weights, is_abusive)
        return tokens[vocabulary.numbers], weights[vocabulary.numbers]
