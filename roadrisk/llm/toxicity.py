"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A clause's evidence is the weight of its abusive words times the grammar's weight for its
pattern, so "you are an idiot" counts for far more than "you are not an idiot" or "they called me
an idiot". A text's score is a logistic function of its total evidence and its evidence per word.
The lexicon, grammar weights and logistic coefficients are learned from labels.

A score depends only on the text. A null or empty text has no evidence and scores the same as any
text without a match. Every row is scored, including duplicates, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from roadrisk.llm.arrays import to_list_array, parent_indices_at, to_struct_array
from roadrisk.llm.batches import (
    ID,
    TEXT,
    Batches,
    annotate,
    filter_by_text,
    map_batches,
    iter_text_blocks,
)
from roadrisk.llm.clause_grammar import (
    NUM_FLAG_COMBINATIONS,
    PRIOR_WEIGHTS,
    Grammar,
    ClauseFlag,
    Token,
    combine_flag_weights,
)
from roadrisk.llm.lexicon import Lexicon, Vocabulary
from roadrisk.llm.words import Words, hash_spans
from roadrisk.runtime import materialize

THRESHOLD = 0.7

_PUNCTUATION = {Token.QUOTE: b'"', Token.PAUSE: b",;:()", Token.STOP: b".!?\n"}
_PUNCTUATION_TOKENS = bytes(
    next((token for token, chars in _PUNCTUATION.items() if value in chars), 0)
    for value in range(256)
)
# Without labels, one plain insult in a short text is just enough to reach the threshold.
_PRIOR_COEFFICIENTS = np.array([-3.0, 3.0, 3.0])
_CURVE_STIFFNESS, _WEIGHT_STIFFNESS = 0.1, 1.0
_WEIGHT_MULTIPLIERS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
_FOLDS = 4
_TRAINING_BLOCK_BYTES = 4 << 20


def _match_clauses(
    lexicon: Lexicon, grammar: Grammar, texts: list[bytes]
) -> tuple[Words, pd.DataFrame]:
    """Run the grammar only on sentences containing an abusive word, since no others can match."""
    vocabulary = Vocabulary(texts)
    words = vocabulary.words
    word_tokens, word_weights = lexicon.read(vocabulary)
    byte_tokens = np.frombuffer(words.data.translate(_PUNCTUATION_TOKENS), np.uint8)
    punct_offsets = np.flatnonzero(byte_tokens > 0)
    sentence_ends = punct_offsets[byte_tokens[punct_offsets] == Token.STOP]
    has_abuse = np.zeros(len(sentence_ends), bool)
    has_abuse[sentence_ends.searchsorted(words.starts[word_weights > 0])] = True
    sentence_sizes = np.diff(words.starts.searchsorted(sentence_ends), prepend=0)
    word_idx = np.flatnonzero(np.repeat(has_abuse, sentence_sizes))
    punct_offsets = punct_offsets[has_abuse[sentence_ends.searchsorted(punct_offsets)]]

    offsets = np.append(words.starts[word_idx], punct_offsets)
    order = np.argsort(offsets, kind="stable")
    offsets = offsets[order]
    tokens = np.append(word_tokens[word_idx], byte_tokens[punct_offsets])[order]
    is_end = tokens >= Token.PAUSE
    abuse_weights = np.append(word_weights[word_idx], np.zeros(len(punct_offsets)))[
        order
    ]
    patterns, weights = grammar.clauses(tokens)
    clauses = {
        "text": parent_indices_at(words.text_starts, offsets[is_end]),
        "start": offsets[np.roll(is_end, 1)],
        "end": offsets[is_end],
        "pattern": patterns,
        "abuse": np.bincount(is_end.cumsum() - is_end, abuse_weights),
        "weight": weights,
    }
    return words, pd.DataFrame(clauses)[weights > 0]


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    per_hundred_words = evidence * 100 / (100 + n_words)
    return np.stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(per_hundred_words)], 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    grammar: Grammar
    curve: np.ndarray

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and matched clauses for each text."""
        words, matches = _match_clauses(self.lexicon, self.grammar, texts)
        doc_idx = matches.text.to_numpy()
        evidence = (matches.abuse * matches.weight).to_numpy()
        features = _build_features(
            np.bincount(doc_idx, evidence, len(texts)), words.counts
        )
        pattern_names = {
            p: " ".join(flag.name.lower() for flag in ClauseFlag if p & flag)
            for p in set(matches.pattern)
        }
        clauses = to_struct_array(
            start=words.char_offsets(doc_idx, matches.start.to_numpy()),
            end=words.char_offsets(doc_idx, matches.end.to_numpy()),
            pattern=pa.array(
                [pattern_names[pattern] for pattern in matches.pattern], pa.string()
            ),
            evidence=evidence,
        )
        offsets = doc_idx.searchsorted(np.arange(len(texts) + 1))
        return _sigmoid((features * self.curve).sum(axis=1)), to_list_array(
            offsets, clauses
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` in [0, 1] and ``clauses`` with code point offsets."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    clauses_type = (
        "array<struct<start: int, end: int, pattern: string, evidence: double>>"
    )
    return annotate(
        docs,
        lambda texts: broadcast_model.value.judge(texts),
        f"score double, clauses {clauses_type}",
        keep,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_by_text(
        docs, lambda texts: broadcast_model.value.judge(texts)[0] < threshold
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_pairs: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``); null labels are ignored.

    Up to ``max_examples`` labelled documents are sampled by id hash, and near-duplicates among
    them are removed. Term counts are computed in Spark. Only the most discriminative terms, with
    at most ``max_pairs`` term-example pairs in total, and a few aggregates per example are
    collected to the driver for fitting.
    Without labels, the model uses the predefined word lists and the prior weights.
    """
    examples = _sample_examples(docs, labels, max_examples)
    pairs = _term_example_pairs(
        examples, _select_discriminative_terms(examples, max_pairs)
    )

    def fit_lexicon(train_pairs: pd.DataFrame) -> Lexicon:
        terms = train_pairs.term.to_numpy().view(np.uint64)
        return Lexicon.learn(
            terms, train_pairs[ID].to_numpy(), train_pairs.toxic.to_numpy()
        )

    # Fit the weights and coefficients on evidence from out-of-fold lexicons to avoid leakage.
    evidence = _collect_evidence(
        examples, [fit_lexicon(pairs[pairs.fold != fold]) for fold in range(_FOLDS)]
    )
    weights, coefs = _fit_weights(evidence)
    return ToxicityModel(fit_lexicon(pairs), Grammar(weights), coefs)


def _minhash(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's minimum word-trigram hash, which near-duplicates usually share."""
    words = Words.of(texts)
    starts, offsets = words.window_starts(3)
    keys = hash_spans(words.hashes, words.bounds[:-1], words.counts)
    has_trigrams = np.diff(offsets) > 0
    keys[has_trigrams] = np.minimum.reduceat(
        hash_spans(words.hashes, starts, 3), offsets[:-1][has_trigrams]
    )
    return [keys.view(np.int64)]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        col(ID).cast("bigint"), col("toxic").cast("boolean")
    ).dropna()
    sampled = valid_labels.groupBy(ID).agg(F.max("toxic").alias("toxic"))
    sampled = sampled.orderBy(xxhash64(ID), ID).limit(max_examples)
    labelled = broadcast(sampled).join(docs.select(ID, TEXT), ID)
    hashed = annotate(labelled, _minhash, "family bigint", (ID, "toxic", TEXT))
    deduplicated = hashed.groupBy("family", "toxic").agg(
        F.min(struct(ID, TEXT)).alias("first")
    )
    fold = pmod("family", lit(_FOLDS)).alias("fold")
    return materialize(deduplicated.select("first.*", "toxic", fold))


def _select_discriminative_terms(examples: DataFrame, max_pairs: int) -> pd.Index:
    """Return terms that indicate toxicity, most discriminative first.

    A term must occur in at least two toxic examples, and at least half its examples must be toxic.
    """

    def count_terms(batches: Batches) -> Iterator[list]:
        for block, texts in iter_text_blocks(batches, _TRAINING_BLOCK_BYTES):
            toxic = block["toxic"].to_numpy(zero_copy_only=False)
            for terms, term_idx, doc_idx in Vocabulary(texts).occurrences():
                toxic_counts = np.bincount(
                    term_idx[toxic[doc_idx]], minlength=len(terms)
                )
                yield [
                    terms.view(np.int64),
                    toxic_counts,
                    np.bincount(term_idx, minlength=len(terms)),
                ]

    top_terms = (
        map_batches(examples, count_terms, "term bigint, toxic int, seen int")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .where("toxic >= 2 AND 2 * toxic >= seen")
        .orderBy(expr("seen - 2 * toxic"), "term")
        .limit(max_pairs // 10)
        .toArrow()
    )
    within_limit = top_terms["seen"].to_numpy().cumsum() <= max_pairs
    return pd.Index(top_terms["term"].to_numpy()[within_limit].view(np.uint64))


def _term_example_pairs(examples: DataFrame, selected_terms: pd.Index) -> pd.DataFrame:
    """Return one row per selected term and example that contains it."""

    def emit_pairs(batches: Batches) -> Iterator[list]:
        for block, texts in iter_text_blocks(batches):
            for terms, term_idx, doc_idx in Vocabulary(texts).occurrences():
                is_selected = (selected_terms.get_indexer(terms) >= 0)[term_idx]
                matched_examples = block.select([ID, "toxic", "fold"]).take(
                    doc_idx[is_selected]
                )
                yield [
                    terms[term_idx[is_selected]].view(np.int64),
                    *matched_examples.columns,
                ]

    pairs = map_batches(
        examples, emit_pairs, f"term bigint, {ID} bigint, toxic boolean, fold int"
    )
    return pairs.toArrow().to_pandas().sort_values(["term", ID])


def _collect_evidence(examples: DataFrame, lexicons: Sequence[Lexicon]) -> pa.Table:
    """Collect each example's word count and total abusive-word weight per clause pattern."""
    grammar = Grammar()

    def compute_evidence(texts: list[bytes], folds: pa.Array) -> list:
        n_words = np.zeros(len(texts), np.int64)
        abuse_weights = np.zeros((len(texts), NUM_FLAG_COMBINATIONS))
        for fold, lexicon in enumerate(lexicons):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            words, matches = _match_clauses(
                lexicon, grammar, [texts[row] for row in rows]
            )
            n_words[rows] = words.counts
            np.add.at(
                abuse_weights, (rows[matches.text], matches.pattern), matches.abuse
            )
        return [
            n_words,
            to_list_array(
                NUM_FLAG_COMBINATIONS * np.arange(len(texts) + 1), abuse_weights.ravel()
            ),
        ]

    schema = "n_words bigint, abuse array<double>"
    return (
        annotate(examples, compute_evidence, schema, (ID, "toxic"), reads=("fold",))
        .toArrow()
        .sort_by(ID)
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return the loss and coefficients.

    The coefficients are L2-regularized towards the prior.
    """

    def compute_loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(labels, -1, 1) * (features @ coefs)).sum()
        return (
            log_loss + _CURVE_STIFFNESS / 2 * ((coefs - _PRIOR_COEFFICIENTS) ** 2).sum()
        )

    coefs, best_loss = _PRIOR_COEFFICIENTS, compute_loss(_PRIOR_COEFFICIENTS)
    while True:
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (probs - labels) + _CURVE_STIFFNESS * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _CURVE_STIFFNESS * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        trials = (
            (compute_loss(trial), trial)
            for trial in (coefs - step / 4**i for i in range(4))
        )
        accepted = next(
            (trial for trial in trials if trial[0] < best_loss - 1e-4), None
        )
        if accepted is None:
            return best_loss, coefs
        best_loss, coefs = accepted


def _fit_weights(evidence: pa.Table) -> tuple[dict[ClauseFlag, float], np.ndarray]:
    """Tune the grammar weights by coordinate-wise grid search, regularized towards their priors."""
    abuse_weights = (
        evidence["abuse"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FLAG_COMBINATIONS)
    )
    n_words = evidence["n_words"].to_numpy()
    labels = evidence["toxic"].to_numpy()

    def fit(weights: Mapping[ClauseFlag, float]) -> tuple[float, np.ndarray]:
        pattern_weights = np.array(
            [
                combine_flag_weights(pattern, weights)
                for pattern in range(NUM_FLAG_COMBINATIONS)
            ]
        )
        loss, coefs = _fit_logistic(
            _build_features(abuse_weights @ pattern_weights, n_words), labels
        )
        penalty = sum(
            np.log(weights[flag] / prior) ** 2 for flag, prior in PRIOR_WEIGHTS.items()
        )
        return loss + _WEIGHT_STIFFNESS * penalty, coefs

    weights = dict(PRIOR_WEIGHTS)
    for flag in (
        ClauseFlag.NEGATED,
        ClauseFlag.TARGETED,
        ClauseFlag.REPORTED,
        ClauseFlag.THREAT,
        ClauseFlag.IDLE,
    ):
        trials = [
            weights | {flag: PRIOR_WEIGHTS[flag] * factor}
            for factor in _WEIGHT_MULTIPLIERS
        ]
        weights = min(trials, key=lambda trial: fit(trial)[0])
    return weights, fit(weights)[1]
