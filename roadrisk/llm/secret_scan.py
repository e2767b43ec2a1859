"""Secret detection in pure Spark SQL, using three regexes and character-level Markov models.

One first-order model describes random strings and another describes ordinary identifiers. A long
token is flagged as a secret if its log-likelihood ratio clearly favours the random model. The
ratios are embedded in the query plan as a fixed-size lookup table, so a scan is a projection with
no Python UDFs, joins or shuffles.

Spans are zero-based, end-exclusive code point offsets. Every row gets a result, including
duplicates. Null text has no spans and stays null when redacted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    date_from_unix_date,
    element_at,
    elt,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from roadrisk.llm.batches import ID, TEXT, column, with_text

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = KINDS[:3]

_TOKEN_CHARACTERS = "A-Za-z0-9+/_=-"
_SPANS_SCHEMA = "array<struct<start: int, kind_no: int, end: int, match_start: int>>"
# Block size for cumulative sums, which avoids copying the full array once per match.
_RUN = 256
# Chunk size for long strings, which bounds the cost of looking up a character by position.
_PIECE = 2048
# Common words in source code names, so the model learns identifiers even from a prose-only corpus.
_CODE_WORDS = """
abstract account add application array async base buffer builder cache callback check
class client column config connection content context controller count create current data default
delete document element error event exception factory field file filter format function get global
handler header http index info init input instance interface internal item json key layout length
list listener load manager map max message method model module name network node number object
option output package parse path process project property provider query queue read request
resource response result schema server service session set size source state stream string system
table task test thread time type update user util value version view window worker write""".split()


@dataclass(frozen=True)
class _SecretPattern:
    """Capture ``group`` is the secret and ends the match; secrets under ``min_length`` are dropped."""

    regex: str
    group: int = 0
    min_length: int = 0


_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    "access": _SecretPattern("AKIA[A-Z0-9]{12,}"),
    "hex": _SecretPattern("[0-9a-f]{32,}"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _encode_transitions(token: Column) -> Column:
    """Encode each character bigram as an integer. The token must have at least two characters."""
    codes = transform(split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1)
    return _let(
        codes,
        lambda c: transform(
            F.slice(c, 2, F.size(c)),
            lambda next_code, i: c[i] * len(ALPHABET) + next_code,
        ),
    )


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of character transitions, and the thresholds for flagging a secret.

    A token of at least ``min_length`` characters is classified as random if its ratio reaches
    ``min_ratio`` nats in total and averages at least ``min_step_ratio`` per transition.
    """

    ratios: tuple[float, ...]
    min_length: int = 16
    min_ratio: float = 12.0
    min_step_ratio: float = 0.5

    def ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio (random vs. ordinary) of a token over ``ALPHABET``."""
        lookup = split(lit(",".join(map(repr, self.ratios))), ",").cast("array<double>")

        def add_chunk_score(total: Column, chunk: Column) -> Column:
            return aggregate(
                _encode_transitions(chunk),
                total,
                lambda acc, bigram: acc + lookup[bigram],
            )

        overlapping_chunk_regex = lit(f"(?=(.{{2,{_PIECE + 1}}})).{{1,{_PIECE}}}")
        return aggregate(
            regexp_extract_all(token, overlapping_chunk_regex, 1),
            lit(0.0),
            add_chunk_score,
        )

    def is_random(self, token: Column) -> Column:
        threshold = greatest(
            lit(self.min_ratio), self.min_step_ratio * (length(token) - 1)
        )
        return self.ratio(token) >= threshold


def train_secret_model(samples: DataFrame, smoothing: float = 0.05) -> SecretModel:
    """Fit both models from ``sample`` strings labelled ``is_secret``; null rows are ignored.

    Each transition matrix row is interpolated with the uniform distribution, weighted by
    ``smoothing``, so no single transition dominates a token's score. If either class has no
    samples, no token is classified as random.
    """
    size = len(ALPHABET)
    tokens = regexp_extract_all("sample", lit(f"[{_TOKEN_CHARACTERS}]{{2,}}"), 0)
    transitions = (
        samples.select(col("is_secret").cast("boolean"), explode(tokens).alias("token"))
        .filter("is_secret IS NOT NULL")
        .selectExpr("*", "explode(sequence(1, length(token) - 1)) AS place")
        .selectExpr("is_secret", "substring(token, place, 2) AS step")
    )
    counts = {label: [0] * size**2 for label in (True, False)}
    for label, (first, second), count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[label][ALPHABET.index(first) * size + ALPHABET.index(second)] = count
    if not all(map(any, counts.values())):
        return SecretModel((0.0,) * size**2)

    def compute_log_probs(bigram_counts: list[int]) -> list[float]:
        totals = [
            sum(bigram_counts[start : start + size]) + 1
            for start in range(0, size**2, size)
        ]
        probs = (
            (count + 1 / size) / totals[bigram // size]
            for bigram, count in enumerate(bigram_counts)
        )
        return [math.log((1 - smoothing) * prob + smoothing / size) for prob in probs]

    log_prob_pairs = zip(
        compute_log_probs(counts[True]), compute_log_probs(counts[False])
    )
    return SecretModel(
        tuple(round(random - ordinary, 3) for random, ordinary in log_prob_pairs)
    )


def build_training_samples(docs: DataFrame, max_documents: int = 200) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Negative samples use common source code words and words from at most ``max_documents``
    documents, sampled by id hash. They include single words, word pairs in common identifier
    styles, numbers, dates and placeholders. Positive samples are digests of the word pairs,
    encoded in common key alphabets.
    """
    sampled_ids = (
        docs.select(ID).distinct().orderBy(xxhash64(ID), ID).limit(max_documents)
    )
    texts = (
        docs.join(broadcast(sampled_ids), ID, "left_semi")
        .groupBy(ID)
        .agg(F.max(TEXT).alias(TEXT))
    )
    code_words = docs.sparkSession.range(1).select(
        lit(" ".join(_CODE_WORDS * 40)).alias(TEXT)
    )
    words = regexp_extract_all(lower(TEXT), lit("[a-z]+"), 0)
    pairs = _let(words, lambda w: arrays_zip(w.alias("a"), reverse(w).alias("b")))
    pairs = (
        texts.select(TEXT)
        .union(code_words)
        .select(posexplode(pairs))
        .selectExpr("col.*", "sha2(concat_ws(' ', pos, col.a, col.b), 256) AS digest")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "digest")
    )

    a = col("a")
    b = col("b")
    digest = col("digest")
    checksum = crc32(digest)
    base64 = F.base64(unhex(substring(digest, 1, 36)))
    ordinary_formats = (
        concat(a, initcap(b)),
        concat(initcap(a), initcap(b)),
        *(concat_ws(separator, a, b) for separator in "_-/="),
        upper(concat_ws("_", a, b)),
        concat_ws("_", a, checksum),
        repeat(substring(base64, 1, 1), 4),
        date_from_unix_date((checksum % 30_000).cast("int")).cast("string"),
    )
    secret_formats = (
        substring(digest, 1, 24),
        base64,
        translate(base64, "+/", "-_"),
        conv(substring(digest, 1, 15), 16, 36),
        lower(conv(substring(digest, 1, 15), 16, 36)),
    )

    def make_sample(formats: Sequence[Column], is_secret: bool) -> Column:
        sample = elt((1 + checksum % len(formats)).cast("int"), *formats)
        return struct(sample.alias("sample"), lit(is_secret).alias("is_secret"))

    rows = array(
        make_sample([a], False),
        make_sample(ordinary_formats, False),
        make_sample(secret_formats, True),
    )
    return pairs.select(inline(rows))


def _cumulative_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of a non-empty integer array."""

    def prefix_sums(start: Column, terms: Column) -> Column:
        initial = array(start).cast("array<int>")
        return aggregate(
            terms, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return _let(
            prefix_sums(lit(0), block_sums),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(prefix_sums(offsets[i], block), 2, _RUN),
            ),
        )

    def split_into_blocks(terms: Column) -> Column:
        starts = sequence(lit(1), F.size(terms), lit(_RUN))
        return transform(starts, lambda start: F.slice(terms, start, _RUN))

    return flatten(_let(_let(values, split_into_blocks), scan_blocks))


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: _SecretPattern,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of a pattern's leftmost matches, filtered by ``predicate`` or by length."""

    def measure_match(match: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        is_secret = (
            predicate(secret) if predicate else length(secret) >= pattern.min_length
        )
        secret_length = when(is_secret, length(secret)).otherwise(0)
        return struct(length(match).alias("whole"), secret_length.alias("secret"))

    def build_span(match: Column, end: Column) -> Column:
        kind_no = lit(KINDS.index(kind)).alias("kind_no")
        match_start = (end - match.whole).alias("match_start")
        return struct(
            (end - match.secret).alias("start"), kind_no, end.alias("end"), match_start
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, F.size(matches))
        ends = _cumulative_sum(
            zip_with(gaps, matches, lambda gap, m: length(gap) + m.whole)
        )
        spans = F.filter(zip_with(matches, ends, build_span), lambda s: s.start < s.end)
        empty = array().cast(_SPANS_SCHEMA)
        return when(exists(matches, lambda match: match.secret > 0), spans).otherwise(
            empty
        )

    return _let(
        transform(regexp_extract_all(text, lit(pattern.regex), 0), measure_match),
        locate_matches,
    )


def secret_spans(text: Column, model: SecretModel, with_names: bool = False) -> Column:
    """Return an array of (``kind``, ``start``, ``end``), sorted by start, then ``KINDS`` order.

    An assignment span covers only the value, or the full match including the name if
    ``with_names`` is set. A random token is omitted if a regex already matched the same span.
    """
    text = coalesce(text, lit(""))
    token_pattern = _SecretPattern(f"[{_TOKEN_CHARACTERS}]{{{model.min_length},}}")
    spans_by_kind = [
        _find_pattern_spans(text, kind, pattern) for kind, pattern in _PATTERNS.items()
    ]
    spans_by_kind.append(
        _find_pattern_spans(text, "random", token_pattern, model.is_random)
    )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev = get(spans, i - 1)
            is_duplicate = prev.start.eqNullSafe(span.start) & prev.end.eqNullSafe(
                span.end
            )
            return (span.kind_no < len(PATTERN_KINDS)) | ~is_duplicate

        return F.filter(spans, should_keep)

    def expand_to_match(span: Column) -> Column:
        return span.withField("start", span.match_start)

    def label_span(span: Column) -> Column:
        kind = lit(list(KINDS))[span.kind_no]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = _let(sort_array(concat(*spans_by_kind)), deduplicate_spans)
    return transform(
        sort_array(transform(spans, expand_to_match)) if with_names else spans,
        label_span,
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    keep: Sequence[str] = (ID,),
    with_names: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns plus ``secrets``, replacing any existing column of that name."""
    passthrough_cols = [column(name) for name in keep if name.lower() != "secrets"]
    return docs.select(
        *passthrough_cols, secret_spans(col(TEXT), model, with_names).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each group of overlapping secret spans with ``mask``, keeping all rows and columns."""
    text = col(TEXT)

    def mask_spans(spans: Column, chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = ((offset / _PIECE).cast("int") for offset in (start, end))
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(chunk_text, start % _PIECE + 1, end - start)

        # With starts and ends sorted separately, no span covers the gap from an end to the next start.
        gap_starts = array_prepend(sort_array(spans.end), 0)
        gap_ends = array_append(spans.start, length(text))
        gaps = zip_with(
            gap_starts, gap_ends, lambda a, b: when(a <= b, slice_text(a, b))
        )
        return array_join(gaps, mask)

    def redact_text(spans: Column) -> Column:
        text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE}}}"), 0)
        redacted = _let(text_chunks, lambda chunks: mask_spans(spans, chunks))
        return when(F.size(spans) > 0, redacted).otherwise(text)

    return with_text(docs, _let(secret_spans(text, model), redact_text))
