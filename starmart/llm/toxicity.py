"""Detect toxic passages as maximal-scoring segments of token log-odds.

A token's score is the log-odds of its stem in toxic versus clean documents, with Dirichlet priors.
Tokens outside the lexicon score slightly below zero, so a passage's score reflects its density of
toxic tokens. One linear scan finds every maximal-scoring segment (Ruzzo and Tompa, 1999). In clean
text of n tokens, the expected number of segments scoring at least S is K n exp(-λ S) (Karlin and
Altschul, 1990), so an isolated word in a long text has little weight and an abusive paragraph is
never diluted. A document's evidence is the total surprisal of its significant segments, which
Platt scaling converts to a probability. K, λ and the scaling are fitted on out-of-fold scores.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    isnotnull,
    left,
    lit,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.documents import text_bytes
from starmart.llm.tasks import (
    Rows,
    bounded_sample,
    chunk_by_size,
    map_rows,
    map_to_columns,
)
from starmart.scratch import discarding_intermediates, materialize

MAX_TRAINING_LABELS = 100_000
MAX_LEXICON_STEMS = 200_000
THRESHOLD = 0.3

_FOLDS = 4
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_PRIOR_TOKENS = 2.0
_MIN_LOG_ODDS = 2.0
_MAX_DECAY = 2.0
_BATCH_BYTES = 1 << 23
_TOKEN = re.compile(r"\w+")
_SCAN_SCHEMA = "tokens int, segments array<struct<start: int, end: int, score: double>>"


def tokenize(text: bytes) -> list[str]:
    """Split text into lowercase tokens of word characters."""
    return _TOKEN.findall(text.decode(errors="replace").lower())


def maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple]:
    """Find every maximal-scoring segment as (start, end, score), in linear time.

    ``hits`` holds (position, score) for each positive token. All other tokens score ``background``.
    """
    # Each candidate holds its start and end, the cumulative score before and after it, and the
    # index of the nearest earlier candidate that starts from a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, cursor = 0.0, 0
    for position, score in hits:
        start, low = position, total + background * (position - cursor)
        total, cursor = low + score, position + 1
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= total:
                break
            start, _, low, _, back_pointer = stack[prev_index]
            del stack[prev_index:]
            prev_index = back_pointer
        stack.append((start, cursor, low, total, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


class Lexicon:
    """Log-odds by stem. Tokens use their longest matching stem; a trailing space marks a word end."""

    def __init__(self, log_odds: dict[str, float], background: float) -> None:
        self.log_odds = log_odds
        self.background = background
        self._heads = {stem[: _STEM_LENGTHS[0]].rstrip() for stem in log_odds}

    def segments(self, tokens: list[str]) -> list[tuple]:
        """Return the maximal-scoring segments of a token sequence."""
        prefixes, length = self._heads, _STEM_LENGTHS[0]
        scored = [
            (i, self._score(token))
            for i, token in enumerate(tokens)
            if token[:length] in prefixes
        ]
        return maximal_segments((hit for hit in scored if hit[1] > 0), self.background)

    def _score(self, token: str) -> float:
        scores = [
            self.log_odds[stem] for stem in _stems(f"{token} ") if stem in self.log_odds
        ]
        return scores[-1] if scores else 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value ``rate`` K and ``decay`` λ, and the logistic coefficients."""

    lexicon: Lexicon
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = -math.inf

    def passages(self, scan: Column) -> Column:
        """Return the segments expected less than once in clean text of the same length."""
        log_search_space = F.log(self.rate * scan["tokens"])

        def add_surprisal(segment: Column) -> Column:
            return segment.withField(
                "surprise", self.decay * segment["score"] - log_search_space
            )

        return F.filter(
            transform(scan["segments"], add_surprisal), lambda x: x["surprise"] > 0
        )

    def probability(self, passages: Column) -> Column:
        """Return the probability that a document with these passages is toxic."""
        return 1 / (1 + exp(-self.intercept - self.slope * _evidence(passages)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the significant ``passages``, with token offsets.

    The score depends only on the text. Null or empty text scores the same as any text without a
    significant passage. Other columns are preserved, unless they have one of the new names.
    """
    lexicon = model.lexicon
    segment_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
    )
    scan_type = pa.struct({"tokens": pa.int32(), "segments": pa.list_(segment_type)})

    @arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((_scan(lexicon, text.as_py()) for text in texts), scan_type)

    scanned = docs.withColumn("passages", scan(text_bytes()))
    with_passages = scanned.withColumn("passages", model.passages(col("passages")))
    return with_passages.withColumn("score", model.probability(col("passages")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their original columns."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


@discarding_intermediates()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_labels: int = MAX_TRAINING_LABELS,
    lexicon_stems: int = MAX_LEXICON_STEMS,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels``, where ``toxic`` is 1 for toxic and 0 for clean.

    At most ``training_labels`` labelled ids are sampled, and the lexicon holds at most
    ``lexicon_stems`` stems. These limits bound all broadcast and collected data. Null labels and
    ids are ignored, and an id with conflicting labels is treated as toxic. If either class has no
    text, the model scores every document 0.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled = broadcast(
        materialize(bounded_sample(doc_labels, col("doc_id"), training_labels))
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(sampled, "doc_id")
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    examples = texts.select(
        "toxic", pmod(xxhash64("text"), _FOLDS).alias("fold"), "text"
    )

    word_counts = materialize(_word_counts(examples))
    totals = np.array(word_counts.agg(_summed_counts()).first()[0], float).reshape(
        2, _FOLDS
    )
    if not (totals.sum(axis=1) > 0).all():
        return ToxicityModel(Lexicon({}, 0.0))
    stems = _collect_candidate_stems(
        word_counts, *totals.sum(axis=1).tolist(), lexicon_stems
    )
    *fold_lexicons, lexicon = (
        _build_lexicon(stems, totals, fold) for fold in range(_FOLDS + 1)
    )
    scans = map_rows(
        examples,
        partial(_scan_out_of_fold, fold_lexicons),
        f"toxic boolean, {_SCAN_SCHEMA}",
    )
    return _calibrate_model(lexicon, materialize(scans))


def _stems(word: str) -> list[str]:
    return [*(word[:length] for length in _STEM_LENGTHS), word]


def _explode_stems(word_col: str) -> Column:
    prefixes = (left(word_col, lit(length)) for length in _STEM_LENGTHS)
    return explode(array_distinct(array(*prefixes, word_col)))


def _scan(lexicon: Lexicon, text: bytes) -> tuple[int, list[tuple]]:
    tokens = tokenize(text)
    return len(tokens), lexicon.segments(tokens)


def _scan_out_of_fold(lexicons: list[Lexicon], examples: Rows) -> Rows:
    return (
        (is_toxic, *_scan(lexicons[fold], text)) for is_toxic, fold, text in examples
    )


def _count_word_contexts(examples: Rows) -> Iterator[tuple]:
    """Yield word, context, cell and count columns. The cell is the fold, plus ``_FOLDS`` if toxic."""
    for batch in chunk_by_size(examples, lambda row: len(row[-1]), _BATCH_BYTES):
        clean_counts = [Counter() for _ in range(_FOLDS)]
        for is_toxic, fold, text in batch:
            tokens = tokenize(text)
            if is_toxic:
                trigrams = map(" ".join, zip(["", *tokens], tokens, [*tokens[1:], ""]))
                contexts = [
                    xxhash.xxh32_intdigest(trigram.encode()) for trigram in trigrams
                ]
                yield tokens, contexts, [_FOLDS + fold] * len(tokens), [1] * len(tokens)
            else:
                clean_counts[fold].update(tokens)
        for fold, counts in enumerate(clean_counts):
            yield [*counts], [-1 - fold] * len(counts), [fold] * len(counts), [
                *counts.values()
            ]


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``counts`` per clean fold, followed by those per toxic fold.

    Occurrences in toxic text are deduplicated by trigram context. Otherwise the harmless words
    in a heavily duplicated toxic document would also look toxic.
    """
    occurrences = map_to_columns(
        examples,
        _count_word_contexts,
        "word string, context bigint, cell int, n bigint",
    )
    count = when(col("context") < 0, F.sum("n")).otherwise(1).alias("n")
    deduplicated = occurrences.groupBy("word", "context").agg(
        F.min("cell").alias("cell"), count
    )
    fold_counts = (
        F.sum(col("n") * (col("cell") == i).cast("int")) for i in range(2 * _FOLDS)
    )
    word = concat("word", lit(" ")).alias("word")
    return deduplicated.groupBy(word).agg(array(*fold_counts).alias("counts"))


def _summed_counts() -> Column:
    fold_counts = (coalesce(F.sum(col("counts")[i]), lit(0)) for i in range(2 * _FOLDS))
    return array(*fold_counts).alias("counts")


def _collect_candidate_stems(
    word_counts: DataFrame, clean_total: float, toxic_total: float, limit: int
) -> list[Row]:
    """Collect counts for the candidate stems of any fold's lexicon, by descending likelihood gain."""
    stems = word_counts.select(_explode_stems("word").alias("stem"), "counts")
    stems = materialize(stems.groupBy("stem").agg(_summed_counts()))
    fold_counts = [col("counts")[i] for i in range(2 * _FOLDS)]
    clean_count = sum(fold_counts[:_FOLDS])
    toxic_count = sum(fold_counts[_FOLDS:])
    gain = _likelihood_gain(
        clean_count, toxic_count, toxic_total / (clean_total + toxic_total), F.log
    )
    is_enriched = (
        toxic_count / toxic_total
        > math.exp(_MIN_LOG_ODDS - 0.5) * clean_count / clean_total
    )
    roots = (
        stems.filter(is_enriched & (gain > 0.75 * _min_significant_gain(toxic_total)))
        .select("stem")
        .toDF("root")
    )
    candidates = stems.withColumn("root", _explode_stems("stem")).join(
        materialize(roots), "root"
    )
    return candidates.drop("root").distinct().orderBy(gain.desc(), "stem").take(limit)


def _likelihood_gain(clean_count, toxic_count, base_rate: float, log=math.log):
    """Return the log-likelihood gain of a stem-specific toxic rate. Accepts numbers or Columns."""
    total = clean_count + toxic_count + 1e-9
    classes = ((clean_count, 1 - base_rate), (toxic_count, base_rate))
    return sum(count * log((count + 1e-9) / total / rate) for count, rate in classes)


def _min_significant_gain(toxic_total: float) -> float:
    """Return a gain that no stem is likely to reach by chance, given the toxic token count."""
    return 1 + math.log(toxic_total)


def _build_lexicon(stems: list[Row], totals: np.ndarray, held_out_fold: int) -> Lexicon:
    """Build a lexicon of significantly and strongly toxic stems, plus all their longer forms."""
    train_mask = np.arange(_FOLDS) != held_out_fold
    clean_total, toxic_total = (totals @ train_mask + 1).tolist()
    base_rate = toxic_total / (clean_total + toxic_total)
    count_matrix = (
        np.array([row.counts for row in stems], float).reshape(-1, 2, _FOLDS)
        @ train_mask
    )
    counts = dict(zip((row.stem for row in stems), count_matrix.tolist()))

    def posterior(clean_count: float, toxic_count: float, prior: float) -> float:
        return (toxic_count + _PRIOR_TOKENS * prior) / (
            clean_count + toxic_count + _PRIOR_TOKENS
        )

    def log_odds(toxic_rate: float) -> float:
        return math.log(toxic_rate / (1 - toxic_rate) * clean_total / toxic_total)

    roots = {
        stem
        for stem, class_counts in counts.items()
        if log_odds(posterior(*class_counts, base_rate)) > _MIN_LOG_ODDS
        and _likelihood_gain(*class_counts, base_rate)
        > _min_significant_gain(toxic_total)
    }
    scores = {}
    clean_remaining = clean_total
    toxic_remaining = toxic_total
    for stem, (clean_count, toxic_count) in counts.items():
        if root := next((prefix for prefix in _stems(stem) if prefix in roots), None):
            # Centre each form's prior on the other forms of the same root.
            root_prior = posterior(
                counts[root][0] - clean_count, counts[root][1] - toxic_count, base_rate
            )
            scores[stem] = log_odds(posterior(clean_count, toxic_count, root_prior))
        if root == stem:
            clean_remaining = clean_remaining - clean_count
            toxic_remaining = toxic_remaining - toxic_count
    return Lexicon(
        scores,
        background=math.log(
            toxic_remaining / toxic_total * clean_total / clean_remaining
        ),
    )


def _evidence(passages: Column) -> Column:
    return log1p(aggregate(passages["surprise"], lit(0.0), lambda acc, x: acc + x))


def _calibrate_model(lexicon: Lexicon, scans: DataFrame) -> ToxicityModel:
    """Fit the exponential tail of the clean segment scores, then the logistic calibration."""
    peaks = F.filter("segments.score", lambda score: score > _MIN_LOG_ODDS)
    excess = aggregate(peaks, lit(0.0), lambda acc, score: acc + score - _MIN_LOG_ODDS)
    sums = scans.filter(~col("toxic")).agg(
        F.sum("tokens"), F.sum(size(peaks)), F.sum(excess)
    )
    # A pseudocount of one gives λ = 1, the value for true log-odds, if clean text has no peaks.
    num_tokens, num_peaks, total_excess = (value + 1 for value in sums.first())
    decay = min(num_peaks / total_excess, _MAX_DECAY)
    model = ToxicityModel(
        lexicon, num_peaks / num_tokens * math.exp(decay * _MIN_LOG_ODDS), decay
    )

    evidence = F.round(_evidence(model.passages(struct("tokens", "segments"))), 2)
    histogram = scans.groupBy(evidence.alias("evidence"), "toxic").count().collect()
    slope, intercept = _fit_logistic(*np.array(sorted(histogram), float).T)
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the slope and intercept using damped Newton steps and Platt's label smoothing."""
    positives = counts @ is_toxic
    negatives = counts @ (1 - is_toxic)
    target = np.where(
        is_toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([evidence, np.ones_like(evidence)])
    weights = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (target - probs)))
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()
