"""Document quality scoring by weak supervision: a label model combines heuristic rule votes.

Each rule votes good or bad, or abstains. No labels are used. Expectation-maximisation over the
votes of all documents (Dawid and Skene, 1979) estimates the share of good documents and each rule's
accuracy on good and bad ones. A document's score is its posterior probability of being good, so a
single bad vote from an unreliable rule does not reject it. There is only one hard filter: a text
with fewer than 50 words, or with more than 50% repetition, is always rejected.

- Null, empty and blank texts have no words and fail the hard filter.
- Texts are never truncated.
- Scores depend only on the text. Rows with null or duplicate ids and duplicate rows are all scored,
  and each counts towards the estimates. The probability threshold is inclusive.
- Empty input produces an empty result. Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, struct, when

from clickspark.llm.arrays import split_batches, find_duplicate_indices, is_run_start
from clickspark.llm.documents import (
    attach,
    column_ddl,
    select_keyed_rows,
    select_keyed_texts,
    unpack_rows,
)
from clickspark.llm.words import Words
from clickspark.sources.scratch import materialize

BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht und von zu
    au avec dans de du en et la le les par pour que sur un une
    con del el es las lo los no para por se una y
""".split()

# Per-text counts available to the labelling rules.
MEASURES = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # occurrences of # * $ % & | < >
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in a trigram that occurs more than once in the text
    "n_lines",  # non-blank lines
    "n_letters",  # A-Z, a-z and all non-ASCII code points
    "n_capitals",  # A-Z
    "n_stop_words",
    "n_plain_words",  # words that start with a letter and end in lowercase, ignoring a final .!?,;:
    "n_sentences",  # words that end in . ! or ?
    "n_stutters",  # words equal to the previous word
)

# Documents are grouped by vote pattern. Fitting fails if there are more patterns than this.
MAX_VOTE_PATTERNS = 3**12

# Smoothing prior: the pseudo-count of documents per class, and every rule's accuracy on them.
_PRIOR_DOCUMENTS, _PRIOR_ACCURACY = 4.0, 0.75
_MAX_STEPS, _TOLERANCE = 1000, 1e-9


@dataclass(frozen=True)
class LabellingRule:
    """SQL conditions on `MEASURES`. `bad` takes precedence; the rule abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return a column that is -1 for bad, 1 for good and 0 for abstain."""
        return expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


RULES = (
    LabellingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabellingRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    LabellingRule(
        "letters", "n_letters < 0.85 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    LabellingRule(
        "plain_words",
        "n_plain_words < 0.65 * n_words",
        "n_plain_words > 0.85 * n_words",
    ),
    LabellingRule(
        "stop_words", "n_stop_words < 0.06 * n_words", "n_stop_words > 0.12 * n_words"
    ),
    LabellingRule(
        "repetition",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    LabellingRule(
        "stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    LabellingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    LabellingRule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 8 * n_words",
    ),
    LabellingRule(
        "sentence_length",
        "n_words < 3 * n_sentences OR n_words > 100 * (n_sentences + 1)",
        "n_words > 5 * n_sentences AND n_words < 40 * n_sentences",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on vote patterns weighted by their document counts."""

        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            n_correct = weights @ (votes == label) + _PRIOR_DOCUMENTS * _PRIOR_ACCURACY
            return n_correct / (weights @ (votes != 0) + _PRIOR_DOCUMENTS)

        # Halve the initial posterior for each bad vote to break the symmetry between the classes.
        posterior = 0.5 ** (votes < 0).sum(axis=1)
        for _ in range(_MAX_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            good_share = (good_counts.sum() + _PRIOR_DOCUMENTS) / (
                counts.sum() + 2 * _PRIOR_DOCUMENTS
            )
            good_acc = estimate_accuracy(good_counts, 1)
            # Clamp accuracy so that a rule can be uninformative but never worse than random.
            model = cls(
                float(good_share),
                good_acc,
                np.maximum(estimate_accuracy(bad_counts, -1), 1 - good_acc),
            )
            prior, good_weights, bad_weights = model._log_odds()
            log_odds = prior + (votes > 0) @ good_weights + (votes < 0) @ bad_weights
            prev_posterior = posterior
            posterior = (1 + np.tanh(log_odds / 2)) / 2
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        prior, good_weights, bad_weights = self._log_odds()
        log_odds = lit(prior)
        for vote, good_weight, bad_weight in zip(
            votes, good_weights.tolist(), bad_weights.tolist(), strict=True
        ):
            log_odds += (
                when(vote > 0, good_weight).when(vote < 0, bad_weight).otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return the `doc` key and all `MEASURES` for each row."""
    texts = select_keyed_texts(docs)
    schema = ", ".join(
        [column_ddl(texts, "doc"), *(f"{name} long" for name in MEASURES)]
    )
    return texts.mapInArrow(_measure_batches, schema)


def fit_label_model(
    measures: DataFrame, rules: Sequence[LabellingRule] = RULES
) -> LabelModel:
    """Fit the label model to the rule votes on all documents."""
    votes = array(*(rule.vote() for rule in rules)).alias("votes")
    patterns = (
        measures.groupBy(votes).count().orderBy("votes").take(MAX_VOTE_PATTERNS + 1)
    )
    if len(patterns) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The rules vote in more than {MAX_VOTE_PATTERNS} ways; use fewer"
        )
    vote_matrix = np.array([pattern["votes"] for pattern in patterns]).reshape(
        -1, len(rules)
    )
    return LabelModel.fit(
        vote_matrix, np.array([pattern["count"] for pattern in patterns])
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `MEASURES`, `votes`, `quality_probability`, `base_failed` and `kept` per row."""
    return _score_documents(docs, rules, min_probability).selectExpr(
        "doc.id AS doc_id", "* EXCEPT (doc)"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their original columns."""
    rejected = (
        _score_documents(docs, rules, min_probability)
        .filter("NOT kept")
        .select("doc", "kept")
    )
    rows = attach(select_keyed_rows(docs), materialize(rejected.distinct()), "doc")
    return unpack_rows(rows.filter("kept IS NULL"))


def _score_documents(
    docs: DataFrame, rules: Sequence[LabellingRule], min_probability: float
) -> DataFrame:
    measures = materialize(measure_texts(docs))
    model = fit_label_model(measures, rules)
    probability = model.probability([col("votes")[rule.name] for rule in rules])
    meets_threshold = col("quality_probability") >= min_probability
    return (
        measures.withColumn(
            "votes", struct(*(rule.vote().alias(rule.name) for rule in rules))
        )
        .withColumns(
            {
                "quality_probability": probability,
                "base_failed": expr(BASE_REJECT_CONDITION),
            }
        )
        .withColumn("kept", ~col("base_failed") & meets_threshold)
    )


def _byte_class(*byte_groups: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_CAPITALS = range(ord("A"), ord("Z") + 1)
_SMALL = range(ord("a"), ord("z") + 1)
_UTF8_TAILS = range(0x80, 0xC0)
_UTF8_LEADS = range(0xC0, 0x100)
_STARTS_LETTER = _byte_class(_CAPITALS, _SMALL, _UTF8_LEADS)
_ENDS_SMALL_LETTER = _byte_class(_SMALL, _UTF8_TAILS)
_IS_STOP = _byte_class(b".!?")
_IS_PAUSE = _byte_class(b".!?,;:")
_BYTE_MEASURES = {
    "word_chars": ~_byte_class(b" \t\n\v\f\r", _UTF8_TAILS),
    "n_symbols": _byte_class(b"#*$%&|<>"),
    "n_letters": _STARTS_LETTER,
    "n_capitals": _byte_class(_CAPITALS),
}


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stop_word_hashes = pa.array(
        Words(pa.array([" ".join(STOP_WORDS)], pa.binary())).hashes()
    )
    for batch in split_batches(batches):
        words = Words(batch["text"])
        measures = _count_bytes(words.texts) | _count_lines(words.texts)
        measures |= _count_words(words, stop_word_hashes)
        yield pa.record_batch(
            {"doc": batch["doc"]} | {name: measures[name] for name in MEASURES}
        )


def _count_bytes(texts: list[bytes]) -> dict[str, np.ndarray]:
    byte_classes = np.array(list(_BYTE_MEASURES.values()), np.int64)
    counts = [
        byte_classes @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in texts
    ]
    return dict(zip(_BYTE_MEASURES, np.stack(counts, axis=1)))


def _count_lines(texts: list[bytes]) -> dict[str, list[int]]:
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _count_words(words: Words, stop_word_hashes: pa.Array) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    last_bytes = words.data[words.ends - 1]
    trigram_starts = np.flatnonzero(words.remaining() >= 3)
    trigram_hashes = words.window_hashes(hashes, 3) + words.owner.astype(np.uint64)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        trigram_starts[find_duplicate_indices(trigram_hashes[trigram_starts])][:, None]
        + np.arange(3)
    ] = True
    ends_lowercase = _ENDS_SMALL_LETTER[
        words.data[words.ends - 1 - _IS_PAUSE[last_bytes]]
    ]
    masks = {
        "n_repeat_words": is_repeated,
        "n_stop_words": np.asarray(pc.is_in(pa.array(hashes), stop_word_hashes)),
        "n_plain_words": _STARTS_LETTER[words.data[words.starts]] & ends_lowercase,
        "n_sentences": _IS_STOP[last_bytes],
        "n_stutters": ~is_run_start(hashes) & ~is_run_start(words.owner),
    }
    return {"n_words": words.counts} | {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))
        for name, mask in masks.items()
    }
