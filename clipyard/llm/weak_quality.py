"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation (Dawid and Skene,
1979) estimates each function's accuracy from their agreement and turns the votes into
probabilistic labels. A linear scorer over hashed words and word shapes is trained on those labels,
so it can also score documents on which the labelling functions abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.host_rules import SYMBOL_BYTE_CLASS, count_repeated_words
from clipyard.llm.learning import SPARSE_ROW_SCHEMA, LinearScorer, SparseRows
from clipyard.llm.texts import (
    NON_SPACE_BYTE_CLASS,
    Runs,
    TextBatch,
    byte_class,
    derive_hashes,
    counts_to_offsets,
    repartition_if_small,
    counts_to_row_indices,
    cache_per_worker,
    row_sums,
    text_udf,
)

BAD, GOOD, ABSTAIN = range(3)
FEATURE_BITS = 18

# ASCII letters, plus the UTF-8 lead bytes of Unicode blocks that contain mostly letters.
_LETTER_BYTE_CLASS = byte_class(
    [*ascii_letters.encode(), *range(0xC3, 0xE2), *range(0xE3, 0xF0)]
)
_CHAR_START_BYTE_CLASS = byte_class([*range(0x80), *range(0xC0, 0x100)])
_UPPERCASE_BYTE_CLASS = byte_class(ascii_uppercase.encode())
_SENTENCE_END_BYTE_CLASS = byte_class(b".?")
# Word-shape lookup: letters map to "a" or "A" by case, digits to "0", and punctuation to itself.
_WORD_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode()
        + bytes(range(0x80, 0x100)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad if a statistic is outside ``tolerated``, good if inside ``typical``, or abstains."""

    statistic: str
    typical: tuple[float, float]
    tolerated: tuple[float, float]

    def votes(self, values: np.ndarray) -> np.ndarray:
        def in_range(low: float, high: float) -> np.ndarray:
            return (low <= values) & (values <= high)

        return np.select(
            [~in_range(*self.tolerated), in_range(*self.typical)], [BAD, GOOD], ABSTAIN
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("n_words", typical=(50, inf), tolerated=(10, inf)),
    LabellingFunction("symbols_per_word", typical=(0, 0.03), tolerated=(0, 0.1)),
    LabellingFunction("capitals_per_letter", typical=(0, 0.15), tolerated=(0, 0.4)),
    LabellingFunction("letters_per_character", typical=(0.7, 1), tolerated=(0.6, 1)),
    LabellingFunction("wordlike_share", typical=(0.9, 1), tolerated=(0.75, 1)),
    LabellingFunction("plain_ending_share", typical=(0.7, 1), tolerated=(0.55, 1)),
    LabellingFunction("stutter_share", typical=(0, 0.05), tolerated=(0, 0.2)),
    LabellingFunction("repeated_share", typical=(0, 0.5), tolerated=(0, 0.7)),
    LabellingFunction("echo_share", typical=(0, 0.08), tolerated=(0, 0.2)),
    LabellingFunction(
        "full_stops_per_word", typical=(0.02, 0.25), tolerated=(0.005, 0.5)
    ),
)


def _matches_earlier_word(words: Runs, hashes: np.ndarray, distance: int) -> np.ndarray:
    is_match = np.zeros(len(words), bool)
    starts = words.window_starts(distance + 1)
    is_match[starts + distance] = hashes[starts] == hashes[starts + distance]
    return is_match


def _compute_text_statistics(strings: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBatch(strings)
    words = texts.runs(NON_SPACE_BYTE_CLASS)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    letter_prefix_sums = counts_to_offsets(texts.marks(_LETTER_BYTE_CLASS))
    n_letters = np.diff(letter_prefix_sums[texts.offsets])

    def word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return row_sums(word_mask, words.offsets) / n_words

    return {
        "n_words": words.counts,
        "symbols_per_word": texts.count(SYMBOL_BYTE_CLASS) / n_words,
        "capitals_per_letter": texts.count(_UPPERCASE_BYTE_CLASS)
        / np.maximum(n_letters, 1),
        "letters_per_character": n_letters
        / np.maximum(texts.count(_CHAR_START_BYTE_CLASS), 1),
        "wordlike_share": word_fraction(
            letter_prefix_sums[words.ends] > letter_prefix_sums[words.starts]
        ),
        "plain_ending_share": word_fraction(
            _WORD_SHAPE_TABLE[texts.bytes[words.ends - 1]] == ord("a")
        ),
        "stutter_share": word_fraction(_matches_earlier_word(words, hashes, 1)),
        "repeated_share": count_repeated_words(words, hashes) / n_words,
        "echo_share": word_fraction(_matches_earlier_word(words, hashes, 2)),
        "full_stops_per_word": word_fraction(
            texts.marks(_SENTENCE_END_BYTE_CLASS)[words.ends - 1]
        ),
    }


def _encode_votes(
    text: Column, labelling_functions: Sequence[LabellingFunction]
) -> Column:
    """Encode all votes on a text as one base-3 integer, with one digit per labelling function."""

    def encode_batch(strings: pa.Array) -> pa.Array:
        statistics = _compute_text_statistics(strings)
        votes = [lf.votes(statistics[lf.statistic]) for lf in labelling_functions]
        return pa.array(3 ** np.arange(len(labelling_functions)) @ np.array(votes))

    return text_udf(encode_batch, "long")(text)


def _decode_votes(encoded_votes: np.ndarray, n_functions: int) -> np.ndarray:
    return encoded_votes[:, None] // 3 ** np.arange(n_functions) % 3


def _extract_features(strings: pa.Array) -> SparseRows:
    """Extract hashed word and word-shape frequencies, plus a log-scale word count bucket."""
    texts = TextBatch(strings)
    words = texts.runs(NON_SPACE_BYTE_CLASS)
    hashes = words.hashes()
    row_indices = counts_to_row_indices(words.counts)
    boundary_shapes = (
        _WORD_SHAPE_TABLE[texts.bytes[words.starts]] << 8
    ) | _WORD_SHAPE_TABLE[texts.bytes[words.ends - 1]]
    shape_hashes = derive_hashes(
        boundary_shapes, _matches_earlier_word(words, hashes, 1)
    )
    length_hashes = derive_hashes(np.log2(words.counts + 1).astype(np.uint64), 2)
    weights = 1 / words.counts[row_indices]
    return SparseRows(
        len(texts),
        np.concatenate([row_indices, row_indices, np.arange(len(texts))]),
        (
            np.concatenate([hashes, shape_hashes, length_hashes]) >> (64 - FEATURE_BITS)
        ).astype(np.int64),
        np.concatenate([weights, weights, np.full(len(texts), 0.25)]),
    )


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``prior[label]`` and vote likelihoods ``behaviour[label, function, vote]``."""

    prior: np.ndarray
    behaviour: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good, for each row of votes."""
        likelihoods = self.behaviour[:, np.arange(votes.shape[1]), votes]
        joint = self.prior[:, None] * likelihoods.prod(axis=2)
        return joint[GOOD] / joint.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy when it does not abstain."""
        joint = self.prior[:, None, None] * self.behaviour[:, :, [BAD, GOOD]]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, most_steps: int = 500
    ) -> "LabelModel":
        """Fit the model to distinct vote patterns and their counts by expectation-maximisation.

        The initial estimate halves the probability of being good for every bad vote, which also
        determines which of the two latent classes is the good one.
        """
        one_hot_votes = votes[:, :, None] == np.arange(3)
        p_good = 0.5 ** one_hot_votes[:, :, BAD].sum(axis=1)
        for _ in range(most_steps):
            class_weights = np.stack([1 - p_good, p_good]) * counts
            # Laplace smoothing keeps every probability above zero.
            vote_counts = np.einsum("cr,rlv->clv", class_weights, one_hot_votes) + 1
            class_counts = class_weights.sum(axis=1) + 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, atol=1e-7):
                break
        return model


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: LinearScorer


def train_quality_model(
    docs_df: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 4_000,
    sample_bytes: int = 16 << 20,
) -> QualityModel:
    """Fit the label model to the votes on all texts, and the scorer to a sample of full texts.

    One count per distinct vote pattern is collected to the driver, at most
    ``3 ** len(labelling_functions)`` rows. Texts are sampled by content hash and deduplicated.
    The sample has at most ``sample_size`` texts, or fewer if its expected size would exceed
    ``sample_bytes``. Null texts are treated as empty, and an empty table yields a scorer that
    predicts 0.5 for every text.
    """
    encoded_votes = _encode_votes(F.col("text"), labelling_functions).alias("ballot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    pattern_stats = (
        docs_df.select(encoded_votes, size)
        .groupBy("ballot")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    patterns, counts, sizes = np.array(sorted(pattern_stats), np.int64).reshape(-1, 3).T
    label_model = LabelModel.fit(
        _decode_votes(patterns, len(labelling_functions)), counts
    )

    fraction = min(
        sample_size / max(counts.sum(), 1), sample_bytes / max(sizes.sum(), 1)
    )
    sample_key = (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    sampled_df = (
        docs_df.select(sample_key, "text")
        .filter(F.col("draw") <= float(fraction))
        .distinct()
    )
    features = text_udf(
        lambda strings: _extract_features(strings).to_arrow(), SPARSE_ROW_SCHEMA
    )("text")
    examples_df = sampled_df.select(
        "draw", encoded_votes, features.alias("row")
    ).select("draw", "ballot", "row.*")
    sample = examples_df.orderBy("draw").limit(sample_size).toArrow()
    targets = label_model.posterior(
        _decode_votes(sample["ballot"].to_numpy(), len(labelling_functions))
    )
    scorer = LinearScorer.fit(
        SparseRows.from_arrow(sample), targets, 1 << FEATURE_BITS, 1e-5
    )
    return QualityModel(label_model, scorer)


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and a ``kept`` flag.

    ``kept`` is true when the score is at least ``threshold``. A text that is null or has no words
    scores 0. All rows are preserved, including duplicates. Only ``text`` is read, and existing
    ``score`` and ``kept`` columns are overwritten.
    """
    scorer = model.scorer
    get_scorer = cache_per_worker(
        docs_df.sparkSession, LinearScorer, scorer.weights, scorer.intercept
    )

    def score_batch(strings: pa.Array) -> pa.Array:
        features = _extract_features(strings)
        has_words = np.bincount(features.rows, minlength=features.n_rows) > 1
        return pa.array(get_scorer().probabilities(features) * has_words)

    scored_df = docs_df.withColumn("score", text_udf(score_batch, "double")("text"))
    return scored_df.withColumn("kept", F.col("score") >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on weak labels from the ``documents`` table and score every document."""
    docs_df = repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))
    model = train_quality_model(docs_df)
    return score_quality(docs_df, model).select("doc_id", "score", "kept")
