"""Language identification with a recurrent network that classifies every byte of a text.

Each text is split into consecutive windows and run through a bidirectional GRU (Cho et al., 2014),
and the per-byte probabilities are averaged. A language's score therefore approximates the fraction
of the text written in that language.

A closed-set classifier would assign any text to one of its training languages, often with high
confidence. The network therefore has an extra out-of-distribution class, *foreign*, trained on
synthetic examples made by substituting random letters into the training windows.

Windows are the columns of a ``(position, window)`` byte array, so each time step is vectorized
across hundreds of windows.
"""

from dataclasses import dataclass
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.learning import Adam
from clipyard.llm.texts import (
    TextBatch,
    repartition_if_small,
    counts_to_row_indices,
    concat_ranges,
    make_struct_array,
    text_udf,
)
from clipyard.operators.ranking import number_rows
from clipyard.runtime import stage_to_parquet

UNDETERMINED = "und"
WINDOW_BYTES = 64
MIN_SCORE = 0.4

# Pads short windows. This byte never occurs in UTF-8 and its input weights stay zero, so it leaves
# the initial hidden state unchanged.
PAD_BYTE = 0xFF

# Inclusive code point ranges of the scripts used for synthetic foreign text: Latin, accented Latin,
# Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai, Georgian, Ethiopic, kana, Han and Hangul.
_SCRIPT_RANGES = (
    (0x61, 0x7A),
    (0xE0, 0x17F),
    (0x3B1, 0x3C9),
    (0x430, 0x45F),
    (0x561, 0x586),
    (0x5D0, 0x5EA),
    (0x621, 0x64A),
    (0x905, 0xD39),
    (0xE01, 0xE2E),
    (0x10D0, 0x10F0),
    (0x1200, 0x135A),
    (0x3041, 0x30FA),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7A3),
)
# Pseudocount of non-foreign bytes added to each text, so a word or two is not scored as foreign.
_SCORE_SMOOTHING_BYTES = 16

_DIRECTIONS = slice(None), slice(None, None, -1)
_UPDATE, _RESET, _PROPOSAL = range(3)
_MAX_WINDOWS_PER_BATCH = 1024
# Hidden units and training steps added for each fourfold increase in the number of languages.
_UNITS_PER_LEVEL, _STEPS_PER_LEVEL = 8, 300


def _window_batch_size(n_labels: int) -> int:
    """Return the number of windows per batch, reduced for many labels to limit memory use."""
    return ceil(_MAX_WINDOWS_PER_BATCH / ceil(n_labels / 32))


def _read(
    windows: np.ndarray,
    inputs: np.ndarray,
    recurrent: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Run the GRU in one direction and return the hidden state after each position.

    If ``cache`` is given, the activations needed for backpropagation are appended to it.
    """
    states = np.zeros(
        (len(windows) + 1, windows.shape[1], recurrent.shape[1]), inputs.dtype
    )
    for h_prev, h_next, byte_ids in zip(states, states[1:], windows):
        input_proj = inputs.take(byte_ids, axis=1)
        hidden_proj = h_prev @ recurrent
        update, reset = (
            0.5 * np.tanh(input_proj[:_PROPOSAL] + hidden_proj[:_PROPOSAL]) + 0.5
        )
        candidate = np.tanh(input_proj[_PROPOSAL] + reset * hidden_proj[_PROPOSAL])
        np.add(h_prev, update * (candidate - h_prev), out=h_next)
        if cache is not None:
            cache.append((h_prev, update, reset, candidate, hidden_proj[_PROPOSAL]))
    return states[1:]


def _backprop_through_time(
    windows: np.ndarray, recurrent: np.ndarray, cache: list, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from its state gradients."""
    n_hidden = recurrent.shape[1]
    input_proj_grads = np.empty((3, *state_grads.shape), recurrent.dtype)
    recurrent_grad = np.zeros_like(recurrent)
    h_grad = 0
    for position in reversed(range(len(windows))):
        h_prev, update, reset, candidate, hidden_proj = cache[position]
        h_grad = h_grad + state_grads[position]
        gate_grads = input_proj_grads[:, position]
        gate_grads[_PROPOSAL] = h_grad * update * (1 - candidate * candidate)
        gate_grads[_UPDATE] = h_grad * (candidate - h_prev) * 2 * update * (1 - update)
        gate_grads[_RESET] = (
            gate_grads[_PROPOSAL] * hidden_proj * 2 * reset * (1 - reset)
        )
        proj_grads = gate_grads.copy()
        proj_grads[_PROPOSAL] *= reset
        recurrent_grad += h_prev.T @ proj_grads
        h_grad = h_grad * (1 - update) + (
            proj_grads @ recurrent.transpose(0, 2, 1)
        ).sum(axis=0)

    flat_idx = (
        windows.astype(np.int64)[:, :, None] * n_hidden + np.arange(n_hidden)
    ).ravel()
    byte_grads = [
        np.bincount(flat_idx, grad.ravel(), 256 * n_hidden) for grad in input_proj_grads
    ]
    input_grad = np.reshape(byte_grads, (3, 256, n_hidden)).astype(recurrent.dtype)
    input_grad[:, PAD_BYTE] = 0
    return input_grad, recurrent_grad


@dataclass(frozen=True)
class ByteTagger:
    """Bidirectional GRU with a softmax output layer that classifies each byte."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def untrained(
        cls, n_hidden: int, n_labels: int, rng: np.random.Generator
    ) -> "ByteTagger":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        inputs = init_weights(2, 3, 256, n_hidden)
        # Bias the update gates toward zero so hidden states retain context from the first step.
        inputs[:, _UPDATE] -= 0.5
        inputs[:, :, PAD_BYTE] = 0
        bias = np.zeros((n_labels, 1), np.float32)
        return cls(
            inputs,
            init_weights(2, 3, n_hidden, n_hidden),
            init_weights(2, n_labels, n_hidden),
            bias,
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def _forward(
        self, windows: np.ndarray, caches=(None, None)
    ) -> tuple[np.ndarray, list]:
        logits, states = self.bias, []
        for direction, order in enumerate(_DIRECTIONS):
            hidden = _read(
                windows[order],
                self.inputs[direction],
                self.recurrent[direction],
                caches[direction],
            )
            states.append(hidden[order].reshape(windows.size, -1))
            logits = logits + self.outputs[direction] @ states[direction].T
        exp_logits = np.exp(logits - logits.max(axis=0))
        return (
            exp_logits * ((windows.ravel() != PAD_BYTE) / exp_logits.sum(axis=0)),
            states,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape ``(label, position, window)``, zero for padding."""
        return self._forward(windows)[0].reshape(-1, *windows.shape)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return gradients of the mean per-byte cross-entropy. Bytes take their window's label."""
        caches = [], []
        logit_grads, states = self._forward(windows, caches)
        non_pad_idx = np.flatnonzero(windows.ravel() != PAD_BYTE)
        logit_grads[labels[non_pad_idx % len(labels)], non_pad_idx] -= 1
        logit_grads /= max(len(non_pad_idx), 1)

        grads = []
        for direction, order in enumerate(_DIRECTIONS):
            state_grads = (logit_grads.T @ self.outputs[direction]).reshape(
                *windows.shape, -1
            )[order]
            gru_grads = _backprop_through_time(
                windows[order],
                self.recurrent[direction],
                caches[direction],
                state_grads,
            )
            grads.append((*gru_grads, logit_grads @ states[direction]))
        return *map(np.stack, zip(*grads)), logit_grads.sum(axis=1, keepdims=True)

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        n_labels: int,
        n_hidden: int,
        n_steps: int,
    ) -> "ByteTagger":
        """Train on random mini-batches of windows. A fixed seed makes training deterministic."""
        rng = np.random.default_rng(0)
        batch_size = min(_window_batch_size(n_labels), 128)
        network = cls.untrained(n_hidden, n_labels, rng)
        optimizer = Adam(*network.parameters)
        for lr in np.linspace(0.06, 0.005, n_steps).tolist():
            batch = rng.integers(len(labels), size=batch_size)
            optimizer.step(
                lr, *network.gradients(windows.take(batch, axis=1), labels[batch])
            )
        return network


def _extract_windows(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < ends, texts.bytes.take(positions, mode="clip"), PAD_BYTE
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one label per language and a final label for foreign text.

    If ``languages`` is empty, ``network`` is None and every text is undetermined.
    """

    languages: tuple[str, ...]
    network: ByteTagger | None

    def shares(self, strings: pa.Array) -> np.ndarray:
        """Return pooled byte probabilities with shape ``(text, language)``.

        One minus the sum of a row is the foreign share of that text.
        """
        texts = TextBatch(strings)
        lengths = np.diff(texts.offsets)
        n_windows = -(-lengths // WINDOW_BYTES)
        text_idx = counts_to_row_indices(n_windows)
        starts = texts.offsets[text_idx] + WINDOW_BYTES * concat_ranges(0, n_windows)
        totals = np.zeros((len(texts), len(self.languages) + 1))
        batch_size = _window_batch_size(totals.shape[1])
        for batch_start in range(0, len(text_idx) if self.network else 0, batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = _extract_windows(
                texts, starts[batch], texts.offsets[text_idx[batch] + 1]
            )
            np.add.at(
                totals,
                text_idx[batch],
                self.network.probabilities(windows).sum(axis=1).T,
            )
        known = totals[:, :-1] + 1e-12
        foreign = totals[:, -1]
        known_share = 1 - foreign / (lengths + _SCORE_SMOOTHING_BYTES)
        return (
            known / known.sum(axis=1, keepdims=True) * known_share.clip(1e-12)[:, None]
        )

    def predict(self, strings: pa.Array) -> pa.StructArray:
        has_letter = pc.fill_null(pc.match_substring_regex(strings, r"\pL"), False)
        scores = (
            self.shares(strings) * has_letter.to_numpy(zero_copy_only=False)[:, None]
        )
        scores = np.column_stack([np.zeros(len(strings)), scores])
        labels = pa.array([UNDETERMINED, *self.languages])
        return make_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def _sample_windows(labelled_df: DataFrame, sample_size: int) -> pa.Table:
    """Sample windows at hash-based offsets, stratified over up to ``sample_size`` labels.

    Half of the sample is allocated equally across labels, so that rare languages are learned. The
    other half is proportional to text count, so that many noisy labels cannot displace real ones.
    """
    df = labelled_df.select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    n_bytes = F.length("text")
    df = df.filter(F.col("lang").isNotNull() & (n_bytes > 0))
    top_labels_df = (
        df.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_size)
    )
    labels, counts = top_labels_df.toArrow().columns
    n_texts = counts.to_numpy()
    mean_rate = sample_size / max(n_texts.sum(), 1)
    rates = np.minimum(
        (mean_rate + sample_size / (len(labels) * n_texts)) / 2, 2 * max(mean_rate, 1)
    )
    rates_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"lang": labels, "rate": rates})
    )

    df = df.join(F.broadcast(rates_df), "lang")
    rate = F.col("rate")
    n_candidates = F.least(F.ceil(rate), F.ceil(n_bytes / WINDOW_BYTES))
    candidates_df = df.withColumn("try", F.explode(F.sequence(F.lit(1), n_candidates)))
    sample_hash = F.xxhash64("text", "try")
    start = F.pmod(sample_hash, F.greatest(n_bytes - WINDOW_BYTES // 2, F.lit(1))).cast(
        "int"
    )
    sampled_df = candidates_df.filter(
        sample_hash / 2.0**64 + 0.5 <= rate / F.ceil(rate)
    ).select(
        sample_hash.alias("draw"),
        "lang",
        F.substring("text", start + 1, WINDOW_BYTES).alias("window"),
    )
    return (
        sampled_df.distinct()
        .orderBy(F.xxhash64("draw"), "lang")
        .limit(sample_size)
        .toArrow()
    )


def _substitute_letters(window: bytes, rng: np.random.Generator) -> bytes:
    """Map each letter to a random one, from a-z half the time and otherwise from another script."""
    text = window.decode(errors="ignore")
    letters = sorted({letter for letter in text.lower() if letter.isalpha()})
    first, last = _SCRIPT_RANGES[
        rng.integers(1, len(_SCRIPT_RANGES)) if rng.random() < 0.5 else 0
    ]
    mapping = dict(zip(letters, map(chr, rng.integers(first, last + 1, len(letters)))))
    mapping |= {
        old.upper(): new.upper() for old, new in mapping.items() if old.upper() != old
    }
    return "".join(mapping.get(character, character) for character in text).encode()


def _model_scale_level(labels: np.ndarray) -> int:
    """Return the rounded base-4 label entropy, at least 1. Rare labels contribute little."""
    frequencies = np.bincount(labels) / len(labels)
    return max(round(-(frequencies * np.log2(frequencies)).sum() / 2), 1)


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 16_384,
    n_hidden: int | None = None,
    n_steps: int | None = None,
) -> LanguageModel:
    """Train a model on at most ``sample_size`` windows of ``text``, labelled by ``lang``.

    Rows without a label or text are ignored, and windows from duplicate texts are deduplicated. Any
    number of labels is supported: the model learns those in the sample, and ``n_hidden`` and
    ``n_steps`` scale with them by default. If no row is usable, the model has no languages.
    """
    sample = _sample_windows(labelled_df, sample_size)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    known = sample["window"].to_pylist()
    level = _model_scale_level(labels)
    n_hidden = n_hidden or level * _UNITS_PER_LEVEL
    n_steps = n_steps or level * _STEPS_PER_LEVEL

    # Generate about as many foreign windows as an average language has. Skip unchanged windows:
    # those without letters are the same in every script.
    rng = np.random.default_rng(0)
    originals = known[:: len(languages)]
    foreign = [
        new for old in originals if (new := _substitute_letters(old, rng)) != old
    ]
    labels = np.append(labels, np.full(len(foreign), len(languages)))

    texts = TextBatch(pa.array(known + foreign, pa.binary()))
    windows = _extract_windows(texts, texts.offsets[:-1], texts.offsets[1:])
    network = ByteTagger.fit(windows, labels, len(languages) + 1, n_hidden, n_steps)
    return LanguageModel(tuple(languages), network)


def _predict_language(model: LanguageModel) -> Column:
    return text_udf(model.predict, "lang_pred string, score double")("text")


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full ``text`` column only.

    Text that is null or has no letters gets ``und`` with score 0. Text in an unknown language gets
    the closest known language with a low score. Ties are broken alphabetically. All rows are kept,
    including duplicates, and existing columns with these two names are overwritten.
    """
    prediction = _predict_language(model)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _exact_quantile(scores_df: DataFrame, quantile: float) -> float | None:
    """Return the exact quantile of ``score``, or None if there are no rows.

    Unlike Spark's ``percentile``, this does not collect all values in a single task.
    """
    n_scores = scores_df.count()
    if not n_scores:
        return None
    target_rank = 1 + quantile * (n_scores - 1)
    ranked_df = number_rows(scores_df, ["score"], "rank", limit=ceil(target_rank))
    bounds_df = ranked_df.filter(F.col("rank") >= floor(target_rank))
    lower, upper = bounds_df.agg(F.min("score"), F.max("score")).first()
    return lower + (upper - lower) * (target_rank - floor(target_rank))


def calibrate_min_score(model: LanguageModel, held_out_df: DataFrame) -> float:
    """Calibrate a score threshold that clean text passes, using all labelled held-out rows.

    Similar languages split the score, so with many of them ``MIN_SCORE`` would reject clean text.
    The threshold is therefore half the 5th percentile score, capped at ``MIN_SCORE``. Duplicate
    texts count once, and texts without letters are excluded.
    """
    scored_df = identify_language(
        repartition_if_small(held_out_df.dropna(subset="lang").select("text")), model
    )
    deduped_df = scored_df.groupBy(F.unhex(F.sha2("text", 256))).agg(
        F.min("score").alias("score")
    )
    p5_score = _exact_quantile(
        stage_to_parquet(deduped_df.filter(F.col("score") > 0).select("score")), 0.05
    )
    return min(MIN_SCORE, (p5_score or 1) / 2)


def filter_known_languages(
    docs_df: DataFrame, model: LanguageModel, least_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unmodified, where a known language scores at least ``least_score``.

    This drops foreign text, mixed text with no dominant language, and text without letters.
    """
    prediction = _predict_language(model)
    is_known = prediction["lang_pred"] != UNDETERMINED
    return docs_df.filter(is_known & (prediction["score"] >= least_score))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout split. Null IDs are always held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training split of ``documents`` and predict the language of every document."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    split_df = docs_df.withColumn("held_out", is_held_out(F.col("doc_id")))
    model = train_language_model(split_df.filter(~F.col("held_out")))
    predictions_df = identify_language(repartition_if_small(split_df), model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")
