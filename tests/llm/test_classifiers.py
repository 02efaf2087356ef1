"""Test the quality, language and URL classifiers on held-out data."""

import math
import re
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipyard import runtime
from clipyard.llm import language, url_filter, weak_quality
from clipyard.llm.learning import LinearScorer
from clipyard.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    FOREIGN_TEXTS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    read_sample_rows,
    write_table,
)
from tests.support import assert_same_rows, get_executed_plan, session_settings

LABELLED_ROWS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 40)
]
URLS_SCHEMA = "url string, verdict string"
RULES = [
    UrlRule(ALLOW, "test", "/"),
    UrlRule(BLOCK, "shop.test", "/en/"),
    UrlRule(ALLOW, "www.shop.test", "/en/"),
    UrlRule(ALLOW, "tie.test", "/"),
    UrlRule(BLOCK, "tie.test", "/"),
]


def test_label_model_estimates_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    is_good = rng.random((30_000, 1)) < 0.7
    votes = np.where(
        rng.random((len(is_good), 5)) < accuracies, is_good, ~is_good
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = weak_quality.ABSTAIN
    model = weak_quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior[weak_quality.GOOD] == pytest.approx(0.7, abs=0.02)
    majority_pred = (votes == weak_quality.GOOD).sum(axis=1) >= (
        votes == weak_quality.BAD
    ).sum(axis=1)
    model_pred = model.posterior(votes) > 0.5
    assert (
        np.mean(model_pred == is_good[:, 0])
        > np.mean(majority_pred == is_good[:, 0]) + 0.02
    )


def test_label_model_matches_reference_expectation_maximisation():
    votes = np.random.default_rng(2).integers(3, size=(200, 3))
    p_good = [0.5 ** row.count(weak_quality.BAD) for row in votes.tolist()]

    def joint_score(row, weights: list[float]) -> float:
        match_counts = [
            sum(w for w, other in zip(weights, votes) if other[n] == row[n])
            for n in range(3)
        ]
        return (sum(weights) + 1) * math.prod(
            (n + 1) / (sum(weights) + 3) for n in match_counts
        )

    for _ in range(5):
        p_bad = [1 - p for p in p_good]
        p_good = [
            1 / (1 + joint_score(row, p_bad) / joint_score(row, p_good))
            for row in votes
        ]
    model = weak_quality.LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), most_steps=5
    )
    assert model.posterior(votes) == pytest.approx(p_good)


def test_quality_scores_agree_with_unseen_ground_truth(spark, sample_dir):
    kept_by_id = dict(
        weak_quality.quality_scores(spark, sample_dir)
        .select("doc_id", "kept")
        .collect()
    )
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    assert np.mean([kept_by_id[doc_id] for doc_id, quality in labels if quality]) > 0.97
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if not quality]) < 0.1
    )


@pytest.mark.parametrize(
    "rows", [LABELLED_ROWS + EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "null", "no"]
)
def test_quality_score_covers_all_rows_and_depends_only_on_text(spark, tmp_path, rows):
    docs = spark.read.parquet(
        write_table(tmp_path, "d", DOCUMENTS_SCHEMA, rows) + "/d.parquet"
    )
    scored = weak_quality.score_quality(
        docs, weak_quality.train_quality_model(docs)
    ).collect()
    assert_same_rows([row[:2] for row in scored], [row[:2] for row in rows])
    assert len({(row.text, row.score) for row in scored}) == len(
        {row.text for row in scored}
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scored)
    assert all(row.score == 0 for row in scored if not (row.text or "").strip())
    assert all(row.kept for row in scored if row.lang)


def test_backpropagation_through_time_matches_numerical_gradient():
    rng = np.random.default_rng(1)
    weights = language.ByteTagger.untrained(3, 2, rng).parameters
    network = language.ByteTagger(*[param.astype(float) for param in weights])
    windows = rng.integers(4, size=(6, 5)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0, 1])
    windows[4:, 0] = language.PAD_BYTE

    def compute_loss() -> float:
        target_probs = network.probabilities(windows)[labels, :, np.arange(5)].T
        return -np.log(target_probs[windows != language.PAD_BYTE]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        delta = 1e-7 * rng.normal(size=param.shape)
        if param is network.inputs:
            delta[:, :, language.PAD_BYTE] = 0
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        param -= delta


def test_network_matches_reference_bidirectional_gru():
    network = language.ByteTagger.untrained(3, 4, np.random.default_rng(3))
    text = "gün".encode()

    def run_gru(sequence: bytes, input_weights, recurrent_weights) -> list:
        states = [np.zeros(3)]
        for byte in sequence:
            input_proj, hidden_proj = input_weights[:, byte], [
                states[-1] @ weights for weights in recurrent_weights
            ]
            update, reset = (
                1 / (1 + np.exp(-2 * (input_proj[n] + hidden_proj[n]))) for n in (0, 1)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    forward = run_gru(text, network.inputs[0], network.recurrent[0])
    backward = run_gru(text[::-1], network.inputs[1], network.recurrent[1])[::-1]
    exp_logits = np.exp(
        forward @ network.outputs[0].T + backward @ network.outputs[1].T
    )
    window = np.array([[*text, language.PAD_BYTE, language.PAD_BYTE]], np.uint8).T
    actual = network.probabilities(window)[:, : len(text), 0].T
    assert actual == pytest.approx(
        exp_logits / exp_logits.sum(axis=1, keepdims=True), abs=1e-6
    )


def test_language_model_is_robust_to_many_noisy_labels(spark, tmp_path):
    true_langs = [*SYLLABLES] * 2_000
    rows = [
        (n, generate_text(n, 30, lang), lang if n >= 900 else f"x{n}")
        for n, lang in enumerate(true_langs)
    ]
    report = language.language_report(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    assert_same_rows(report.select("doc_id", "lang_pred"), enumerate(true_langs))


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    true_langs = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    report = language.language_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(true_langs)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in report)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in report if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_and_edge_cases_get_predictions(spark, tmp_path):
    rows = [
        (n, t, "leak" if crc32(b"%d" % n) % 4 == 2 else lang)
        for n, t, lang in LABELLED_ROWS
    ]
    data_dir = write_table(
        tmp_path, "documents", DOCUMENTS_SCHEMA, rows + EDGE_CASE_ROWS
    )
    report = language.language_report(spark, data_dir).collect()
    assert {(row.doc_id, row.lang_pred) for row in report} > {
        (n, lang) for n, _, lang in LABELLED_ROWS
    }
    expected = [
        (n, not any(map(str.isalpha, text or "")))
        for n, text, *_ in rows + EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.lang_pred == "und") for row in report) == Counter(
        expected
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in report)


def test_probabilities_are_pooled_over_the_whole_text(spark):
    docs = spark.createDataFrame(LABELLED_ROWS, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    mixed_text = generate_text(100, 2_000, "ka") + generate_text(101, 4_000, "vo")
    vo_fraction = len(generate_text(101, 4_000, "vo").encode()) / len(
        mixed_text.encode()
    )
    (prediction,) = model.predict(pa.array([mixed_text])).to_pylist()
    assert prediction == {
        "lang_pred": "vo",
        "score": pytest.approx(vo_fraction, abs=0.03),
    }
    texts = spark.createDataFrame(
        [(mixed_text,), (generate_text(102),), ("123",), (None,)], "text string"
    )
    filtered_df = language.filter_known_languages(texts, model, least_score=0.9)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, [(generate_text(102),)])


@pytest.mark.parametrize("top_rows", [10_000, 10])
def test_min_score_is_calibrated_on_all_held_out_texts(spark, top_rows):
    rng = Random(0)
    network = language.ByteTagger.untrained(4, 4, np.random.default_rng(0))
    model = language.LanguageModel(("a", "b", "c"), network)
    # Random strings get low, varied scores from an untrained network.
    texts = sorted({"".join(rng.choices("abcdefghij ", k=20)) for _ in range(5_000)})
    scores = model.predict(pa.array(texts)).field("score").to_numpy()
    duplicates = [texts[scores.argmin()]] * 500
    without_letters = [None, "", *map(str, range(500))]
    rows = [(text, "a") for text in texts + duplicates + without_letters] + [
        ("no label", None)
    ]
    held_out = spark.createDataFrame(rows, "text string, lang string")
    with session_settings(spark, {runtime.TOP_ROWS: top_rows}):
        min_score = language.calibrate_min_score(model, held_out)
    assert min_score == pytest.approx(np.percentile(scores, 5) / 2, rel=1e-6)
    assert language.calibrate_min_score(model, held_out.limit(0)) == language.MIN_SCORE


def test_rejects_languages_not_seen_in_training(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.train_language_model(docs.filter(~held_out))

    foreign_df = spark.createDataFrame(
        [(f"{text} " * 5,) for text in FOREIGN_TEXTS], "text string"
    )
    predictions = language.identify_language(foreign_df, model).collect()
    assert all(
        row.lang_pred in model.languages and row.score < 0.2 for row in predictions
    )
    assert language.filter_known_languages(foreign_df, model).isEmpty()

    held_out_df = docs.filter(held_out & (F.col("n_chars") >= 200))
    assert (
        language.filter_known_languages(held_out_df, model).count()
        == held_out_df.count()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["unlabelled", "empty"])
def test_language_is_undetermined_without_labels(spark, tmp_path, rows):
    report = language.language_report(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    assert_same_rows(report.select("lang_pred", "score"), [("und", 0.0)] * len(rows))


def labelled_urls(seed: int) -> list[tuple]:
    """Generate synthetic labelled URLs, half with a blocked keyword in the host or path."""
    rng, rows = Random(seed), []
    for i in range(400):
        url_parts = [generate_text(rng.getrandbits(32), 1).lower() for _ in range(2)]
        keywords = ["casino", "jackpot"] if i % 2 else ["library", "recipes", ""]
        url_parts[rng.randrange(2)] += rng.choice(keywords)
        url = f"https://{url_parts[0]}.example/{url_parts[1]}/{rng.randrange(999)}"
        rows.append((url, BLOCK if i % 2 else ALLOW))
    return rows


def test_filters_unseen_pages_by_url_keywords(spark, tmp_path):
    write_table(
        tmp_path,
        "labelled_urls",
        URLS_SCHEMA,
        [*labelled_urls(1), (None, ALLOW), ("x", None)],
    )
    pages = labelled_urls(2)
    data_dir = write_table(tmp_path, "pages", "url string, truth string", pages)
    url_filter.write_allowed_pages(spark, data_dir, str(tmp_path / "out"))
    label_counts = Counter(
        row.truth for row in spark.read.parquet(str(tmp_path / "out")).collect()
    )
    assert label_counts[BLOCK] == 0 and label_counts[ALLOW] >= 0.98 * len(pages) / 2


@pytest.mark.parametrize("n_more_rules", [0, 100_000])
def test_longest_matching_rule_takes_precedence(spark, n_more_rules):
    long_path = "/" + "x" * 200_000
    expected = [
        ("http://SHOP.test/en/a?b/c#d", "shop.test", "/en/a", "shop.test/en/", BLOCK),
        (
            "x://a.www.shop.test/en/",
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", ALLOW),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", ALLOW),
        ("http://tie.test" + long_path, "tie.test", long_path, "tie.test/", BLOCK),
        ("http://shop.test?u=http://tie.test/", "shop.test", "", None, ALLOW),
        ("://É\nU@shop.test:80/\n", "É\nu@shop.test:80", "/\n", None, ALLOW),
        ("shop.test/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    conflicting_df = pages.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict"], F.lit(0))
    )
    untrained_model = url_filter.train_url_classifier(
        spark.createDataFrame([], URLS_SCHEMA)
    )
    # Half of the extra rules target other hosts, and half target other paths on a single host.
    extra_rules = spark.range(n_more_rules).selectExpr(
        "'block'",
        "if(id % 2 = 0, id || '.test', 'shop.test')",
        "if(id % 2 = 0, '', '/en/' || id)",
    )
    rules = spark.createDataFrame(RULES).union(extra_rules) if n_more_rules else RULES
    classified_df = url_filter.classify_urls(conflicting_df, untrained_model, rules)
    assert_same_rows(classified_df.select(conflicting_df.columns), expected)
    assert url_filter.classify_urls(pages.limit(0), untrained_model, rules).isEmpty()


def test_hashed_url_features_preserve_ngram_similarity():
    def compute_ngram_weights(*fields: str) -> dict:
        weights = {}
        for field, text in enumerate(fields):
            padded = (
                "." + re.sub("[0-9]+", "0", re.sub("[-_/]", ".", text.lower())) + "."
            )
            ngrams = [
                padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
            ]
            weights |= {
                (field, gram): n / len(ngrams) ** 0.5
                for gram, n in Counter(ngrams).items()
            }
        return weights

    urls = [
        ("/Casino_77/", "a.test"),
        ("/casino-5", "casino.test"),
        ("", "aaaaaa"),
        ("", ""),
    ]
    sparse = url_filter._hash_ngram_features(*map(pa.array, zip(*urls)))
    dense = np.zeros((len(urls), 1 << url_filter.FEATURE_BITS))
    np.add.at(dense, (sparse.rows, sparse.features), sparse.values)
    unhashed = [compute_ngram_weights(*url) for url in urls]
    expected = [
        [sum(a[gram] * b.get(gram, 0) for gram in a) for b in unhashed]
        for a in unhashed
    ]
    assert dense @ dense.T == pytest.approx(np.array(expected))
    weights = np.random.default_rng(0).normal(size=dense.shape[1])
    scores = LinearScorer(weights, np.ones(1)).probabilities(sparse)
    assert scores == pytest.approx(1 / (1 + np.exp(-1 - dense @ weights)))
