"""Test MinHash signatures against exact similarity, and clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations, pairwise
from math import log
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipyard.llm import near_duplicates
from clipyard.llm.near_duplicates import Bags, compute_minhash_signatures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    replace_random_words,
    generate_text,
    read_sample_rows,
    write_table,
)
from tests.model.basics import group_rows
from tests.support import LARGE_TABLE_PLANS, assert_same_rows, session_settings


def make_duplicate_rows() -> list[tuple]:
    """Generate exact duplicates (a third), variants on both sides of the threshold, a chain and singletons."""
    texts = [generate_text(10)] * 150 + [
        replace_random_words(generate_text(11, 300), 1 + n % 9, n) for n in range(150)
    ]
    texts.append(generate_text(12, 300))
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 4, step))
    texts += [f"{generate_text(13, 40)} {generate_text(n)}" for n in range(100, 200)]
    texts += [generate_text(10).upper(), "two words", "Two\nWords", "two other words"]
    Random(1).shuffle(texts)
    return list(enumerate(texts))


ROWS = make_duplicate_rows() + EDGE_CASE_ROWS


def compute_shingle_weights(text: str | None) -> dict:
    words = (text or "").lower().encode().split()
    shingles = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {hash(shingle): 1 + log(count) for shingle, count in shingles.items()}


def compute_similarities(a: dict, b: dict) -> tuple[float, float]:
    common = a.keys() & b.keys()
    shared_weight = sum(min(a[shingle], b[shingle]) for shingle in common)
    weighted_jaccard = shared_weight and shared_weight / (
        sum(a.values()) + sum(b.values()) - shared_weight
    )
    return weighted_jaccard, len(common) / (len(a) + len(b) - len(common))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    """Return the rows of each duplicate cluster, with the smallest id first."""
    bags = {text: compute_shingle_weights(text) for _, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if 0.8 <= len(bags[a]) / len(bags[b]) <= 1.25
        and min(compute_similarities(bags[a], bags[b])) >= 0.8
    ]
    components = find_connected_components(bags, edges)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    return list(group_rows(sorted_rows, lambda row: id(components[row[1]])).values())


def expected_report(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, cluster[0][0], len(cluster))
        for cluster in cluster_duplicates(rows)
        for doc_id, _ in cluster
    ]


def test_minhash_signatures_estimate_weighted_jaccard_similarity():
    base = generate_text(1, 400)
    texts = [
        base,
        replace_random_words(base, 3, 1),
        replace_random_words(base, 30, 2),
        f"{base} " * 9,
        base[:900],
        generate_text(2),
    ]
    signatures = compute_minhash_signatures(Bags.of(pa.array(texts), 5, 1.0), 4_096)
    for text, signature in zip(texts, signatures):
        weighted_jaccard, _ = compute_similarities(
            compute_shingle_weights(base), compute_shingle_weights(text)
        )
        assert (signature == signatures[0]).mean() == pytest.approx(
            weighted_jaccard, abs=0.03
        )
    assert (
        compute_minhash_signatures(Bags.of(pa.array(texts[3:4]), 5, 1.0), 4_096)
        == signatures[3]
    ).all()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = expected_report(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(near_duplicates.duplicate_report(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rows", [ROWS, [(1, "alone")], []], ids=["planted", "one", "empty"]
)
def test_edge_case_clusters_match_brute_force(spark, tmp_path, rows):
    data_dir = write_table(tmp_path, "documents", TEXTS_SCHEMA, rows)
    assert_same_rows(
        near_duplicates.duplicate_report(spark, data_dir), expected_report(rows)
    )


def test_clusters_are_complete_when_buckets_span_many_blocks(spark, large_table_plans):
    docs = spark.createDataFrame(ROWS, TEXTS_SCHEMA)
    clusters = near_duplicates.cluster_near_duplicates(docs, block_bytes=30_000)
    assert_same_rows(clusters, expected_report(ROWS))


def classify_in_small_blocks(
    spark, monkeypatch, texts: list[str], step_name: str
) -> tuple[list, int]:
    """Cluster in blocks of ten texts; return the clusters and the number of visits the named step plans."""
    counts = []
    plan_visits = getattr(near_duplicates, step_name)

    def plan_visits_spy(*args):
        visits = plan_visits(*args)
        counts.append(visits.count())
        return visits

    monkeypatch.setattr(near_duplicates, step_name, plan_visits_spy)
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA)
    return near_duplicates.cluster_near_duplicates(
        docs, block_bytes=60_000
    ).collect(), sum(counts)


def classify_and_count_visits(spark, monkeypatch, texts: list[str]) -> int:
    clusters, n_visits = classify_in_small_blocks(spark, monkeypatch, texts, "_visits")
    assert_same_rows(clusters, expected_report(list(enumerate(texts))))
    return n_visits


def test_variants_connected_only_through_original_take_linear_work(spark, monkeypatch):
    original = generate_text(20, 300)
    texts = [replace_random_words(original, 5, n) for n in range(300)] + [original]
    assert (
        max(
            compute_similarities(
                compute_shingle_weights(texts[0]), compute_shingle_weights(texts[1])
            )
        )
        < 0.8
    )
    assert classify_and_count_visits(spark, monkeypatch, texts) == 0


def test_texts_sharing_only_boilerplate_take_linear_work(spark, monkeypatch):
    texts = [
        f"{generate_text(22, 220)} {generate_text(n, 40)}" for n in range(1_000, 1_300)
    ]
    assert (
        0.7
        < min(
            compute_similarities(
                compute_shingle_weights(texts[0]), compute_shingle_weights(texts[1])
            )
        )
        < 0.8
    )
    assert classify_and_count_visits(spark, monkeypatch, texts) == 0


def test_outliers_do_not_make_large_cluster_visit_every_block(spark, monkeypatch):
    original = generate_text(21, 300)
    texts = [
        replace_random_words(original, 9 if n % 20 == 0 else 1, n) for n in range(400)
    ]
    assert 0 < classify_and_count_visits(spark, monkeypatch, texts) < 6 * len(texts)


def test_templated_pages_are_shuffled_only_to_likely_matches(spark, monkeypatch):
    def make_page(rng: Random) -> str:
        slot_values = [
            generate_text(100 * slot + rng.randrange(8), 2) for slot in range(1, 12)
        ]
        return " ".join(
            f"{generate_text(30 + n, 25)} {value}"
            for n, value in enumerate(slot_values)
        )

    texts = [make_page(Random(n)) for n in range(600)]
    # These pages have a similarity of about 0.7, and hundreds of pairs lie right at the threshold.
    # LSH banding may miss one of those, but no later step may lose a match among its candidate pairs.
    bags = list(map(compute_shingle_weights, texts))
    bands = compute_minhash_signatures(Bags.of(pa.array(texts), 5, 1.0), 256).view("u8")
    candidates = [
        (a, b) for a, b in combinations(range(600), 2) if (bands[a] == bands[b]).any()
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if min(compute_similarities(bags[a], bags[b])) >= 0.8
    ]
    clusters, n_shuffled = classify_in_small_blocks(
        spark, monkeypatch, texts, "_text_visits"
    )
    components = find_connected_components(range(600), edges)
    assert_same_rows(
        clusters, [(n, min(members), len(members)) for n, members in components.items()]
    )
    assert 0 < n_shuffled < 3 * len(edges) < len(candidates) / 50
    print("MOVED", n_shuffled)


@pytest.mark.parametrize(
    "plans", [{}, LARGE_TABLE_PLANS], ids=["broadcast", "shuffled"]
)
def test_deduplication_keeps_one_full_row_per_cluster(spark, plans):
    docs = spark.createDataFrame(ROWS, TEXTS_SCHEMA).withColumns(
        {"row": F.lit(1), "key": F.lit(2)}
    )
    with session_settings(spark, plans):
        deduplicated = near_duplicates.drop_near_duplicates(docs).collect()
    assert_same_rows(
        deduplicated, [(*cluster[0], 1, 2) for cluster in cluster_duplicates(ROWS)]
    )


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    nodes = Random(2).sample(range(10_000), 900)
    edges = [*pairwise(nodes[:500]), *[(nodes[500], leaf) for leaf in nodes[500:800]]]
    edges += zip(nodes[800::2], nodes[801::2])
    graph = spark.createDataFrame(edges, near_duplicates.EDGE_SCHEMA)
    roots = {
        node: min(members)
        for node, members in find_connected_components(nodes, edges).items()
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        near_duplicates.connected_components(graph, links_per_task=200), expected
    )
