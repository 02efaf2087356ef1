"""Test vector codes against a product quantization reference that uses Python integers."""

import math
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from clipyard.llm import vector_codes
from tests.llm.corpus import read_sample_rows, write_table
from tests.support import assert_same_rows, get_executed_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def expected_report(rows: list[tuple]) -> list[tuple]:
    valid_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    valid_rows = [row for row in valid_rows if all(map(math.isfinite, row[1]))]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max((len(row[1]) for row in valid_rows), default=0) / 4)
    int_vectors = [
        [math.floor(1024 * x) for x in row[1]] + [0] * 4 * width for row in valid_rows
    ]

    def find_nearest_centroid(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        distances = (
            sum((a - b) ** 2 for a, b in zip(subvector, centroid))
            for centroid in codebook
        )
        return min(zip(distances, range(256)))

    components, assignments = [], []
    for subspace in range(4):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in int_vectors
        ]
        codebook = subvectors[:256]
        for _ in range(4):
            cluster_ids = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(cluster_ids):
                members = [
                    subvector
                    for subvector, cluster_id in zip(subvectors, cluster_ids)
                    if cluster_id == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        components += [str(value) for centroid in codebook for value in centroid]
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )

    errors = [
        sum(distance for distance, _ in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    codes = [
        "".join(f"{index:02x}" for _, index in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    error_by_label = Counter()
    digest = sha256(",".join(components).encode()).hexdigest()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    return [
        (
            row[0],
            code,
            *[n if n < 2**63 else None for n in (error, error_by_label[row[2]])],
            digest,
        )
        for row, code, error in zip(valid_rows, codes, errors)
    ]


def make_embedding_rows(n_rows: int, sample_value) -> list[tuple]:
    rng = Random(0)
    vectors = np.float32(
        [[sample_value(rng) for _ in range(8)] for _ in range(n_rows)]
    ).tolist()
    return [
        (n_rows - n, vector, (None, 1, 2)[n % 3]) for n, vector in enumerate(vectors)
    ]


EXTREME_VALUES = [1, 1, -1e7, 3e38]
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 0.0],
    [0.0, math.inf],
    [-math.inf, 0.0],
]
TABLES = {
    "ties": make_embedding_rows(330, lambda rng: rng.randint(-2, 2) / 1024),
    # Large, tightly clustered values: double precision cannot distinguish these distances.
    "two limbs": make_embedding_rows(
        300, lambda rng: 250_000 + rng.randint(0, 40) / 64
    ),
    "beyond 64 bits": make_embedding_rows(
        270, lambda rng: rng.uniform(0, rng.choice(EXTREME_VALUES))
    ),
    "odd": [(n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)]
    + [
        (None, [0.5] * 6, None),
        (7, [], None),
        (7, [-0.0, -(2.0**-20)], 1),
        (7, [], None),
    ],
    "no components": [(1, [], 1)],
    "empty": [],
}


@pytest.mark.parametrize("name", TABLES)
def test_codes_match_integer_reference(spark, tmp_path, name):
    data_dir = write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, TABLES[name])
    assert_same_rows(
        vector_codes.code_report(spark, data_dir), expected_report(TABLES[name])
    )


def test_sample_table_matches_reference_with_salted_labels(
    spark, sample_dir, large_table_plans
):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(vector_codes.code_report(spark, sample_dir), expected_report(rows))


@pytest.mark.parametrize(
    ("bits", "kind"), [(10, np.int64), (28, np.int64), (140, object)]
)
@pytest.mark.parametrize("width", [1, 16, 63])
def test_dot_products_are_exact_including_boundary_values(bits, kind, width):
    rng, bound = Random(bits), 1 << bits
    rows = [[rng.randint(-bound, bound) for _ in range(width)] for _ in range(20)]
    rows += [[value] * width for value in (-bound, bound, bound - 1, 1 - bound, 0)]
    products = vector_codes.exact_dot_products(
        np.array(rows, kind), np.array(rows, kind)
    )
    assert products.tolist() == [[math.sumprod(a, b) for b in rows] for a in rows]


def test_encode_reports_reconstruction_error_without_shuffle(spark, sample_dir):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    codebooks = vector_codes.train_codebooks(
        embeddings_df, n_parts=8, n_entries=16, n_rounds=1
    )
    encoded_df = codebooks.encode(
        embeddings_df.selectExpr("*", "embedding AS original", "'old' AS code")
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    for row in encoded_df.collect():
        residual = np.floor(1024 * np.array(row.original)) - 1024 * codebooks.decode(
            row.code
        )
        assert residual @ residual == row.error


@pytest.mark.parametrize("name", ["beyond 64 bits", "odd", "empty"])
def test_stored_codes_decode_with_stored_codebooks(spark, tmp_path, name):
    data_dir = write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, TABLES[name])
    output_dir = f"{tmp_path}/out"
    vector_codes.write_compressed_embeddings(spark, data_dir, output_dir)
    codebooks = vector_codes.Codebooks.load(spark, f"{output_dir}/codebooks")
    report = expected_report(TABLES[name])
    assert all(digest == codebooks.sha256() for *_, digest in report)
    expected = [
        (vec_id, error, codebooks.decode(bytes.fromhex(code)).tolist())
        for vec_id, code, error, *_ in report
    ]
    decoded_df = vector_codes.read_compressed_embeddings(spark, output_dir)
    rows = decoded_df.select("vec_id", "error", "embedding").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
