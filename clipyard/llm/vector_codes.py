"""Compress embeddings to a few bytes each by product quantization, in exact integer arithmetic.

Vectors are scaled to integers and split into subvectors (parts). Each subvector is replaced by the
index of its nearest centroid (entry) in a codebook fitted to all rows by k-means (Jegou, Douze and
Schmid, 2011). Nothing is rounded after scaling, so codes do not depend on partitioning, retries or
the BLAS library.

BLAS has no integer matrix multiplication, but doubles represent integers exactly up to 2**53.
Integers are therefore split into limbs small enough that no dot product of limbs exceeds that
limit. The limb matrices are multiplied as doubles, then shifted and summed as integers.

Vectors are never shuffled. Each iteration is one scan that collects only the per-centroid sums.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from clipyard.llm.texts import make_list_array
from clipyard.llm.vectors import is_finite, to_padded_matrix
from clipyard.operators.joins import salted_join
from clipyard.runtime import checkpoint

_FLOAT64_PRECISION_BITS = 53
_LONG_LIMIT = 1 << 63
_ROWS_PER_BATCH = 1024
_PARTIAL_SUM_SCHEMA = "cell long, limb long, total long, n long"
# Components are arbitrary-precision integers, so they are stored as decimal strings.
_CODEBOOK_SCHEMA = "scale long, shape array<long>, components array<string>"


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def max_limb_bits(width: int) -> int:
    """Return the largest limb size, in bits, for which ``width`` products sum to below 2**53."""
    return (_FLOAT64_PRECISION_BITS - width.bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into base-``2**bits`` limbs, least significant first. Only the last is signed."""
    n_lower = max(ceil(_max_abs(values).bit_length() / bits) - 1, 0)
    lower_limbs = [(values >> bits * i) & ((1 << bits) - 1) for i in range(n_lower)]
    return [
        limb.astype(np.float64) for limb in (*lower_limbs, values >> bits * n_lower)
    ]


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise dot products of ``left`` and ``right`` rows, preserving the dtype."""
    bits = max_limb_bits(left.shape[1])
    products = np.zeros((len(left), len(right)), left.dtype)
    right_limbs = split_limbs(right, bits)
    for i, left_limb in enumerate(split_limbs(left, bits)):
        for j, right_limb in enumerate(right_limbs):
            product = (
                (left_limb @ right_limb.T)
                .astype(np.int64)
                .astype(left.dtype, copy=False)
            )
            products += product << bits * (i + j)
    return products


def _find_nearest_centroids(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index (lowest on ties) and squared distance."""
    distances = (entries * entries).sum(axis=1) - 2 * exact_dot_products(parts, entries)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest] + (parts * parts).sum(
        axis=1
    )


def _to_scaled_subvectors(
    vectors: pa.Array, scale: int, n_parts: int, width: int
) -> np.ndarray:
    """Scale and floor vectors into a float64 array of shape ``(n_parts, n_vectors, width)``."""
    scaled = np.floor(scale * to_padded_matrix(vectors, n_parts * width))
    return scaled.reshape(len(vectors), n_parts, width).transpose(1, 0, 2)


@dataclass(frozen=True)
class Codebooks:
    """Centroids of shape ``(n_parts, n_entries, width)`` for vectors multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the codebooks to a new folder as a single-row Parquet table."""
        row = self.scale, list(self.entries.shape), list(map(str, self.entries.ravel()))
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).repartition(1).write.parquet(
            folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Codebooks":
        """Load saved codebooks to decode existing codes or encode new vectors."""
        scale, shape, components = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(folder).first()
        )
        return cls(np.array(list(map(int, components)), object).reshape(shape), scale)

    def sha256(self) -> str:
        """Return the digest of all components as comma-separated decimals in row-major order."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """Decode a single code into its approximate vector."""
        centroids = [codebook[index] for codebook, index in zip(self.entries, code)]
        return np.concatenate(centroids).astype(np.float64) / self.scale

    def _assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, centroid assignments and per-vector errors for each mini-batch."""
        n_parts, _, width = self.entries.shape
        max_component = _max_abs(self.entries)
        for offset in range(0, len(vectors), _ROWS_PER_BATCH):
            parts = _to_scaled_subvectors(
                vectors.slice(offset, _ROWS_PER_BATCH), self.scale, n_parts, width
            )
            if n_parts * width * (_max_abs(parts) + max_component) ** 2 < _LONG_LIMIT:
                parts = parts.astype(np.int64)
                centroids = self.entries.astype(np.int64)
            else:
                # Fall back to Python integers when distances could overflow int64.
                parts = _to_python_ints(parts)
                centroids = self.entries
            assignments, distances = zip(
                *map(_find_nearest_centroids, parts, centroids)
            )
            yield parts, np.array(assignments), sum(distances)

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's partial sums for assigned centroids, split by limb to avoid overflow."""
        shape = self.entries.shape
        counts = np.zeros(shape[:2], np.int64)
        totals = defaultdict(lambda: np.zeros(shape, int))
        for batch in batches:
            for parts, assignments, _ in self._assign(batch["embedding"]):
                indices = np.arange(len(assignments))[:, None], assignments
                np.add.at(counts, indices, 1)
                for limb, limb_values in enumerate(
                    split_limbs(parts, max_limb_bits(shape[2]))
                ):
                    np.add.at(totals[limb], indices, limb_values.astype(np.int64))
        counts = np.repeat(counts, shape[2])
        cells = np.flatnonzero(counts)
        for limb, total in totals.items():
            limbs = np.full(len(cells), limb)
            n = counts[cells] * (limb == 0)
            yield pa.record_batch(
                dict(cell=cells, limb=limbs, total=total.flat[cells], n=n)
            )

    def refined(self, vectors_df: DataFrame) -> "Codebooks":
        """Run one k-means iteration, moving each centroid to the floored mean of its subvectors."""
        by_cell = (
            vectors_df.select("embedding")
            .mapInArrow(self._sums, _PARTIAL_SUM_SCHEMA)
            .groupBy("cell", "limb")
        )
        sums = by_cell.agg(F.sum("total"), F.sum("n")).toArrow()
        cell, limb, total, n = (column.to_numpy() for column in sums.columns)
        totals, counts = np.zeros((2, self.entries.size), object)
        shift = max_limb_bits(self.entries.shape[2]) * limb
        np.add.at(totals, cell, total.astype(object) << shift.astype(object))
        np.add.at(counts, cell, n.astype(object))
        means = np.where(
            counts > 0, totals // np.maximum(counts, 1), self.entries.ravel()
        )
        return replace(self, entries=means.reshape(self.entries.shape))

    def encode(self, embeddings_df: DataFrame) -> DataFrame:
        """Replace ``embedding`` with its ``code`` (one byte per subvector) and squared ``error``.

        Ties go to the lower centroid index. Rows whose vector is null or contains a null, NaN or
        infinity are dropped; all others are preserved, including duplicates. Existing ``code``
        and ``error`` columns are overwritten. An error that overflows a long is null.
        """
        other_columns = [
            name
            for name in embeddings_df.columns
            if name not in ("embedding", "code", "error")
        ]
        valid_df = embeddings_df.filter(is_finite(F.col("embedding"))).select(
            *other_columns, "embedding"
        )
        schema = (
            StructType(valid_df.schema.fields[:-1])
            .add("code", "binary")
            .add("error", "long")
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, errors = [], []
                for _, assignments, error in self._assign(batch["embedding"]):
                    codes += map(bytes, assignments.T.tolist())
                    errors += [
                        value if value < _LONG_LIMIT else None
                        for value in error.tolist()
                    ]
                new_columns = pa.array(codes, pa.binary()), pa.array(errors, pa.int64())
                yield pa.record_batch([*batch.columns[:-1], *new_columns], schema.names)

        return valid_df.mapInArrow(encode_batches, schema)

    def reconstruct(self, encoded_df: DataFrame) -> DataFrame:
        """Replace each ``code`` with its decoded ``embedding``, dropping rows with a null code."""
        other_columns = [
            name for name in encoded_df.columns if name not in ("embedding", "code")
        ]
        valid_df = encoded_df.dropna(subset="code").select(*other_columns, "code")
        schema = StructType(valid_df.schema.fields[:-1]).add(
            "embedding", ArrayType(DoubleType())
        )
        centroids = self.entries.astype(np.float64) / self.scale
        n_parts, _, width = centroids.shape

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8)
                    values = centroids[
                        np.arange(n_parts), codes.reshape(len(rows), n_parts)
                    ]
                    vectors = make_list_array(
                        values.ravel(), np.arange(len(rows) + 1) * n_parts * width
                    )
                    yield pa.record_batch([*rows.columns[:-1], vectors], schema.names)

        return valid_df.mapInArrow(decode_batches, schema)


def train_codebooks(
    embeddings_df: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    n_rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit one codebook per subspace on all finite ``embedding`` vectors.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized from the
    vectors with the lowest ``vec_id`` (nulls last, ties broken by vector), so a small table yields
    fewer centroids and an empty table yields none. A centroid with no assigned subvectors is left
    unchanged. Duplicate rows are each counted. Vectors are zero-padded to the longest vector's
    length, rounded up to a multiple of ``n_parts``.
    """
    if not 0 < n_entries <= 256:
        raise ValueError(f"one byte cannot choose among {n_entries} entries")
    vectors_df = embeddings_df.select("vec_id", "embedding").filter(
        is_finite(F.col("embedding"))
    )
    width = ceil((vectors_df.agg(F.max(F.size("embedding"))).first()[0] or 0) / n_parts)
    seeds = (
        vectors_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    centroids = _to_python_ints(
        _to_scaled_subvectors(seeds["embedding"], scale, n_parts, width)
    )
    codebooks = Codebooks(centroids, scale)
    for _ in range(n_rounds):
        codebooks = codebooks.refined(vectors_df)
    return codebooks


def write_compressed_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Write the ``codes`` of all ``embeddings``, followed by the ``codebooks`` that decode them."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = train_codebooks(embeddings_df)
    codebooks.encode(embeddings_df).write.parquet(f"{output_dir}/codes")
    codebooks.save(spark, f"{output_dir}/codebooks")


def read_compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_compressed_embeddings`` and reconstruct approximate vectors."""
    codebooks = Codebooks.load(spark, f"{folder}/codebooks")
    return codebooks.reconstruct(spark.read.parquet(f"{folder}/codes"))


def code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's hex code, its quantization error and the total error for its label.

    Rows with a null label form one group. A total that overflows a long is null.
    """
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = train_codebooks(embeddings_df)
    # Wrap the label in a struct to make the join null-safe.
    labelled_df = embeddings_df.select(
        "vec_id", F.struct("label").alias("label"), "embedding"
    )
    encoded_df = checkpoint(codebooks.encode(labelled_df))
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    label_stats_df = encoded_df.groupBy("label").agg(
        total_error.alias("label_error"), F.count("*").alias("n_rows")
    )
    return salted_join(
        encoded_df, label_stats_df, ["label"], "vec_id", "inner", counted_in="n_rows"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
