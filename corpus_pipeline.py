"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last return the ``documents`` schema.
Results are materialized between stages, so losing an executor only reruns one stage's tasks.
Texts are evaluated in full, extra columns are ignored, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.decontamination import drop_contaminated
from clipyard.llm.language import (
    is_held_out,
    filter_known_languages,
    calibrate_min_score,
    train_language_model,
)
from clipyard.llm.near_duplicates import drop_near_duplicates
from clipyard.llm.packing import SEQUENCE_TOKENS, pack_best_fit, tokenize_pieces
from clipyard.llm.secret_scan import redact_secrets
from clipyard.llm.texts import repartition_if_small
from clipyard.runtime import new_scratch_path

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as each batch has several off-heap copies."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language in the ``lang`` column.

    Rows are filtered on the model's prediction, not their own ``lang``, which may be null. If no
    training row has a label, a warning is logged and every text containing a letter is kept.
    Duplicate rows get the same result.
    """
    _use_small_batches(spark)
    docs = docs.select(DOCUMENT_COLUMNS)
    held_out = is_held_out(F.col("doc_id"))
    model = train_language_model(docs.filter(~held_out))
    if not model.languages:
        log.warning(
            "no document has a language label to learn from, so none is judged foreign"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    min_score = calibrate_min_score(model, docs.filter(held_out))
    return filter_known_languages(repartition_if_small(docs), model, min_score)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id (nulls last) in each cluster.

    Null and empty texts form a single cluster.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that overlap the ``benchmark`` table by 5% or more.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    _use_small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null texts). No rows are dropped."""
    redacted = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Null texts are treated as empty.

    Returns one row per piece: its token ``ids`` and their checksum, its ``sequence_id`` and its
    ``offset`` within that sequence.
    """
    _use_small_batches(spark)
    pieces = tokenize_pieces(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes to ``output_dir/<stage name>``. The default is a new shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="new folder that gets one table for each stage"
    )
    arguments = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), arguments.data_dir, arguments.output_dir)
