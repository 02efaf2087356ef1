"""Planning and reporting jobs for logged ingestion requests. None of them writes audio."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import archives, clips, runs, trees
from clipyard.operators.joins import fits_broadcast, salted_join
from clipyard.operators.ranking import number_rows_per_group, with_running_totals
from clipyard.operators.selection import random_key_fraction, with_random_key
from clipyard.runtime import checkpoint, stage_to_parquet
from clipyard.schemas import (
    CLIP_EXAMPLES_SCHEMA,
    INGEST_RUNS_SCHEMA,
    MANIFEST_ROWS_SCHEMA,
)
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output
from clipyard.sources.chunks import read_listing

_YIELD_TERMS = ("capped_slugs", "exhausted_clips")


def plan_ingest_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine each logged request's remaining work, independently, from the current tables."""
    landed_archives = read_listing(spark, f"{data_dir}/landed_archives.parquet")
    stored_files = read_listing(spark, f"{data_dir}/stored_files.parquet")
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    run_log = spark.read.schema(INGEST_RUNS_SCHEMA).parquet(
        f"{data_dir}/ingest_runs.parquet"
    )
    roots_with_zip = (
        archives.filter_zip_files(landed_archives)
        .select("root", F.lit(True).alias("has_zip"))
        .distinct()
    )
    roots_with_audio = trees.get_roots_with_audio(stored_files)
    root_status = (
        manifest_rows.groupBy("root")
        .agg(F.count("*").alias("existing_rows"))
        .join(roots_with_zip, "root", "full")
        .join(roots_with_audio.withColumn("has_audio", F.lit(True)), "root", "full")
    )
    landed_paths = landed_archives.select(
        F.col("path").alias("archive_path"), F.lit(True).alias("has_landed")
    )
    requests = runs.parse_requests(run_log, settings)
    requests = checkpoint(
        salted_join(requests, landed_paths, ["archive_path"], "run_id")
    )
    requests = salted_join(requests, root_status, ["root"], "run_id").fillna(
        {"existing_rows": 0}
    )

    existing_rows = F.col("existing_rows")
    target_clips = F.col("target_clips")
    archive_path = F.col("archive_path")
    min_rows = F.when(runs.is_verse(), target_clips).otherwise(
        settings.complete_chapter_rows
    )
    has_archive = F.when(archive_path.isNull(), F.col("has_zip")).otherwise(
        F.col("has_landed")
    )
    action = (
        F.when(runs.is_missing_source(), "bad_arguments")
        .when((existing_rows > 0) & (existing_rows >= min_rows), "audit_only")
        .when(runs.is_verse(), "select_clips")
        .when(has_archive.isNull(), "no_archive")
        .when(F.col("has_audio"), "reuse_tree")
        .otherwise("extract")
    )
    return requests.select(
        "run_id",
        "root",
        existing_rows,
        min_rows.alias("needed_rows"),
        action.alias("action"),
    )


def record_provenance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Populate the ``provenance`` table from the run log for corpora that have no record yet.

    Each corpus is attributed to the earliest valid request for its root. Returns the table.
    """
    run_log = spark.read.schema(INGEST_RUNS_SCHEMA).parquet(
        f"{data_dir}/ingest_runs.parquet"
    )
    stored_files = read_listing(spark, f"{data_dir}/stored_files.parquet")
    valid_requests = runs.parse_requests(run_log, settings).filter(
        ~runs.is_missing_source()
    )
    request_struct = F.struct(
        *[name for name in valid_requests.columns if name != "root"]
    )
    first_request = F.min_by(request_struct, F.struct("requested_at", "run_id"))
    earliest_runs = valid_requests.groupBy("root").agg(first_request.alias("run"))
    unattributed_runs = runs.filter_runs_without_attribution(
        earliest_runs.select("root", "run.*"), stored_files
    )
    table = runs.record_provenance_if_absent(
        unattributed_runs, Output.at(spark, output_dir), settings
    )
    return table.read().drop("per_reciter_cap")


def _bit_length(number: str) -> Column:
    return F.length(F.bin(number))


def _get_shuffle_prefix(
    rows: DataFrame, sample_specs: DataFrame, margin: float
) -> DataFrame:
    """Return at least the first ``longest`` rows in random order per ``root`` and ``shuffle_key``.

    Random keys are uniformly distributed, so the number of rows below a threshold is predictable
    to within ``margin`` standard deviations. All other rows are filtered out map-side. A sample
    that is still too small is extended with successively wider key ranges until it is complete.
    """
    group_keys = ["root", "shuffle_key"]
    sample_size = F.col("longest")
    initial_threshold = (sample_size + margin * (F.sqrt(sample_size) + 2)) / F.col(
        "n_rows"
    )
    pending = stage_to_parquet(
        sample_specs.withColumns(
            {"lacking": sample_size, "low": F.lit(0.0), "high": initial_threshold}
        )
    )
    batches = []
    while not batches or not pending.isEmpty():
        if fits_broadcast(pending):
            joined_rows = rows.join(F.broadcast(pending), "root")
        else:
            max_seeds_per_root = (
                pending.groupBy("root").count().agg(F.max("count")).first()[0]
            )
            joined_rows = salted_join(
                rows,
                pending,
                ["root"],
                "row_id",
                "inner",
                weight=max_seeds_per_root or 1,
            )
        keyed_rows = with_random_key(joined_rows, F.col("shuffle_key"), "row_id")
        key_fraction = random_key_fraction(F.col("random_key"))
        rows_in_range = keyed_rows.filter(
            (key_fraction < F.col("high")) & (key_fraction >= F.col("low"))
        )
        batches.append(
            checkpoint(
                rows_in_range.select(*group_keys, "longest", "random_key", "row_id")
            )
        )

        batch_counts = pending.join(
            batches[-1].groupBy(group_keys).count(), group_keys, "left"
        ).fillna({"count": 0})
        upper_bound = F.col("high")
        next_range = {
            "lacking": F.col("lacking") - F.col("count"),
            "low": upper_bound,
            "high": 4 * upper_bound,
        }
        pending = stage_to_parquet(
            batch_counts.withColumns(next_range)
            .filter(F.col("lacking") > 0)
            .drop("count")
        )
    return reduce(DataFrame.union, batches)


def sample_rows_per_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    margin: float = 4.0,
) -> DataFrame:
    """Sample the manifest rows that each logged request's audit would decode.

    Every seed orders a manifest differently, so each row is hashed once per seed used on its root,
    but only rows near the start of an ordering are shuffled. Requests with the same root and seed
    share that work: each takes a prefix of the same sample. ``margin`` never affects the result.
    """
    run_log = spark.read.schema(INGEST_RUNS_SCHEMA).parquet(
        f"{data_dir}/ingest_runs.parquet"
    )
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    audit_requests = runs.parse_requests(run_log, settings).filter(
        F.col("verify_n") > 0
    )
    requests = checkpoint(
        audit_requests.select("run_id", "root", "shuffle_key", "verify_n")
    )
    rows = manifest_rows.select("row_id", "root")
    group_keys = ["root", "shuffle_key"]

    root_counts = rows.groupBy("root").agg(F.count("*").alias("n_rows"))
    max_sample_sizes = requests.groupBy(group_keys).agg(
        F.max("verify_n").alias("longest")
    )
    sample_specs = salted_join(
        max_sample_sizes, root_counts, ["root"], "shuffle_key", how="inner"
    )
    candidates = _get_shuffle_prefix(
        rows, sample_specs.withColumn("longest", F.least("longest", "n_rows")), margin
    )
    ranked_rows = number_rows_per_group(
        candidates, group_keys, ["random_key", "row_id"], "draw"
    )

    # Join on pages that double in size, so no request matches more than twice the rows it keeps.
    paged_rows = ranked_rows.filter(F.col("draw") <= F.col("longest")).withColumn(
        "page", _bit_length("draw")
    )
    request_pages = requests.withColumn(
        "page", F.explode(F.sequence(F.lit(1), _bit_length("verify_n")))
    )
    return (
        salted_join(
            request_pages, paged_rows, [*group_keys, "page"], "run_id", how="inner"
        )
        .filter(F.col("draw") <= F.col("verify_n"))
        .select("run_id", "row_id", "root", "draw")
    )


def _compute_yield_deltas(valid_clips: DataFrame) -> DataFrame:
    """Compute the change in each of the two ``_YIELD_TERMS`` when the cap rises to ``point``.

    A cap yields ``exhausted_clips + cap * capped_slugs`` clips: all clips of the slugs at or below
    the cap, plus ``cap`` clips for each remaining slug. Both terms change only where the cap
    reaches a slug's clip count.
    """
    clips_per_slug = F.col("size")
    n_slugs = F.col("count")
    histogram = (
        valid_clips.groupBy("slug")
        .agg(F.count("*").alias("size"))
        .groupBy("size")
        .count()
    )
    zero = F.lit(0).cast("long")
    start_and_end_deltas = F.stack(
        F.lit(2),
        zero,
        n_slugs,
        zero,
        clips_per_slug,
        -n_slugs,
        clips_per_slug * n_slugs,
    )
    deltas = histogram.select(start_and_end_deltas.alias("point", *_YIELD_TERMS))
    return deltas.groupBy("point").agg(
        *[F.sum(term).alias(f"{term}_step") for term in _YIELD_TERMS]
    )


def _evaluate_yield_terms(deltas: DataFrame, query_points: DataFrame) -> DataFrame:
    """Evaluate both yield terms at each ``point`` in ``query_points``.

    Query points are unioned and sorted with the deltas, so one running total evaluates them all.
    This avoids joining requests with reciters.
    """
    events = deltas.withColumn("is_question", F.lit(False)).unionByName(
        query_points.withColumn("is_question", F.lit(True)), allowMissingColumns=True
    )
    delta_columns = {
        term: F.coalesce(f"{term}_step", F.lit(0)) for term in _YIELD_TERMS
    }
    return with_running_totals(events, ["point", "is_question"], delta_columns).filter(
        F.col("is_question")
    )


def forecast_run_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the clips available to each verse request under its cap, and any shortfall."""
    run_log = spark.read.schema(INGEST_RUNS_SCHEMA).parquet(
        f"{data_dir}/ingest_runs.parquet"
    )
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    requests = runs.parse_requests(run_log, settings).filter(runs.is_verse())
    request_limits = requests.select(
        "run_id",
        F.greatest("target_clips", F.lit(0)).alias("target"),
        F.greatest("per_reciter_cap", F.lit(0)).alias("cap"),
    )

    deltas = _compute_yield_deltas(clips.get_valid_clips(examples, settings))
    yields = _evaluate_yield_terms(
        deltas, request_limits.select(F.col("cap").alias("point")).distinct()
    ).select(
        F.col("point").alias("cap"),
        (F.col("exhausted_clips") + F.col("point") * F.col("capped_slugs")).alias(
            "available"
        ),
        "capped_slugs",
    )
    shortfall = F.greatest(F.col("target") - F.col("available"), F.lit(0))
    return salted_join(request_limits, yields, ["cap"], spread_by="run_id").select(
        "run_id",
        "target",
        "cap",
        "available",
        "capped_slugs",
        shortfall.alias("shortfall"),
    )


def smallest_feasible_cap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the lowest cap that meets each requested target, giving the most balanced reciter mix.

    If no cap meets the target, the cap is null and ``available`` is the total valid clip count.
    """
    run_log = spark.read.schema(INGEST_RUNS_SCHEMA).parquet(
        f"{data_dir}/ingest_runs.parquet"
    )
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    requests = runs.parse_requests(run_log, settings).filter(runs.is_verse())
    targets = requests.select(
        F.col("target_clips").alias("target"),
        F.greatest("target_clips", F.lit(1)).alias("point"),
    )

    capped_slugs = F.col("capped_slugs")
    exhausted_clips = F.col("exhausted_clips")
    delta_columns = {term: F.col(f"{term}_step") for term in _YIELD_TERMS}
    totals_by_cap = with_running_totals(
        _compute_yield_deltas(clips.get_valid_clips(examples, settings)),
        ["point"],
        delta_columns,
    )
    # Re-key the deltas from cap to target: each applies to every target above the yield at its cap.
    deltas = totals_by_cap.withColumn(
        "point", exhausted_clips + F.col("point") * capped_slugs + 1
    ).drop(*_YIELD_TERMS)

    required_per_slug = (
        F.call_function("div", F.col("point") - exhausted_clips - 1, capped_slugs) + 1
    )
    cap = F.when(capped_slugs > 0, required_per_slug).when(F.col("target") <= 0, 1)
    available = F.coalesce(exhausted_clips + cap * capped_slugs, exhausted_clips)
    terms_by_target = _evaluate_yield_terms(deltas, targets.distinct())
    return terms_by_target.select(
        "target", cap.alias("cap"), available.alias("available")
    )
