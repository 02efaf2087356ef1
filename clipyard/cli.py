"""Command line: build, audit, snapshot or restore a corpus, or run any job by name."""

import argparse
import inspect
import logging
import os
import sys
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from clipyard import folders, session
from clipyard.jobs import JOBS, run_job
from clipyard.operators import guards
from clipyard.operators.audit import AuditError
from clipyard.operators.guards import GuardError
from clipyard.plans import clip_ingest, folder_ingest
from clipyard.plans.snapshots import SnapshotStore
from clipyard.schemas import CLIP_EXAMPLES_SCHEMA, CORPORA_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks import loose_files
from clipyard.sinks.manifests import ManifestError, ManifestStore
from clipyard.sinks.output import Output
from clipyard.sources.manifest_csv import MANIFEST_FILE
from clipyard.sources.mounts import Mount


def _build_verse_corpus_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Build a balanced corpus of WAV files from the clip table."""
    if arguments.shards:
        examples_df = clip_ingest.read_shards(spark, arguments.shards)
    else:
        table_path = folders.escape_glob(f"{arguments.data_dir}/clip_examples.parquet")
        examples_df = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(table_path)
    result = clip_ingest.ingest_subset(
        examples_df, Output.at(spark, arguments.output_dir), settings
    )
    result.guard.require()
    root = settings.verse_root.removeprefix(settings.base_dir.rstrip("/") + "/").lstrip(
        "/"
    )
    return f"{result.clips.count()} clips listed in {arguments.output_dir}/{root}/{MANIFEST_FILE}"


def _ingest_shards_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Ingest a whole split from a folder of raw shards, with no quota."""
    clips_df = clip_ingest.ingest_shards(
        spark, arguments.folder, arguments.output_dir, settings
    )
    guard = guards.check_verse_corpus(clips_df, 1, settings.min_verse_reciters)
    guard.require()
    manifest_store = ManifestStore(Output.at(spark, arguments.output_dir))
    return f"{guard.n_clips} clips listed in {manifest_store.location(settings.verse_root)}"


def _ingest_chapters_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Extract a zip into a folder if it has no audio yet, then publish and audit its manifest."""
    root = settings.absolute(arguments.root or settings.chapter_dir)
    manifest_df = folder_ingest.ingest_folder(
        spark,
        root,
        arguments.output_dir,
        settings,
        arguments.archive,
        arguments.dataset_slug,
        finish=arguments.finish,
    )
    return f"{manifest_df.count()} clips listed in {root}/{MANIFEST_FILE}"


def _adopt_corpora_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Import the corpus folders listed in a table: store, rebuild and audit their manifests."""
    corpora_df = spark.read.schema(CORPORA_SCHEMA).parquet(
        folders.escape_glob(arguments.corpora)
    )
    output = Output.at(spark, arguments.output_dir)
    report_df = folder_ingest.import_corpus_folders(
        corpora_df, output, settings, strict=arguments.strict
    )
    return f"report in {output.save('results/adopted', report_df).commits()[-1]}"


def _verify_manifest_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Verify a seeded sample of the files listed in a CSV manifest."""
    pass_counts = folder_ingest.verify_manifest(
        spark, os.path.abspath(arguments.manifest), settings
    )
    return f"{pass_counts.n_decoded} clips passed decoding, {pass_counts.n_header_only} passed undecoded"


def _format_value_counts(df: DataFrame, column: str) -> str:
    counts = sorted(df.groupBy(column).count().collect())
    return ", ".join(f"{count} {value}" for value, count in counts) or "no files"


def _snapshot_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Take an incremental snapshot of folders into a table, reading only the changed files."""
    roots_df = spark.createDataFrame(
        [[settings.absolute(r)] for r in arguments.roots], "root string"
    )
    snapshot_store = SnapshotStore(Output.at(spark, arguments.output_dir))
    changes_df = snapshot_store.take(roots_df, settings)
    return f"snapshot {snapshot_store.count()}: {_format_value_counts(changes_df, 'change')}"


def _restore_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Restore a snapshot into a folder without overwriting existing files."""
    output = Output.at(spark, arguments.snapshots)
    mount = Mount(folders.qualify_path(spark, arguments.to), settings.base_dir)
    restored_df = loose_files.restore_files(
        SnapshotStore(output).files(arguments.number), mount
    )
    failed_df = restored_df.filter(restored_df["state"] != loose_files.OK)
    if not failed_df.isEmpty():
        quarantine_path = output.save("quarantine/restored", failed_df).commits()[-1]
        raise AuditError(
            f"{_format_value_counts(restored_df, 'state')}; {quarantine_path} lists the failures"
        )
    return _format_value_counts(restored_df, "state")


def _run_job_command(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> str:
    """Run a job on a folder of input tables and store its result as Parquet."""
    name = arguments.job
    output_dir = arguments.output_dir
    options = {
        "output_dir": output_dir,
        "settings": settings,
        "strict": arguments.strict,
    }
    result_df = run_job(name, spark, folders.escape_glob(arguments.data_dir), **options)
    return f"result in {Output.at(spark, output_dir).save(f'results/{name}', result_df).commits()[-1]}"


def _format_job_list() -> str:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    return "jobs:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: Settings
) -> None:
    group = parser.add_argument_group("settings")
    for field in fields(Settings):
        is_flag = field.type is bool
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if is_flag
            else {"type": field.type}
        )
        group.add_argument(
            "--" + field.name.replace("_", "-"),
            default=getattr(defaults, field.name),
            help=field.metadata["meaning"] + " (default: %(default)s)",
            **type_kwargs,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clipyard", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action, defaults: Settings, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **parser_kwargs
        )
        subparser.set_defaults(action=action)
        _add_settings_arguments(subparser, defaults)
        return subparser

    # Commands that operate on real files resolve relative paths against the working directory.
    cwd_defaults = replace(DEFAULTS, base_dir=os.getcwd(), check_blocks=True)
    verses = add_command("verses", _build_verse_corpus_command, DEFAULTS)
    source_group = verses.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="folder that holds clip_examples.parquet"
    )
    source_group.add_argument(
        "--shards", help="folder of <split>-*.parquet files without ids"
    )
    shards = add_command("shards", _ingest_shards_command, DEFAULTS)
    shards.add_argument("folder", help="folder of <split>-*.parquet files without ids")
    adopt = add_command("adopt", _adopt_corpora_command, cwd_defaults)
    adopt.add_argument(
        "corpora", help="Parquet table with the root and the kind of each corpus"
    )
    chapters = add_command("chapters", _ingest_chapters_command, cwd_defaults)
    chapters.add_argument(
        "root", nargs="?", help="folder of the corpus (default: --chapter-dir)"
    )
    chapters.add_argument(
        "--archive", help="zip to unpack (default: the newest in ROOT/_zip)"
    )
    chapters.add_argument(
        "--dataset-slug", help="name of the source, for the provenance record"
    )
    chapters.add_argument(
        "--finish", action="store_true", help="complete a half-unpacked tree"
    )
    verify = add_command("verify", _verify_manifest_command, cwd_defaults)
    verify.add_argument("manifest", help="a CSV file, or a folder of its parts")
    snapshot = add_command("snapshot", _snapshot_command, cwd_defaults)
    snapshot.add_argument("roots", nargs="+", metavar="ROOT", help="a folder to keep")
    restore = add_command("restore", _restore_command, cwd_defaults)
    restore.add_argument("snapshots", help="the output folder of the snapshot command")
    restore.add_argument(
        "--to", required=True, help="folder that takes the place of --base-dir"
    )
    restore.add_argument(
        "--number", type=int, help="which snapshot (default: the latest)"
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    run = add_command(
        "run",
        _run_job_command,
        DEFAULTS,
        epilog=_format_job_list(),
        formatter_class=raw_formatter,
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data-dir", required=True, help="folder of the input tables")
    for audit_parser in (adopt, run):
        audit_parser.add_argument(
            "--strict", action="store_true", help="fail if an audit does"
        )
    for output_parser in (verses, shards, adopt, chapters, snapshot, run):
        output_parser.add_argument(
            "--output-dir", required=True, help="folder to publish to"
        )
    return parser


def main(argv: list[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    settings = Settings(*[getattr(arguments, field.name) for field in fields(Settings)])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clipyard").setLevel(logging.INFO)
    builder = (
        session.create_local_builder(arguments.local)
        if arguments.local
        else session.create_builder()
    )
    try:
        print(arguments.action(builder.getOrCreate(), arguments, settings))
    except (AuditError, FileNotFoundError, GuardError, ManifestError) as error:
        print(f"clipyard: {error}", file=sys.stderr)
        return 1
    return 0
