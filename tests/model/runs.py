"""Reference models of the jobs that read the ingestion request log."""

from collections import Counter
from types import SimpleNamespace

from tests.model.basics import group_rows, resolve
from tests.model.clips import get_valid_clips
from tests.model.files import get_unpacked_roots, group_zips_by_root
from tests.model.manifests import draw, group_rows_by_root


def _get_sorted_runs(tables, settings) -> list[SimpleNamespace]:
    runs = []
    for request in {row["run_id"]: row for row in tables["ingest_runs"]}.values():
        is_verse = request["kind"] == "verse"
        defaults = {
            "output_dir": settings.verse_dir if is_verse else settings.chapter_dir,
            "dataset_slug": None,
            "archive_path": None,
            "target_clips": settings.target_clips,
            "per_reciter_cap": settings.per_reciter_cap,
            "shuffle_key": settings.seed,
            "verify_n": settings.audit_size,
        }
        overrides = {
            name: value for name, value in request.items() if value not in (None, "")
        }
        run = SimpleNamespace(**defaults | overrides, is_verse=is_verse)
        run.root = resolve(run.output_dir)
        run.is_valid = bool(is_verse or run.dataset_slug or run.archive_path)
        runs.append(run)
    return sorted(runs, key=lambda run: (run.requested_at, run.run_id))


def _count_clips_per_slug(tables, settings) -> list[int]:
    return list(
        Counter(clip.slug for clip in get_valid_clips(tables, settings)).values()
    )


def _count_capped_clips(clip_counts: list[int], cap: int) -> int:
    return sum(min(count, cap) for count in clip_counts)


def plan_ingest_runs(tables, settings):
    manifests = group_rows_by_root(tables)
    zips_by_root = group_zips_by_root(tables)
    unpacked_roots = get_unpacked_roots(tables)
    landed_paths = {archive["path"] for archive in tables["landed_archives"]}
    for run in _get_sorted_runs(tables, settings):
        n_existing = len(manifests[run.root])
        n_required = (
            run.target_clips if run.is_verse else settings.complete_chapter_rows
        )
        has_archive = (
            resolve(run.archive_path) in landed_paths
            if run.archive_path
            else run.root in zips_by_root
        )
        action_conditions = {
            "bad_arguments": not run.is_valid,
            "audit_only": n_existing >= max(n_required, 1),
            "select_clips": run.is_verse,
            "no_archive": not has_archive,
            "reuse_tree": run.root in unpacked_roots,
            "extract": True,
        }
        yield run.run_id, run.root, n_existing, n_required, next(
            filter(action_conditions.get, action_conditions)
        )


def record_provenance(tables, settings):
    stored_paths = {file["path"] for file in tables["stored_files"]}
    valid_runs = [run for run in _get_sorted_runs(tables, settings) if run.is_valid]
    for root, (run, *_) in group_rows(valid_runs, lambda run: run.root).items():
        if f"{root}/ATTRIBUTION.md" in stored_paths:
            continue
        source = "clip_examples" if run.is_verse else run.dataset_slug
        source_fields = "(provided via --archive)", "(N/A — local archive)"
        if source:
            source_fields = source, f"https://data.example/datasets/{source}"
        dataset_fields = "Research / non-commercial", "original", None, None
        if run.is_verse:
            audio_format = f"{settings.sample_rate // 1000} kHz mono WAV (PCM_16)"
            dataset_fields = (
                "CC BY 4.0",
                audio_format,
                run.target_clips,
                run.shuffle_key,
            )
        yield root, run.run_id, *source_fields, *dataset_fields, f"{run.requested_at:%Y-%m-%dT%H:%M:%SZ}"


def sample_rows_per_run(tables, settings):
    manifests = group_rows_by_root(tables)
    for run in _get_sorted_runs(tables, settings):
        for rank, row in enumerate(
            draw(manifests[run.root], run.shuffle_key, run.verify_n), 1
        ):
            yield run.run_id, row["row_id"], run.root, rank


def forecast_run_yield(tables, settings):
    clip_counts = _count_clips_per_slug(tables, settings)
    for run in _get_sorted_runs(tables, settings):
        if run.is_verse:
            target, cap = max(run.target_clips, 0), max(run.per_reciter_cap, 0)
            n_available = _count_capped_clips(clip_counts, cap)
            n_capped_reciters = sum(count > cap for count in clip_counts)
            yield run.run_id, target, cap, n_available, n_capped_reciters, max(
                target - n_available, 0
            )


def smallest_feasible_cap(tables, settings):
    clip_counts = _count_clips_per_slug(tables, settings)
    for target in {
        run.target_clips for run in _get_sorted_runs(tables, settings) if run.is_verse
    }:
        if target > sum(clip_counts):
            yield target, None, sum(clip_counts)
        else:
            cap = next(
                cap
                for cap in range(1, sum(clip_counts) + 2)
                if _count_capped_clips(clip_counts, cap) >= target
            )
            yield target, cap, _count_capped_clips(clip_counts, cap)
