"""Reference models of the manifest jobs."""

import math
from collections import Counter

from tests.model.basics import (
    MANIFEST_COLUMNS,
    parse_audio,
    is_within_tolerance,
    parse_csv_lines,
    group_rows,
    is_audio_name,
    to_portable_path,
    resolve,
    sha1,
    shuffle_key,
    slug,
)
from tests.model.files import get_chapter_roots, get_stored_chapter_clips
from tests.model.flac import audit_content
from tests.model.lossy import audit_lossy_files
from tests.support import ANYTHING


def _get_contents_by_path(tables) -> dict[str, bytes]:
    return {file["path"]: file["content"] for file in tables["stored_files"]}


def group_rows_by_root(tables) -> dict[str, list[dict]]:
    return group_rows(
        sorted(tables["manifest_rows"], key=lambda row: row["row_id"]), "root"
    )


def draw(rows: list[dict], seed: int, size: int) -> list[dict]:
    return sorted(rows, key=lambda row: shuffle_key(seed, row["row_id"]))[
        : max(size, 0)
    ]


def _audit_row(row: dict, stored: dict) -> tuple:
    """Return the verdict, sample rate, frame count and expected decoded flag for a row's file."""
    content = stored.get(resolve(row["path"]))
    audio = content and parse_audio(content)
    if not audio:
        return "missing" if content is None else "undecodable", None, None, False
    if not audio.frames:
        return "empty", audio.rate, 0, False
    verdict = "ok" if audio.rate == row["sample_rate"] else "rate_mismatch"
    return verdict, audio.rate, audio.frames, audio.format == "wav" or ANYTHING


def verify_manifest_sample(tables, settings):
    stored = _get_contents_by_path(tables)
    for root, rows in group_rows_by_root(tables).items():
        for rank, row in enumerate(draw(rows, settings.seed, settings.audit_size), 1):
            verdict, _, _, decoded = _audit_row(row, stored)
            yield row["row_id"], root, rank, verdict, decoded


def verify_manifest_full(tables, settings):
    stored = _get_contents_by_path(tables)
    return [
        (row["row_id"], row["root"], *_audit_row(row, stored))
        for row in tables["manifest_rows"]
    ]


def verify_manifest_deep(tables, settings):
    damaged_paths = {
        path
        for path, data in _get_contents_by_path(tables).items()
        if audit_content(data)[0] == "damaged"
    }
    damaged_paths |= {
        row[0] for row in audit_lossy_files(tables, settings) if row[1] == "damaged"
    }
    for row, audit in zip(
        tables["manifest_rows"], verify_manifest_full(tables, settings)
    ):
        yield (
            (*audit[:2], "damaged", *audit[3:])
            if resolve(row["path"]) in damaged_paths
            else audit
        )


def estimate_audit_failures(tables, settings, sample_size=10_000):
    stored = _get_contents_by_path(tables)
    sample = draw(tables["manifest_rows"], settings.seed, sample_size)
    counts = Counter(_audit_row(row, stored)[0] for row in sample)
    for verdict in ("missing", "undecodable", "empty", "rate_mismatch", "ok"):
        yield verdict, len(sample), counts[verdict] / (len(sample) or 1)


def stream_verify_manifest(tables, settings):
    groups = group_rows(verify_manifest_full(tables, settings), lambda row: row[1:3])
    return [
        (*key, len(rows), min(row[0] for row in rows)) for key, rows in groups.items()
    ]


def manifest_duration_check(tables, settings):
    stored = _get_contents_by_path(tables)
    verse_roots = {corpus["root"] for corpus in tables["corpora"]} - get_chapter_roots(
        tables
    )
    for row in tables["manifest_rows"]:
        if audio := parse_audio(stored.get(resolve(row["path"]), b"")):
            listed_s = row["duration_s"]
            measured_s = audio.frames / audio.rate
            not_mono = row["root"] in verse_roots and audio.channels != 1
            faults = not is_within_tolerance(listed_s, measured_s), not_mono
            if any(faults):
                yield row["row_id"], row[
                    "root"
                ], listed_s, measured_s, audio.channels, *faults


def manifest_guards(tables, settings):
    manifests = group_rows_by_root(tables)
    rules_by_kind = {
        "verse": (slug, settings.target_clips, settings.min_verse_reciters),
        "chapter": (str, settings.complete_chapter_rows, settings.min_chapter_reciters),
    }
    for corpus in tables["corpora"]:
        reciter_key, min_rows, min_reciters = rules_by_kind[corpus["kind"]]
        rows = manifests[corpus["root"]]
        n_reciters = len({reciter_key(row["reciter"] or "") for row in rows})
        guard_results = len(rows) >= min_rows, n_reciters >= min_reciters
        yield corpus["root"], corpus["kind"], len(rows), n_reciters, *guard_results


def normalize_manifest_paths(tables, settings):
    for row in tables["manifest_rows"]:
        yield row["row_id"], resolve(row["path"]), to_portable_path(
            resolve(row["path"])
        )


def duplicate_clip_ids(tables, settings):
    groups = group_rows(
        tables["manifest_rows"], lambda row: (row["root"], row["clip_id"])
    )
    for (root, clip_id), rows in groups.items():
        if clip_id is not None and len(rows) > 1:
            paths = {resolve(row["path"]) for row in rows} - {None}
            all_identical = (
                len({repr([row[name] for name in MANIFEST_COLUMNS]) for row in rows})
                == 1
            )
            yield root, clip_id, len(rows), min(r["row_id"] for r in rows), len(
                paths
            ), all_identical


def unlisted_audio_files(tables, settings):
    listed_files = {
        (row["root"], resolve(row["path"])) for row in tables["manifest_rows"]
    }
    manifest_roots = {root for root, _ in listed_files}
    for file in tables["stored_files"]:
        if (
            is_audio_name(file["path"])
            and (file["root"], file["path"]) not in listed_files
        ):
            yield file["path"], file["root"], file["size_bytes"], file[
                "root"
            ] in manifest_roots


def attach_manifest_audio(tables, settings):
    stored = _get_contents_by_path(tables)
    for row in tables["manifest_rows"]:
        path = resolve(row["path"])
        size_and_hash = (
            (len(stored[path]), sha1(stored[path])) if path in stored else (None, None)
        )
        yield row["row_id"], row["root"], row[
            "clip_id"
        ], path, path in stored, *size_and_hash


def refresh_manifests(tables, settings):
    manifests = group_rows_by_root(tables)
    clips_by_root = group_rows(get_stored_chapter_clips(tables), lambda clip: clip.root)
    for root in get_chapter_roots(tables) & manifests.keys():
        existing_rows = {resolve(row["path"]): row for row in reversed(manifests[root])}
        current_clips = {resolve(clip.path): clip for clip in clips_by_root[root]}
        for path in existing_rows.keys() - current_clips.keys() - {None}:
            yield root, path, "delete", None, None, None, None
        for path, clip in current_clips.items():
            row, metadata = existing_rows.get(path), (
                clip.reciter,
                clip.surah,
                clip.sample_rate,
            )
            change = "update" if row else "insert"
            if row and metadata == (row["reciter"], row["surah"], row["sample_rate"]):
                change = (
                    "keep"
                    if is_within_tolerance(row["duration_s"], clip.duration_s)
                    else change
                )
            yield root, path, change, *metadata, clip.duration_s


def write_manifest_csv(tables, settings):
    for root, rows in group_rows_by_root(tables).items():
        for record_no, row in enumerate(
            (r for r in rows if r["sample_rate"] is not None), 1
        ):
            string_fields = (
                row["clip_id"] or None,
                row["path"] or None,
                row["reciter"] or "",
            )
            yield root, record_no, *string_fields, *[
                row[name] for name in MANIFEST_COLUMNS[3:]
            ]


def _parse_records(file: dict) -> tuple[list[str], list[dict | None]]:
    """Return a CSV file's missing columns and its records as dicts (None if the field count is wrong)."""
    header, *lines = parse_csv_lines(file["content"]) or [[]]
    records = [
        dict(reversed(list(zip(header, line)))) if len(line) == len(header) else None
        for line in lines
    ]
    return [name for name in MANIFEST_COLUMNS if name not in header], records


def _is_ascii_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def _parse_int(text: str) -> int:
    digits = text.removesuffix(".0").removeprefix("-")
    if not _is_ascii_digits(digits) or len(digits) > 18:
        raise ValueError(text)
    return int(text.removesuffix(".0"))


def _parse_float(text: str) -> float:
    if set(text) - set("0123456789+-.eE") or not math.isfinite(float(text)):
        raise ValueError(text)
    return float(text)


def _cast_record(record: dict | None) -> tuple | None:
    if record is None:
        return None
    nullable_parsers = dict(
        clip_id=str,
        path=str,
        surah=_parse_int,
        ayah=_parse_int,
        duration_s=_parse_float,
    )
    try:
        values = {
            key: parse(record[key]) if record[key] else None
            for key, parse in nullable_parsers.items()
        }
        values |= {
            "reciter": record["reciter"],
            "sample_rate": _parse_int(record["sample_rate"]),
        }
    except ValueError:
        return None
    return tuple(values[name] for name in MANIFEST_COLUMNS)


def read_manifest_csv(tables, settings):
    for file in tables["manifest_files"]:
        missing_columns, records = _parse_records(file)
        for record_no, record in enumerate([] if missing_columns else records, 1):
            if values := _cast_record(record):
                yield file["csv_path"], record_no, *values


def check_manifest_files(tables, settings):
    for file in tables["manifest_files"]:
        missing_columns, records = _parse_records(file)
        n_invalid = (
            None
            if missing_columns
            else sum(_cast_record(record) is None for record in records)
        )
        outcome = (
            "missing_columns"
            if missing_columns
            else "bad_records" if n_invalid else "ok"
        )
        outcome = outcome if records else "empty"
        yield file["csv_path"], len(records), ",".join(
            missing_columns
        ), n_invalid, outcome


def verify_manifest_files(tables, settings):
    stored = _get_contents_by_path(tables)

    def passes_audit(record: dict | None) -> bool:
        rate = (record or {}).get("sample_rate", "").removesuffix(".0")
        row = _is_ascii_digits(rate) and {
            "path": record.get("path"),
            "sample_rate": int(rate),
        }
        return bool(row) and _audit_row(row, stored)[0] == "ok"

    for file in tables["manifest_files"]:
        records = _parse_records(file)[1]
        failed = [
            record_no
            for record_no, record in enumerate(records, 1)
            if not passes_audit(record)
        ]
        outcome = "failed" if failed else "passed" if records else "empty"
        yield file["csv_path"], len(records), len(failed), min(
            failed, default=None
        ), outcome
