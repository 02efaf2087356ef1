"""Reference models for jobs that read stored files and archives."""

import math
from collections import Counter, namedtuple

from tests.model.basics import (
    MANIFEST_COLUMNS,
    parse_audio,
    group_rows,
    is_audio_name,
    decode_mono_samples,
    has_audio_extension,
    to_portable_path,
    resolve,
    find_matching_runs,
    sha1,
    shuffle_key,
    slug,
    unzip,
)

Clip = namedtuple("Clip", ["root", *MANIFEST_COLUMNS])


def get_chapter_roots(tables) -> set[str]:
    return {
        corpus["root"] for corpus in tables["corpora"] if corpus["kind"] == "chapter"
    }


def get_unpacked_roots(tables) -> set[str]:
    return {
        file["root"]
        for file in tables["stored_files"]
        if has_audio_extension(file["path"])
    }


def group_zips_by_root(tables) -> dict[str, list[dict]]:
    """Group zip archives by root, sorted oldest first."""
    zips = [
        archive
        for archive in tables["landed_archives"]
        if archive["path"].endswith(".zip")
    ]
    return dict(
        group_rows(sorted(zips, key=lambda z: (z["modified_at"], z["path"])), "root")
    )


def _extract_archive_files(archive: dict) -> list[dict]:
    root = archive["root"]
    members = unzip(archive["content"]) or {}
    return [
        {"root": root, "path": f"{root}/{name}", "content": members[name]}
        for name in members
    ]


def _get_audio_files(tables) -> list[dict]:
    return [file for file in tables["stored_files"] if is_audio_name(file["path"])]


def _status(file: dict) -> str:
    if not is_audio_name(file["path"]):
        return "ignored"
    if file["path"].rpartition("/")[0] == file["root"]:
        return "orphan"
    return "clip" if parse_audio(file["content"]) else "undecodable"


def _clips(files) -> list[Clip]:
    clips = []
    for file in files:
        if _status(file) == "clip":
            *_, reciter, name = file["path"].split("/")
            stem, audio = name.rpartition(".")[0], parse_audio(file["content"])
            numbers = [int(run) for run in find_matching_runs(stem, str.isdecimal)]
            surah = numbers[0] if numbers and 1 <= numbers[0] <= 114 else None
            clip_id = (
                f"chapter_{slug(reciter)}_{format(surah, '03') if surah else stem}"
            )
            labels = (
                file["root"],
                clip_id,
                to_portable_path(file["path"]),
                reciter,
                surah,
                None,
            )
            clips.append(Clip(*labels, audio.frames / audio.rate, audio.rate))
    return clips


def get_stored_chapter_clips(tables) -> list[Clip]:
    roots = get_chapter_roots(tables)
    return _clips(file for file in tables["stored_files"] if file["root"] in roots)


def _check_diversity(clips, settings) -> tuple[int, int, str]:
    n_reciters = len({clip.reciter for clip in clips})
    outcome = (
        "ok" if n_reciters >= settings.min_chapter_reciters else "too_few_reciters"
    )
    return len(clips), n_reciters, outcome if clips else "no_decodable_audio"


def _with_outcomes(clips, settings):
    for root_clips in group_rows(clips, lambda clip: clip.root).values():
        outcome = _check_diversity(root_clips, settings)[2]
        yield from ((*clip, outcome) for clip in root_clips)


def ingest_audio_tree(tables, settings):
    return _with_outcomes(get_stored_chapter_clips(tables), settings)


def ingest_archives(tables, settings):
    files = [
        file
        for zips in group_zips_by_root(tables).values()
        for file in _extract_archive_files(zips[-1])
    ]
    return _with_outcomes(_clips(files), settings)


def _sample_audit_records(records: list, settings) -> list[tuple]:
    """Return the (record number, record) pairs sampled for an audit."""
    shuffled = sorted(
        enumerate(records, 1), key=lambda pair: shuffle_key(settings.seed, pair[0])
    )
    return shuffled[: settings.audit_size]


def audit_archive_ingest(tables, settings):
    for root, zips in group_zips_by_root(tables).items():
        clips = sorted(
            _clips(_extract_archive_files(zips[-1])),
            key=lambda clip: clip.path.split("/"),
        )
        sampled = (
            _sample_audit_records(clips, settings)
            if _check_diversity(clips, settings)[2] == "ok"
            else []
        )
        outcome = (
            "ok" if all(clip.duration_s for _, clip in sampled) else "audit_failed"
        )
        for sample_rank, (record_no, clip) in enumerate(sampled, 1):
            yield root, sample_rank, record_no, clip.path, (
                "ok" if clip.duration_s else "empty"
            ), outcome


def adopt_folders(tables, settings):
    audio_by_path = {
        file["path"]: parse_audio(file["content"]) for file in tables["stored_files"]
    }
    manifest_by_root = group_rows(
        sorted(tables["manifest_rows"], key=lambda row: row["row_id"]), "root"
    )
    sorted_clips = sorted(
        get_stored_chapter_clips(tables), key=lambda clip: clip.path.split("/")
    )
    clips_by_root = group_rows(sorted_clips, lambda clip: clip.root)
    required_rows = {
        "verse": settings.target_clips,
        "chapter": settings.complete_chapter_rows,
    }

    def fails_audit(record: dict) -> bool:
        audio = audio_by_path.get(resolve(record["path"]))
        return not (audio and audio.frames and audio.rate == record["sample_rate"])

    for corpus in tables["corpora"]:
        root = corpus["root"]
        if len(manifest_by_root[root]) >= required_rows[corpus["kind"]]:
            action, records = "audit_only", manifest_by_root[root]
        elif _check_diversity(clips_by_root[root], settings)[2] == "ok":
            action, records = "rebuilt", [
                clip._asdict() for clip in clips_by_root[root]
            ]
        else:
            yield root, "unfinished", len(manifest_by_root[root]), None
            continue
        yield root, action, len(records), sum(
            fails_audit(row) for _, row in _sample_audit_records(records, settings)
        )


def resume_archive_ingest(tables, settings):
    zips_by_root = group_zips_by_root(tables)
    unpacked_roots = get_unpacked_roots(tables)
    manifest_by_root = group_rows(tables["manifest_rows"], "root")
    files_by_root = group_rows(tables["stored_files"], "root")
    for root in get_chapter_roots(tables):
        if len(manifest_by_root[root]) >= settings.complete_chapter_rows:
            reciters = {row["reciter"] for row in manifest_by_root[root]} - {None}
            yield root, "audit_only", len(manifest_by_root[root]), len(reciters), False
            continue
        if root not in zips_by_root:
            action, files = "no_zip", []
        elif root in unpacked_roots:
            action, files = "reuse_tree", files_by_root[root]
        else:
            action = (
                "bad_archive"
                if unzip(zips_by_root[root][-1]["content"]) is None
                else "extract"
            )
            files = _extract_archive_files(zips_by_root[root][-1])
        n_clips, n_reciters, outcome = _check_diversity(_clips(files), settings)
        yield root, action, n_clips, n_reciters, outcome == "ok"


def finish_extraction(tables, settings):
    content_by_path = {file["path"]: file["content"] for file in tables["stored_files"]}
    for root, zips in group_zips_by_root(tables).items():
        for file in _extract_archive_files(zips[-1]):
            state_by_content = {None: "absent", file["content"]: "present"}
            state = state_by_content.get(content_by_path.get(file["path"]), "differs")
            yield root, file["path"], len(file["content"]), state


def pending_archives(tables, settings):
    zips_by_root = group_zips_by_root(tables)
    unpacked_roots = get_unpacked_roots(tables)
    for root in get_chapter_roots(tables):
        zips = zips_by_root.get(root, [])
        has_audio = root in unpacked_roots
        latest_path = zips[-1]["path"] if zips else None
        yield root, latest_path, len(zips), has_audio, bool(zips) and not has_audio


def explode_archives(tables, settings):
    for archive in tables["landed_archives"]:
        members = unzip(archive["content"])
        if members is None:
            yield archive["path"], "", None, None, "damaged"
        for name, data in (members or {}).items():
            yield archive["path"], name, len(data), sha1(data), "ok"


def archive_version_diff(tables, settings):
    for root, zips in group_zips_by_root(tables).items():
        valid_versions = [
            files for z in zips if (files := unzip(z["content"])) is not None
        ]
        old, new = valid_versions[-2:] if len(valid_versions) > 1 else ({}, {})
        for name in old.keys() - new.keys():
            yield root, name, "removed", len(old[name]), None
        for name, data in new.items():
            if name not in old:
                yield root, name, "added", None, len(data)
            elif old[name] != data:
                yield root, name, "changed", len(old[name]), len(data)


def list_audio_files(tables, settings):
    for root, files in group_rows(_get_audio_files(tables), "root").items():
        for position, file in enumerate(
            sorted(files, key=lambda f: f["path"].split("/")), 1
        ):
            path, size = file["path"], file["size_bytes"]
            yield path, root, path[len(root) + 1 :], path.split(".")[
                -1
            ].lower(), size, position


def probe_audio(tables, settings):
    for file in _get_audio_files(tables):
        if audio := parse_audio(file["content"]):
            yield file["path"], "ok", *audio[:4], audio.frames / audio.rate
        else:
            yield file["path"], "undecodable", None, None, None, None, None


def decode_wav_audio(tables, settings):
    for file in tables["stored_files"]:
        if (audio := parse_audio(file["content"])) and audio.format == "wav":
            samples = decode_mono_samples(audio)
            peak = max(map(abs, samples), default=None)
            yield file["path"], audio.rate, audio.channels, len(samples), peak, samples


def decode_wav_segments(tables, settings):
    segment_frames = settings.segment_frames
    for path, rate, _, n_frames, peak, samples in decode_wav_audio(tables, settings):
        for start in range(0, n_frames or 1, segment_frames):
            yield path, start, rate, n_frames, peak, samples[
                start : start + segment_frames
            ]


def get_packed_files(tables) -> dict[str, bytes]:
    zips_outermost_first = sorted(
        group_zips_by_root(tables).items(), key=lambda item: len(item[0])
    )
    extracted_files = [
        file
        for _, zips in zips_outermost_first
        for file in _extract_archive_files(zips[-1])
    ]
    return {
        file["path"]: file["content"]
        for file in tables["stored_files"] + extracted_files
    }


def pack_corpus_store(tables, settings):
    manifest_by_path = group_rows(
        tables["manifest_rows"], lambda row: resolve(row["path"])
    )
    for path, content in get_packed_files(tables).items():
        audio = parse_audio(content)
        n_chunks = math.ceil(len(content) / settings.chunk_bytes) or 1
        rate, frames = (audio.rate, audio.frames) if audio else (None, None)
        valid_rows = [
            row
            for row in manifest_by_path[path]
            if frames and row["sample_rate"] == rate
        ]
        counts = len(manifest_by_path[path]), len(valid_rows)
        yield path, n_chunks, len(content), sha1(content), rate, frames, *counts


def audit_file_table(tables, settings):
    for file in tables["stored_files"]:
        declared_size = file["size_bytes"]
        actual_size = len(file["content"])
        yield file["path"], declared_size, actual_size, (
            "ok" if declared_size == actual_size else "size_mismatch"
        )


def restore_corpus_folders(tables, settings):
    for file in tables["stored_files"]:
        yield file["root"], file["path"], len(file["content"]), "ok"


def audio_format_profile(tables, settings):
    unreadable_key = ("unreadable", 0, 0)
    files_by_format = group_rows(
        _get_audio_files(tables),
        lambda f: (parse_audio(f["content"]) or unreadable_key)[:3],
    )
    for (audio_format, rate, channels), files in files_by_format.items():
        readable_files = files if rate else []
        seconds = math.fsum(
            parse_audio(file["content"]).frames / rate for file in readable_files
        )
        n_wrong_extension = sum(
            not file["path"].lower().endswith("." + audio_format)
            for file in readable_files
        )
        roots = {file["root"] for file in files}
        total_bytes = sum(file["size_bytes"] for file in files)
        yield audio_format, rate, channels, len(files), len(
            roots
        ), total_bytes, seconds, n_wrong_extension


def tree_ingest_summary(tables, settings):
    files_by_root = group_rows(tables["stored_files"], "root")
    for root in get_chapter_roots(tables):
        status_counts = Counter(map(_status, files_by_root[root]))
        skipped_counts = (
            status_counts["ignored"],
            status_counts["orphan"],
            status_counts["undecodable"],
        )
        yield root, *skipped_counts, *_check_diversity(
            _clips(files_by_root[root]), settings
        )


def chapter_coverage(tables, settings):
    for root, root_clips in group_rows(
        get_stored_chapter_clips(tables), lambda clip: clip.root
    ).items():
        known_surahs = {clip.surah for clip in root_clips} - {None}
        for reciter, clips in group_rows(root_clips, lambda clip: clip.reciter).items():
            surahs = [clip.surah for clip in clips]
            reciter_surahs = set(surahs) - {None}
            yield root, reciter, len(clips), surahs.count(None), len(
                reciter_surahs
            ), sorted(known_surahs - reciter_surahs)


def stream_archive_manifests(tables, settings):
    for root, (*_, latest_zip) in group_zips_by_root(tables).items():
        if unzip(latest_zip["content"]) is None:
            yield root, latest_zip["path"], 0, 0, "bad_archive"
        else:
            yield root, latest_zip["path"], *_check_diversity(
                _clips(_extract_archive_files(latest_zip)), settings
            )


def stream_tree_manifest(tables, settings):
    return get_stored_chapter_clips(tables)
