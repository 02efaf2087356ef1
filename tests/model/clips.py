"""Reference models for jobs that read the clip table."""

import io
import math
import struct
import wave
from collections import Counter
from types import SimpleNamespace

from tests.model.basics import (
    parse_audio,
    is_within_tolerance,
    group_rows,
    sha1,
    shuffle_key,
    slug,
)
from tests.model.files import get_stored_chapter_clips


def _fingerprint(samples: list[float]) -> str:
    return sha1(b"".join(struct.pack("<f", sample) for sample in samples[:1024]))[:12]


def _build_clip(row: dict, settings) -> SimpleNamespace:
    audio = row["audio"] or {}
    clip = SimpleNamespace(**row)
    clip.name, clip.slug = row["reciter"] or "", slug(row["reciter"])
    clip.source, clip.rate = audio.get("path") or "", audio.get("sampling_rate") or 0
    clip.samples = audio.get("array") or []
    clip.seconds = 0.0 if row["duration"] is None else row["duration"]
    clip.status = "ok" if clip.samples else "empty"
    if clip.rate != settings.sample_rate:
        clip.status = "wrong_rate"
    digits = clip.source.split("/")[-1][:6]
    clip.surah = clip.ayah = None
    if len(digits) == 6 and digits.isdecimal():
        if 1 <= int(digits[:3]) <= 114 and 1 <= int(digits[3:]) <= 286:
            clip.surah, clip.ayah = int(digits[:3]), int(digits[3:])
    if clip.surah:
        label = f"{clip.surah:03}_{clip.ayah:03}"
        stem = f"{clip.surah:03}{clip.ayah:03}"
    else:
        label = stem = "unparsed_" + _fingerprint(clip.samples)
    clip.path = f"{settings.verse_dir}/{clip.slug}/{stem}.wav"
    clip.row = (clip.seq, f"verse_{clip.slug}_{label}", clip.path, clip.name)
    clip.row += (clip.surah, clip.ayah, clip.seconds, clip.rate)
    return clip


def _get_all_clips(tables, settings) -> list:
    return sorted(
        (_build_clip(row, settings) for row in tables["clip_examples"]),
        key=lambda c: c.seq,
    )


def _get_split_clips(tables, settings) -> list:
    return [
        clip
        for clip in _get_all_clips(tables, settings)
        if clip.split == settings.split
    ]


def get_valid_clips(tables, settings) -> list:
    return [clip for clip in _get_split_clips(tables, settings) if clip.status == "ok"]


def _shuffle_clips(clips, settings) -> list:
    if not settings.shuffle:
        return clips
    return sorted(clips, key=lambda clip: shuffle_key(settings.seed, clip.seq))


def _sort_by_arrival(clips) -> list:
    return sorted(clips, key=lambda clip: (clip.landed_at, clip.seq))


def _apply_quota(clips, cap, target=math.inf) -> list:
    """Return the clips accepted under the per-reciter cap and overall target, in input order.

    Records each clip's outcome in ``clip.fate``.
    """
    accepted, counts_by_slug = [], Counter()
    for clip in clips:
        if len(accepted) >= target:
            clip.fate = "not_reached"
        elif counts_by_slug[clip.slug] >= cap:
            clip.fate = "over_cap"
        else:
            clip.fate = clip.status
        if clip.fate == "ok":
            accepted.append(clip)
            counts_by_slug[clip.slug] += 1
            clip.position, clip.rank = len(accepted), counts_by_slug[clip.slug]
    return accepted


def _subset(tables, settings) -> list:
    clips = _shuffle_clips(get_valid_clips(tables, settings), settings)
    return _apply_quota(clips, settings.per_reciter_cap, settings.target_clips)


def _get_outcome(clips, settings) -> str:
    if len(clips) < settings.target_clips:
        return "stream_exhausted"
    is_diverse = len({clip.slug for clip in clips}) >= settings.min_verse_reciters
    return "ok" if is_diverse else "too_few_reciters"


def _group_by_slug(clips):
    return group_rows(clips, lambda clip: clip.slug).items()


def _group_by_path(clips):
    return group_rows(clips, lambda clip: clip.path).items()


def _flag_stored_clips(clips) -> list:
    return [
        (*clip.row, clip is path_clips[0])
        for _, path_clips in _group_by_path(clips)
        for clip in path_clips
    ]


def _count_samples(clips) -> int:
    return sum(len(clip.samples) for clip in clips)


def _to_pcm16(sample: float) -> int:
    return max(-32768, min(32767, round(sample * 32768)))


def encode_wav(samples: list[float], rate: int = 16000) -> bytes:
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((1, 2, rate, len(samples), "NONE", ""))
        writer.writeframes(struct.pack(f"<{len(samples)}h", *map(_to_pcm16, samples)))
    return buffer.getvalue()


def ingest_clip_table(tables, settings):
    clips = _subset(tables, settings)
    outcome = _get_outcome(clips, settings)
    return [(*clip.row, outcome) for clip in clips]


def grow_clip_subset(tables, settings, first_target=1500):
    return [
        (
            clip.seq,
            clip.position,
            path,
            1 if path_clips[0].position <= first_target else 2,
        )
        for path, path_clips in _group_by_path(_subset(tables, settings))
        for clip in path_clips
    ]


def ingest_all_clips(tables, settings):
    return _flag_stored_clips(get_valid_clips(tables, settings))


def ingest_shards(tables, settings):
    position, seen_paths = 0, set()
    for shard, shard_clips in sorted(
        group_rows(_get_split_clips(tables, settings), lambda clip: clip.shard).items()
    ):
        for row_no, clip in enumerate(shard_clips, 1):
            if clip.status == "ok":
                position += 1
                labels = clip.slug, clip.surah, clip.ayah, clip.path
                yield shard, row_no, position, *labels, clip.path not in seen_paths
                seen_paths.add(clip.path)


def resume_clip_ingest(tables, settings):
    content_by_path = {file["path"]: file["content"] for file in tables["stored_files"]}
    for path, path_clips in _group_by_path(get_valid_clips(tables, settings)):
        content = content_by_path.get(f"{settings.base_dir}/{path}")
        if content is None:
            yield path, len(path_clips), path_clips[0].seq, "written", len(
                path_clips[0].samples
            )
        else:
            audio = parse_audio(content)
            yield path, len(path_clips), path_clips[
                0
            ].seq, "kept", audio and audio.frames


def encode_pcm16(tables, settings):
    for clip in get_valid_clips(tables, settings):
        content = encode_wav(clip.samples, clip.rate)
        yield clip.seq, clip.slug, len(content), sha1(content)


def seeded_shuffle(tables, settings):
    clips = sorted(
        _get_split_clips(tables, settings),
        key=lambda clip: shuffle_key(settings.seed, clip.seq),
    )
    return [
        (clip.seq, position, clip.shard, clip.reciter)
        for position, clip in enumerate(clips, 1)
    ]


def cap_per_reciter(tables, settings):
    clips = _apply_quota(_get_split_clips(tables, settings), settings.per_reciter_cap)
    return [
        (clip.seq, clip.slug, clip.rank, clip.name, len(clip.samples)) for clip in clips
    ]


def select_large_subset(tables, settings):
    valid_clips = _shuffle_clips(get_valid_clips(tables, settings), settings)
    clips = _apply_quota(valid_clips, settings.per_reciter_cap, len(valid_clips) // 2)
    return [(clip.seq, clip.slug, clip.position, clip.rank) for clip in clips]


def clip_ingest_summary(tables, settings):
    clips = _shuffle_clips(_get_split_clips(tables, settings), settings)
    _apply_quota(clips, settings.per_reciter_cap, settings.target_clips)
    for reciter_slug, reciter_clips in _group_by_slug(clips):
        outcome_counts = Counter(clip.fate for clip in reciter_clips)
        yield reciter_slug, *[
            outcome_counts[outcome]
            for outcome in ("ok", "over_cap", "wrong_rate", "empty", "not_reached")
        ]


def ingest_progress(tables, settings, every=200):
    clips = _get_split_clips(tables, settings)
    seen_slugs = set()
    n_accepted = len(_apply_quota(clips, settings.per_reciter_cap))
    for n_read, clip in enumerate(clips, 1):
        if clip.fate == "ok":
            seen_slugs.add(clip.slug)
            if clip.position % every == 0 or clip.position == n_accepted:
                yield clip.position, clip.seq, n_read, len(seen_slugs)


def validate_clips(tables, settings):
    for c in _get_all_clips(tables, settings):
        input_fields = (
            c.seq,
            c.split,
            c.name,
            c.source,
            c.rate,
            len(c.samples),
            c.seconds,
        )
        yield *input_fields, c.surah, c.ayah, c.status


def clip_shard_profile(tables, settings):
    for shard, clips in group_rows(
        _get_split_clips(tables, settings), lambda clip: clip.shard
    ).items():
        valid_clips = [clip for clip in clips if clip.status == "ok"]
        reciter_counts = Counter(sorted(clip.name for clip in clips))
        top_reciter = reciter_counts.most_common(1)[0]
        yield shard, len(clips), clips[0].seq, len(valid_clips), _count_samples(
            valid_clips
        ), len(reciter_counts), *top_reciter


def reciter_slugs(tables, settings):
    for reciter_slug, clips in _group_by_slug(_get_all_clips(tables, settings)):
        spelling_counts = Counter(clip.name for clip in clips)
        for spelling, count in spelling_counts.items():
            yield spelling, reciter_slug, count, len(spelling_counts), len(clips)


def shadowed_clips(tables, settings):
    for path, (first, *duplicates) in _group_by_path(get_valid_clips(tables, settings)):
        yield from (
            (clip.seq, path, first.seq, clip.samples == first.samples)
            for clip in duplicates
        )


def fingerprint_collisions(tables, settings):
    non_empty_clips = [
        clip for clip in _get_all_clips(tables, settings) if clip.samples
    ]
    for fingerprint, clips in group_rows(
        non_empty_clips, lambda clip: _fingerprint(clip.samples)
    ).items():
        if len(clips) > 1:
            yield fingerprint, len(clips), clips[0].seq, len(
                {tuple(clip.samples) for clip in clips}
            )


def clip_duration_check(tables, settings):
    for reciter_slug, clips in _group_by_slug(get_valid_clips(tables, settings)):
        with_duration = [clip for clip in clips if 0 < clip.seconds < math.inf]
        mismatched = [
            c
            for c in with_duration
            if not is_within_tolerance(c.seconds, len(c.samples) / c.rate)
        ]
        total_durations = (
            math.fsum(c.seconds for c in with_duration),
            _count_samples(clips) / settings.sample_rate,
        )
        yield reciter_slug, len(clips), len(clips) - len(with_duration), len(
            mismatched
        ), *total_durations


def pcm_round_trip(tables, settings):
    for reciter_slug, clips in _group_by_slug(get_valid_clips(tables, settings)):
        clipped_counts = [
            sum(_to_pcm16(x) != round(x * 32768) for x in clip.samples)
            for clip in clips
        ]
        max_error = max(
            abs(x - _to_pcm16(x) / 32768) for clip in clips for x in clip.samples
        )
        yield reciter_slug, len(clips), _count_samples(clips), sum(clipped_counts), sum(
            map(bool, clipped_counts)
        ), max_error


def verse_coverage(tables, settings):
    labeled_clips = [clip for clip in get_valid_clips(tables, settings) if clip.surah]
    for surah, surah_clips in group_rows(
        labeled_clips, lambda clip: clip.surah
    ).items():
        known_ayahs = {clip.ayah for clip in surah_clips}
        for reciter_slug, clips in _group_by_slug(surah_clips):
            reciter_ayahs = {clip.ayah for clip in clips}
            missing = known_ayahs - reciter_ayahs
            yield reciter_slug, surah, len(clips), len(reciter_ayahs), len(
                missing
            ), min(missing, default=None)


def reciter_catalog(tables, settings):
    verses_by_slug = group_rows(
        get_valid_clips(tables, settings), lambda clip: clip.slug
    )
    chapters_by_slug = group_rows(
        get_stored_chapter_clips(tables), lambda clip: slug(clip.reciter)
    )
    for reciter_slug in {*verses_by_slug, *chapters_by_slug}:
        verse_clips, chapter_clips = (
            verses_by_slug[reciter_slug],
            chapters_by_slug[reciter_slug],
        )
        chapter_seconds = math.fsum(c.duration_s for c in chapter_clips)
        roots = {clip.root for clip in chapter_clips}
        verse_seconds = _count_samples(verse_clips) / settings.sample_rate
        yield reciter_slug, len(verse_clips), verse_seconds, len(
            chapter_clips
        ), chapter_seconds, len(roots)


def stream_ingest_clips(tables, settings):
    return _flag_stored_clips(_sort_by_arrival(get_valid_clips(tables, settings)))


def stream_cap_per_reciter(tables, settings):
    clips = _apply_quota(
        _sort_by_arrival(_get_split_clips(tables, settings)), settings.per_reciter_cap
    )
    return [(clip.seq, clip.slug, clip.rank, clip.shard) for clip in clips]


def stream_take_target(tables, settings):
    sorted_clips = _sort_by_arrival(_get_split_clips(tables, settings))
    clips = _apply_quota(sorted_clips, settings.per_reciter_cap, settings.target_clips)
    outcome = _get_outcome(clips, settings)
    return [(clip.seq, clip.slug, clip.position, outcome) for clip in clips]


def stream_balanced_subset(tables, settings):
    return [
        (clip.seq, clip.slug, clip.position, clip.name)
        for clip in _subset(tables, settings)
    ]


def stream_ingest_counters(tables, settings):
    clips_by_day = group_rows(
        _get_split_clips(tables, settings),
        lambda clip: clip.landed_at.date().isoformat(),
    )
    for day, clips in clips_by_day.items():
        by_status = group_rows(clips, lambda clip: clip.status)
        counts = [len(by_status[status]) for status in ("ok", "wrong_rate", "empty")]
        yield day, *counts, _count_samples(by_status["ok"]), len(
            {c.slug for c in by_status["ok"]}
        )


def exact_diversity(tables, settings) -> dict[str, tuple[int, int, int]]:
    valid_clips = [
        clip for clip in _get_all_clips(tables, settings) if clip.status == "ok"
    ]
    return {
        split: (
            len(clips),
            len({c.slug for c in clips}),
            len({c.path for c in clips if c.surah}),
        )
        for split, clips in group_rows(valid_clips, lambda clip: clip.split).items()
    }


def sorted_durations(tables, settings) -> dict[str, list[float]]:
    with_duration = [
        clip for clip in _get_all_clips(tables, settings) if 0 < clip.seconds < math.inf
    ]
    return {
        reciter_slug: sorted(clip.seconds for clip in clips)
        for reciter_slug, clips in _group_by_slug(with_duration)
    }
