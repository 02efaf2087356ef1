"""Job parameters that control corpus contents and the quality thresholds for publishing."""

import posixpath
from dataclasses import dataclass, field

VERSE = "verse"
CHAPTER = "chapter"


def _setting_field(default, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Each field is also a command-line option."""

    base_dir: str = _setting_field(
        "/srv/lab", "working directory that relative paths start from"
    )
    verse_dir: str = _setting_field(
        "data/raw/verses", "root of the corpus made from the clip table"
    )
    chapter_dir: str = _setting_field(
        "data/raw/chapters", "root of a chapter run that names none"
    )
    verse_prefix: str = _setting_field(VERSE, "start of every verse clip id")
    chapter_prefix: str = _setting_field(CHAPTER, "start of every chapter clip id")
    split: str = _setting_field("train", "split of the clip table to ingest")
    sample_rate: int = _setting_field(
        16_000, "rate in Hz a verse clip must have; none is resampled"
    )
    target_clips: int = _setting_field(3_000, "size of a balanced subset")
    per_reciter_cap: int = _setting_field(
        350, "most clips that one reciter may have in a subset"
    )
    shuffle: bool = _setting_field(
        True, "draw subsets in seeded random order, not in source order"
    )
    seed: int = _setting_field(42, "seed of the random order and of audit samples")
    audit_size: int = _setting_field(10, "rows of each manifest that an audit decodes")
    check_blocks: bool = _setting_field(
        False, "manifest audits also look inside compressed files"
    )
    min_verse_reciters: int = _setting_field(
        8, "distinct reciter slugs a verse corpus needs"
    )
    min_chapter_reciters: int = _setting_field(
        25, "distinct reciter names a chapter corpus needs"
    )
    complete_chapter_rows: int = _setting_field(
        1_000, "rows that make a chapter manifest complete"
    )
    manifest_part_rows: int = _setting_field(
        1_000_000, "records in each part file of a manifest"
    )
    chunk_bytes: int = _setting_field(
        65_536, "bytes of a file in each row of a written table"
    )
    segment_frames: int = _setting_field(
        1_024, "samples in each row of a recording decoded in segments"
    )

    def __post_init__(self) -> None:
        if min(self.chunk_bytes, self.segment_frames) < 1:
            raise ValueError("chunk_bytes and segment_frames must be at least 1")

    def absolute(self, path: str) -> str:
        """Resolve ``path`` against ``base_dir``, normalizing ``.``, ``..`` and empty segments."""
        return posixpath.normpath("/" + posixpath.join(self.base_dir, path).lstrip("/"))

    @property
    def verse_root(self) -> str:
        return self.absolute(self.verse_dir)

    @property
    def chapter_root(self) -> str:
        return self.absolute(self.chapter_dir)


DEFAULTS = Settings()
