"""Data quality checks that a corpus must pass before publishing: minimum clip and reciter counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.settings import Settings

OK = "ok"
STREAM_EXHAUSTED = "stream_exhausted"
NO_DECODABLE_AUDIO = "no_decodable_audio"
TOO_FEW_RECITERS = "too_few_reciters"
BAD_ARCHIVE = "bad_archive"
UNWRITABLE = "unwritable"

_ERROR_MESSAGES = {
    STREAM_EXHAUSTED: "stream exhausted before the target number of clips was reached",
    NO_DECODABLE_AUDIO: "no decodable audio was found",
    TOO_FEW_RECITERS: "too few distinct reciters",
    BAD_ARCHIVE: "the archive is damaged, or uses one name for a file and a folder",
    UNWRITABLE: "the root cannot be written to",
}


class GuardError(RuntimeError):
    """Raised when a corpus is too small, has too few reciters or has no usable archive."""


@dataclass(frozen=True)
class GuardResult:
    outcome: str
    n_clips: int = 0
    n_reciters: int = 0

    @property
    def passed(self) -> bool:
        return self.outcome == OK

    @property
    def complaint(self) -> str:
        return f"{_ERROR_MESSAGES[self.outcome]} ({self.n_clips} clips, {self.n_reciters} reciters)"

    def require(self) -> None:
        """Raise ``GuardError`` if the corpus failed a check."""
        if not self.passed:
            raise GuardError(self.complaint)


def check_verse_corpus(
    clips_df: DataFrame, min_clips: int, min_reciters: int
) -> GuardResult:
    """Check a verse corpus's clip count, then its number of distinct reciter slugs."""
    n_clips, n_reciters = clips_df.agg(F.count("*"), F.count_distinct("slug")).first()
    if n_clips < min_clips:
        return GuardResult(STREAM_EXHAUSTED, n_clips, n_reciters)
    return GuardResult(
        TOO_FEW_RECITERS if n_reciters < min_reciters else OK, n_clips, n_reciters
    )


def count_clips_and_reciters(clips_df: DataFrame) -> DataFrame:
    """Return ``n_clips`` and ``n_reciters`` per root, counting distinct reciters by exact name."""
    return clips_df.groupBy("root").agg(
        F.count("*").alias("n_clips"), F.count_distinct("reciter").alias("n_reciters")
    )


def chapter_outcome(settings: Settings) -> Column:
    """Return the check outcome for a chapter corpus from its ``n_clips`` and ``n_reciters``."""
    return (
        F.when(F.col("n_clips") == 0, NO_DECODABLE_AUDIO)
        .when(F.col("n_reciters") < settings.min_chapter_reciters, TOO_FEW_RECITERS)
        .otherwise(OK)
    )
