"""Column expressions for POSIX path strings. None of them access a file system."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Container formats supported for the recordings of a chapter corpus.
AUDIO_EXTENSIONS = ("mp3", "wav", "m4a", "flac", "ogg")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_name(path: Column) -> Column:
    """Return the name of the parent directory, or an empty string if ``path`` has none."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(path.contains("/"), parent).otherwise("")


def stem(path: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name(path), r"(?s)(?<=.)\.[^.]+\z", "")


def extension(path: Column) -> Column:
    """Return the lowercased text after the last dot of the file name."""
    return F.lower(F.substring_index(file_name(path), ".", -1))


def has_audio_extension(path: Column) -> Column:
    """Check for a non-empty stem and an audio extension. Hidden files also match."""
    has_stem = F.length(file_name(path)) > F.length(extension(path)) + 1
    return extension(path).isin(*AUDIO_EXTENSIONS) & has_stem


def is_audio_file(path: Column) -> Column:
    """Check that a file is eligible for a manifest: it has an audio extension and is not hidden."""
    return has_audio_extension(path) & ~file_name(path).startswith(".")


def strip_root(path: Column, root: Column) -> Column:
    """Remove the leading ``root`` and slash from a path, which must be under ``root``."""
    return F.substr(path, F.length(root) + 2)


def path_sort_key(path: Column) -> Column:
    """Return a sort key that compares path components, so ``A/1`` sorts before ``A B/1``."""
    return F.split(path, "/")


def to_absolute_path(path: Column, base_dir: str) -> Column:
    """Prefix a relative path with ``base_dir``, leaving an absolute path unchanged."""
    joined_path = F.concat(F.lit(base_dir.rstrip("/") + "/"), path)
    return F.when(path.startswith("/"), path).otherwise(joined_path)


def resolve_path(path: Column, base_dir: str) -> Column:
    """Return the normalized absolute path, with no ``.``, ``..``, empty part or trailing slash."""

    def apply_component(acc: Column, part: Column) -> Column:
        return (
            F.when(part.isin("", "."), acc)
            .when(part == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), part))
        )

    abs_path = to_absolute_path(path, base_dir)
    normalized = F.aggregate(F.split(abs_path, "/"), F.lit(""), apply_component)
    is_normalized = ~(
        abs_path.contains("//") | abs_path.contains("/.") | abs_path.endswith("/")
    )
    return F.when(is_normalized, abs_path).otherwise(
        F.regexp_replace(normalized, r"\A\z", "/")
    )


def to_portable_path(absolute_path: Column, base_dir: str) -> Column:
    """Make a resolved path under ``base_dir`` relative to it, so that corpora can be relocated."""
    prefix = base_dir.rstrip("/") + "/"
    return (
        F.when(absolute_path == (prefix[:-1] or "/"), ".")
        .when(
            absolute_path.startswith(prefix),
            F.substr(absolute_path, F.lit(len(prefix) + 1)),
        )
        .otherwise(absolute_path)
    )
