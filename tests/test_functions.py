"""Test column expressions against known cases and Python references on generated text."""

import sys
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from clipyard.functions import csv_text, labels, paths, times
from clipyard.functions.text import normalize_digits, slugify
from tests.model import basics


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_expression_results(
    spark, expression, cases: dict, data_type="string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def generate_random_texts(tokens: list[str]) -> list[str]:
    rng = Random(5)
    return ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(8000)]


def test_slugify_known_names(spark):
    cases = {
        "Mara Lindo Quell": "mara_lindo_quell",
        "OrinTavesh": "orintavesh",
        "ilo-benar al-veshi": "ilo_benar_al_veshi",
        "already_a_slug": "already_a_slug",
        " _Zoë  Vex_ ": "zoe_vex",
        "Straße": "strae",
        "a–b": "ab",
        "ﬁ²\nⅣ\uffffﬂ": "fi2_ivfl",
        "قارئ": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert_expression_results(spark, slugify, cases)


def test_slugify_matches_nfkd_for_every_character(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    names = [
        "x".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert evaluate_expression(spark, slugify, names) == [
        basics.slug(name) for name in names
    ]


def test_normalize_digits_handles_every_script(spark):
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    assert_expression_results(
        spark,
        normalize_digits,
        {digits + "²": "".join(str(int(d)) for d in digits) + "²"},
    )


def test_parses_verse_numbers_from_paths(spark):
    cases = {
        "Reader/001005.mp3": [1, 5],
        "114286.wav": [114, 286],
        "0010059.mp3": [1, 5],
    }
    cases |= {"a/۰۰۲۰۰۷": [2, 7], "001001/002002.mp3": [2, 2]}
    invalid_paths = [
        "",
        "name.wav",
        "12345.mp3",
        "999999.mp3",
        "000001.mp3",
        "001000.mp3",
        "001287",
    ]
    cases |= dict.fromkeys(
        [*invalid_paths, " 001001.mp3", "001001/x.mp3"], [None, None]
    )
    assert_expression_results(
        spark,
        lambda p: F.array(
            *labels.parse_verse_code(labels.extract_verse_code(p)).values()
        ),
        cases,
    )


def test_extracts_chapter_numbers_from_paths(spark):
    cases = {
        "R/001.mp3": 1,
        "R/114.wav": 114,
        "R 5/track_12_v3.mp3": 12,
        "R/٠٣٦.mp3": 36,
    }
    invalid_stems = ["notes", "200", "000", "115", "001005", "200_12", "9" * 25]
    assert_expression_results(
        spark,
        labels.extract_chapter_number,
        cases | {f"R/{stem}.mp3": None for stem in invalid_stems},
    )


def test_extracts_parent_name_and_stem(spark):
    assert_expression_results(
        spark,
        paths.parent_name,
        {"/a/B C/1.mp3": "B C", "a/1": "a", "/1": "", "1.mp3": ""},
    )
    assert_expression_results(
        spark,
        paths.stem,
        {"a.b/c.d.e": "c.d", "a/.wav": ".wav", "a/b": "b", "a/b\n.wav": "b\n"},
    )


def test_detects_audio_file_names(spark):
    cases = {
        "R/1.mp3": [True, True],
        "_R/.x/2.WaV": [True, True],
        "R/.1.ogg": [True, False],
    }
    non_audio_paths = [
        "R/.wav",
        "R/wav",
        "R.wav/x",
        "R/1.mp3.bak",
        "R/1.wav\n",
        "R/manifest.csv",
    ]
    cases |= dict.fromkeys(non_audio_paths, [False, False])
    assert_expression_results(
        spark,
        lambda p: F.array(paths.has_audio_extension(p), paths.is_audio_file(p)),
        cases,
    )


@pytest.mark.parametrize("base", ["/srv/lab", "/"])
def test_resolve_path_matches_posixpath_and_round_trips_portable_paths(spark, base):
    raw_paths = generate_random_texts(
        ["/", "/", ".", "..", "a", "\\", " ", "\n", "/srv/lab", "2"]
    )

    def resolve_and_round_trip(path):
        resolved = paths.resolve_path(path, base)
        return F.array(
            resolved, paths.resolve_path(paths.to_portable_path(resolved, base), base)
        )

    assert_expression_results(
        spark,
        resolve_and_round_trip,
        {path: [basics.resolve(path, base)] * 2 for path in raw_paths},
    )


def test_csv_splitting_matches_csv_module(spark):
    texts = generate_random_texts(
        ['"', '"', ",", "\n", "\r\n", "\r", "a", "\\", " ", "\ufeff"]
    )

    def parse_fields(line):
        return F.transform(csv_text.split_raw_fields(line), csv_text.unquote)

    expected = {text: basics.parse_csv_lines(text) for text in texts}
    assert_expression_results(
        spark,
        lambda text: F.transform(csv_text.split_lines(text), parse_fields),
        expected,
    )


def test_formats_timestamps_in_utc_across_dst_transition(spark):
    timestamps = [
        datetime(2025, 4, 5, hour, 59, 59, 999_999, UTC) for hour in (12, 13, 14, 23)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC))
    assert_expression_results(
        spark,
        times.format_utc_timestamp,
        {t: f"{t:%Y-%m-%dT%H:%M:%SZ}" for t in timestamps},
        "timestamp",
    )
    assert_expression_results(
        spark,
        times.format_utc_date,
        {t: f"{t:%Y-%m-%d}" for t in timestamps},
        "timestamp",
    )
