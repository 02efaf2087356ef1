"""Small synthetic input tables of mostly edge cases, skewed so one key has a third of the rows."""

import math
from datetime import timedelta
from itertools import count, product
from random import Random

from clipyard import Settings
from tests import builders as make
from tests.builders import (
    START,
    make_corpus_row,
    make_example_row,
    make_file_row,
    files,
    make_manifest_row,
    make_wav,
    make_zip,
)

# Limits are low enough for every quota, target and guard to take effect on this small dataset.
SMALL_SETTINGS = Settings(
    target_clips=25,
    per_reciter_cap=6,
    seed=7,
    audit_size=4,
    min_verse_reciters=3,
    min_chapter_reciters=3,
    complete_chapter_rows=30,
    chunk_bytes=20,
    segment_frames=3,
)

RAW_DIR = "/srv/lab/data/raw"
VERSES = f"{RAW_DIR}/verses"
CHAPTERS = f"{RAW_DIR}/chapters"
OUTSIDE = "/srv/lab2/ré [50%] {a,b}"
RECITER_NAMES = [
    None,
    "",
    "Zoë Vex-Ka",
    "zoe vex ka",
    "Maße",
    "قارئ",
    'A, "B"\r\nC\\',
    " ﬁ² ",
]
RECITER_NAMES += ["007", "L" * 300]
SOURCE_NAMES = [None, "", "001001.mp3", "a/001002", "0010059.mp3", "a/٠٠٢٠٠٧.wav"]
SOURCE_NAMES += ["114286.x", "115001.mp3"]
SOURCE_NAMES += [
    "001000.mp3",
    "001001/take.mp3",
    "00100.1",
    "00100²",
    "+01001",
    "001001\n",
]
WAVEFORMS = [
    None,
    [],
    [0.0],
    [-0.0],
    [1.0, -1.0, 3e38],
    [0.5 / 32768, 1.5 / 32768],
    [0.125] * 1024,
]
WAVEFORMS += [[0.125] * 1024 + [0.5], [0.125] * 1024 + [0.25], [0.3] * 16]
DURATIONS = [None, 0.0, -1.0, math.nan, math.inf, 0.001, 0.064, 1e-5]

TREE = {
    "A/001.wav": make_wav(),
    "A/001.mp3": make.ID3_TAG + make.MPEG1_BLOCK + make.MPEG1_PADDED_BLOCK + b"TAG",
    "A B/track_12_v3.OGG": make.make_ogg(),
    "A/٠٣٦.m4a": make.make_m4a(),
    "A/001005.flac": make.make_flac_stub(3),
    "A/0000000000000000000000051.wav": make_wav(
        bytes(range(12)), 44100, channels=2, bits=24
    ),
    "A/9999999999999999999999999.wav": make_wav(bytes(range(9)), bits=8)[:-3],
    "deep/er/a/My Intro.final.wav": make.MPEG2_BLOCK,
    "_A/002.wav": make_wav(b""),
    ".hidden/003.Wav": make_wav(
        b"\0\0\0\x3f\0\0\x40\xc0", bits=32, tag=3, extensible=True
    ),
    'Zoë, "Z"\n[100%]/114.wav': make_wav(before=make.make_riff_chunk(b"JUNK", b"odd")),
    "\U0001d400/115.wav": make_wav(),
    "Ａ/000.wav": make_wav(),
    "A/.004.wav": make_wav(),
    "A/005.wav": b"<html>made-up error page</html>",
    "A/006.mp3": b"",
    "A/007.wav": make_wav(rate=0),
    "A/wav": make_wav(),
    "A/notes.txt": b"made up",
    "orphan.wav": make_wav(),
    "broken orphan.mp3": b"x",
}


def _make_examples(rng: Random) -> list[dict]:
    rows = [
        make_example_row(
            seq,
            "Hot Voice" if seq % 3 == 0 else rng.choice(RECITER_NAMES),
            rng.choice(SOURCE_NAMES),
            rng.choice(WAVEFORMS),
            rate=rng.choice([16000] * 9 + [None, 0, 8000]),
            split=rng.choice(["train"] * 8 + ["test", "Train"]),
            shard=f"it's shard \\{seq % 7}",
            landed_at=START + timedelta(hours=rng.choice([0, 1, 2, 12.5, 30, 2000])),
            duration=rng.choice(DURATIONS),
        )
        for seq in [*range(-70, 230), 2**62, -(2**63)]
    ]
    duplicates = [make_example_row(seq, "Hot Voice") for seq in range(1000, 1100)]
    return rows + duplicates + [make_example_row(999, audio=None, shard="unusable")]


def _make_stored_files() -> list[dict]:
    verse_files = {
        "hot_voice/001001.wav": make_wav(channels=2),
        "hot_voice/001002.wav": b"cut off",
        "nobody/001001.wav": make_wav(),
        "ATTRIBUTION.md": b"made up",
    }
    return [
        *files(CHAPTERS, TREE),
        *files(OUTSIDE, {**TREE, "sub/ATTRIBUTION.md": b"made up"}),
        *files(VERSES, verse_files),
        *files(f"{RAW_DIR}/hidden_only", {"A/.001.wav": make_wav()}),
        *files(f"{RAW_DIR}/fresh", {"A/.wav": make_wav(), "A/notes.txt": b"made on"}),
        *files(f"{RAW_DIR}/no_zip", make.make_audio_tree(2)),
        *files(f"{RAW_DIR}/unregistered", make.make_audio_tree(3)),
    ]


def _make_archives() -> list[dict]:
    unsafe_entries = [
        ("../../Up/001.wav", make_wav()),
        ("/top/./Up//002.wav", make_wav()),
    ]
    unsafe_entries += [("..", b"x"), ("Dir/", b"")]
    duplicate_entries = [
        ("Twice/001.wav", b"old"),
        ("./Twice/001.wav", make_wav()),
        ("in.zip", make_zip(TREE)),
    ]
    modified_tree = {
        **TREE,
        "A/001.wav": make_wav(b"\2\0" * 8),
        "New/001.wav": make_wav(),
        "Empty/a": b"",
    }
    del modified_tree["A/notes.txt"]
    return [
        make_file_row(
            f"{RAW_DIR}/fresh", "_zip/v10.zip", make_zip(make.make_audio_tree(1))
        ),
        make_file_row(
            f"{RAW_DIR}/fresh",
            "_zip/v9.zip",
            make_zip([*TREE.items(), *unsafe_entries, *duplicate_entries]),
        ),
        make_file_row(
            f"{RAW_DIR}/fresh",
            "_zip/later.ZIP",
            make_zip(make.make_audio_tree(4)),
            hour=5,
        ),
        make_file_row(OUTSIDE, "_zip/c.zip", make_zip(make.make_audio_tree(1)), hour=0),
        make_file_row(OUTSIDE, "_zip/b.zip", make_zip(TREE), hour=1),
        make_file_row(OUTSIDE, "_zip/broken.zip", make_zip(TREE)[:-30], hour=2),
        make_file_row(OUTSIDE, "_zip/a.zip", make_zip(modified_tree), hour=3),
        make_file_row(
            f"{RAW_DIR}/damaged", "_zip/old.zip", make_zip(make.make_audio_tree(3))
        ),
        make_file_row(
            f"{RAW_DIR}/damaged",
            "_zip/new.zip",
            make.make_zip_with_bad_checksum(make.make_audio_tree(3)),
            hour=1,
        ),
        make_file_row(
            f"{RAW_DIR}/emptied", "_zip/old.zip", make_zip(make.make_audio_tree(1))
        ),
        make_file_row(f"{RAW_DIR}/emptied", "_zip/new.zip", make_zip({}), hour=1),
        make_file_row(f"{RAW_DIR}/hidden_only", "_zip/a.zip", b""),
        make_file_row(
            f"{RAW_DIR}/few", "_zip/a.zip", make_zip(make.make_audio_tree(2))
        ),
        make_file_row(
            f"{RAW_DIR}/no_zip", "_zip/a.zip.tmp", make_zip(make.make_audio_tree(3))
        ),
        make_file_row(
            f"{RAW_DIR}/unregistered", "_zip/a.zip", make_zip(make.make_audio_tree(4))
        ),
    ]


def _make_manifest_rows(rng: Random) -> list[dict]:
    row_ids = count(-5, 3)
    unnormalized_template = "../../../srv/lab/./data/raw/chapters/{}/"
    path_templates = ["data/raw/chapters/{}", CHAPTERS + "//{}", unnormalized_template]
    rows = [
        make_manifest_row(
            next(row_ids),
            CHAPTERS,
            template.format(name),
            clip_id=rng.choice([None, "", "a", "A", "#b"]),
            reciter=rng.choice(["A", "A", *RECITER_NAMES]),
            surah=rng.choice([1, 1, None, 36]),
            duration_s=rng.choice([0.0005] * 3 + DURATIONS),
            sample_rate=rng.choice([16000] * 3 + [None, 8000, 44100]),
        )
        for template, name in product(
            path_templates, list(TREE)[:-3:2] + list(TREE)[1:8:2]
        )
    ]
    duplicate_fields = {"clip_id": "same", "reciter": "A"}
    rows += [
        make_manifest_row(
            next(row_ids), OUTSIDE, f"{OUTSIDE}/A/001.wav", **duplicate_fields
        )
        for _ in range(28)
    ]
    stereo_verse_path = "data/raw/verses/hot_voice/001001.wav"
    for path in [None, "", "/", "..", "a\\..\\b", "/srv/lab2", stereo_verse_path]:
        rows += [
            make_manifest_row(next(row_ids), root, path, clip_id="a")
            for root in (VERSES, "/not a corpus")
        ]
    return rows + [
        make_manifest_row(next(row_ids), f"{RAW_DIR}/no_zip", None, sample_rate=None)
    ]


def _make_manifest_files() -> list[dict]:
    header = "clip_id,path,reciter,surah,ayah,duration_s,sample_rate"
    path = "data/raw/chapters/A/001.wav"
    valid_line = f"a,{path},A,1,,0.5,16000"
    int_cases = [
        "36.0",
        "-3",
        "3.",
        "+3",
        " 3",
        "3.00",
        "9" * 18,
        "9" * 19,
        "٣",
        '"3\n"',
        '""',
    ]
    float_cases = [
        "2.5e-02",
        ".5",
        "5.",
        "+1E3",
        "1e999",
        "nan",
        "inf",
        '"0,25"',
        "1d",
        "0x1p1",
        ".",
    ]
    rate_cases = ["", "16000.0", "16 kHz", "-16000", "0" * 30 + "16000", "8000"]
    numeric_lines = [f"a,{path},A,{text},{text},1,16000" for text in int_cases]
    numeric_lines += [f"a,{path},A,1,1,{text},16000" for text in float_cases]
    numeric_lines += [f"a,{path},A,1,1,1,{text}" for text in rate_cases]
    long_name = "long, " * 40_000 + '""' * 20_000
    csv_contents = [
        "",
        "\ufeff\n\r\n",
        header,
        f"\ufeff\n{header}\r\n\r\n{valid_line}\r\n{valid_line}\n\n",
        "\n".join([header, *numeric_lines]),
        f'{header}\n"",,"",,,,1\nNA,null," a,""b""\r\n\n\\",,,,2\n5" tape,"a"b"c,x\ry,,,,3',
        f'{header}\n{valid_line},long\nshort\n \n""\n{valid_line}\na,"never closed\n{valid_line}\n',
        '\ufeff"sample_rate",path,x,path,ayah,surah,reciter,clip_id,duration_s\n'
        f'16000,{path},,b,2,1,R,c,"7',
        f"path,sample_rate\n{path},16000\nmissing.wav,16000\n,16000",
        f"Clip_id, path,reciter,surah,ayah,duration_s,sample_rate\n{valid_line}\n{valid_line}",
        f'{header}\na,{path},"{long_name}",1,1,1,16000\n' + f"{valid_line}\n" * 2_100,
    ]
    return [
        {"csv_path": f"/in/{index}.csv", "modified_at": START, "content": text}
        for index, text in enumerate(csv_contents)
    ]


def _make_flac_files() -> list[dict]:
    blocks = [make.make_flac_block(block_no) for block_no in range(3)]
    valid_flac = make.make_flac(576, *blocks)
    contents = [
        valid_flac,
        valid_flac,
        valid_flac[:-1],
        valid_flac[:42],
        valid_flac[:41],
        valid_flac.replace(b"up", b"uq", 2),
    ]
    contents += [
        make.make_flac(0),
        make.make_flac(0, *blocks[::2]),
        make.make_flac_stub(3),
        make_wav(),
        b"",
    ]
    return [
        {"file_id": -n, "modified_at": START, "content": c}
        for n, c in enumerate(contents)
    ]


def _make_runs(rng: Random) -> list[dict]:
    output_dirs = [None, None, "", "data/raw/fresh/", f"{RAW_DIR}/./few", OUTSIDE]
    output_dirs += [f"{OUTSIDE}/sub", "nowhere"]
    choices_by_column = {
        "kind": ["verse", "chapter"],
        "requested_at": [
            START + timedelta(minutes=m, microseconds=999_999) for m in (0, 120, 180)
        ],
        "output_dir": output_dirs + ["data/raw/no_zip", "data/raw/hidden_only"],
        "dataset_slug": [None, "", "made-up/dataset"],
        "archive_path": [
            None,
            None,
            "",
            "data/raw/fresh/_zip/../_zip/later.ZIP",
            "gone.zip",
        ],
        "target_clips": [None, -4, 0, 1, 7, 8, 9, 14, 28, 60, 150, 2**63 - 1],
        "per_reciter_cap": [None, -1, 0, 1, 2, 11, 12, 13, 30, 2**63 - 1],
        "shuffle_key": [None, 0, -1, 7],
        "verify_n": [None, -1, 0, 1, 3, 8, 500],
    }
    runs = [
        {"run_id": n} | {k: rng.choice(v) for k, v in choices_by_column.items()}
        for n in range(160)
    ]
    return runs + runs[::5]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(1)
    root_names = [
        "fresh",
        "damaged",
        "emptied",
        "hidden_only",
        "few",
        "no_zip",
        "nothing",
    ]
    chapter_roots = [CHAPTERS, OUTSIDE, *[f"{RAW_DIR}/{name}" for name in root_names]]
    return {
        "clip_examples": _make_examples(rng),
        "corpora": [
            make_corpus_row(VERSES, "verse"),
            *map(make_corpus_row, chapter_roots),
        ],
        "stored_files": _make_stored_files(),
        "landed_archives": _make_archives(),
        "manifest_rows": _make_manifest_rows(rng),
        "manifest_files": _make_manifest_files(),
        "ingest_runs": _make_runs(rng),
        "flac_files": _make_flac_files(),
    }
