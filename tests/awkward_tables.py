"""Small edge-case tables with nulls, duplicates, hot keys and boundary values. All data is synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweave.sources.tables import SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WORDS = [
    *["the"] * 12,
    *[
        "of",
        "of",
        "cat",
        "cat",
        "Cat",
        "cat,",
        "(CAT)",
        "--",
        '"q"',
        "a\\b",
        "NULL",
        "10",
        "2",
        "%",
        "a.b",
    ],
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "p\vq",
    "p\N{NO-BREAK SPACE}q",
    "p\N{LINE SEPARATOR}",
    "\N{HANGUL SYLLABLE GA}",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    f"{BOM}marked",
    "long" * 300,
]
KEYS = [*[7] * 12, None, None, 0, -1, -(2**63), 2**63 - 1, *range(10, 28)]
BAD_RECORDS = [
    None,
    "",
    "k\tv",
    " 7\tx",
    "+7\tx",
    "7.0\tx",
    "7",
    "7\ta\tb",
    "7\tx\r",
    "7\tx\n7\ty",
    f"{BOM}7\tx",
]
BAD_COUNTS = [
    None,
    "",
    "the",
    "\t3",
    "the\t",
    "the\t-5",
    "the\t1\t2",
    "a b\t1",
    "the\t1\n",
    f"the\t{10**15}",
]
# Daylight saving time starts the next day in many time zones, skipping 02:00 to 03:00.
FIRST_DAY = datetime(2025, 3, 8)

_SCHEMAS = SCHEMAS | {
    "documents": "doc_id bigint, text string",
    "lineitem": "l_orderkey bigint, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the table ``name``."""
    fields = [declaration.split() for declaration in _SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(output_dir: Path, empty: bool = False, seed: int = 1) -> str:
    for name, rows in _tables(random.Random(seed)).items():
        write_table(output_dir / f"{name}.parquet", name, [] if empty else rows)
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_timestamp() -> datetime:
        return FIRST_DAY + timedelta(
            days=choice([0, 1, 1, 2, 4]), minutes=30 * rng.randrange(14)
        )

    def random_text(max_words: int = 12, extra_words: tuple = ()) -> str:
        delimiters = [" ", " ", " ", "  ", "\t", "\f", "\r", "\n"]
        return "".join(
            choice([*WORDS, *extra_words]) + choice(delimiters)
            for _ in range(rng.randrange(max_words + 1))
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_text_line(line_id: int) -> tuple:
        written_at = random_timestamp()
        delay = choice(
            [
                timedelta(0),
                timedelta(hours=-1),
                timedelta(hours=24),
                timedelta(days=1, microseconds=1),
            ]
        )
        article_id = maybe_null(choice([1] * 10 + list(range(2, 22))))
        feed = maybe_null(choice(["a", "a", "A", "a ", "", "b"]))
        text = random_text(
            extra_words=(f"day{written_at.day}",) * 3 + (f"rare{line_id}",)
        )
        return (
            line_id,
            article_id,
            1,
            feed,
            maybe_null(written_at),
            written_at + delay,
            maybe_null(text),
        )

    def make_text_file(name: str) -> tuple:
        content = (
            choice([b"", BOM.encode()])
            + random_text(40).encode()
            + choice([b"", b"a\xff", b"\r\n"])
        )
        return (
            name,
            random_timestamp(),
            gzip.compress(content) if name.endswith(".gz") else content,
        )

    def make_count_line() -> tuple:
        raw = (
            choice(BAD_COUNTS)
            if rng.random() < 0.2
            else f"{choice(WORDS)}\t{choice([0, 1, '007', 10**15 - 1])}"
        )
        return (
            rng.randrange(5),
            rng.randint(1, 3),
            choice(["part-0", "part-1", "part-1", "_log", ".crc"]),
            raw,
        )

    def make_record_line() -> tuple:
        key = choice(
            [*KEYS, "007", "-0", 2**63, "0" * 30 + "7", "\N{FULLWIDTH DIGIT SEVEN}"]
        )
        raw = (
            choice(BAD_RECORDS)
            if rng.random() < 0.2
            else f"{key}\t{choice(['', ' x ', *WORDS])}"
        )
        return choice(["left", "left", "right", "Left"]), "records.tsv", raw

    file_names = [
        "a.txt",
        "b c/d+e%20.txt",
        "batch=1/f.txt.gz",
        "_x=1/g.txt",
        "h/.i",
        "_j/k.txt",
        "l/m/n[1].txt",
    ]
    successful_runs = [
        (0, 1),
        (0, 3),
        (0, 3),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (3, 9),
    ]
    return {
        "text_files": [
            *map(make_text_file, file_names),
            ("empty.txt", random_timestamp(), b""),
            ("mark.txt", random_timestamp(), BOM.encode()),
        ],
        "text_lines": with_duplicates([make_text_line(i) for i in range(300)]),
        "articles": [
            (i, None, maybe_null(choice(["x", "X", "y", None])))
            for i in range(1, 30, 2)
        ],
        "line_edits": with_duplicates(
            [
                (
                    i,
                    rng.randrange(280, 310),
                    choice([FIRST_DAY, random_timestamp()]),
                    maybe_null(random_text()),
                )
                for i in range(80)
            ]
        ),
        "word_weights": with_duplicates(
            [
                (
                    maybe_null(choice([*WORDS, "", " pad ", "t\tab", "l\nf"])),
                    maybe_null(choice([1, -1, 2**31 - 1])),
                    maybe_null(random_timestamp()),
                )
                for _ in range(150)
            ]
            + [("only null", None, None), ("cancels", 3, None), ("cancels", -3, None)]
        ),
        "count_lines": [make_count_line() for _ in range(400)]
        + [(*run, "_SUCCESS", None) for run in successful_runs],
        "left_records": with_duplicates(
            [
                (
                    choice([*KEYS, 98, 98]),
                    maybe_null(random_text(2)),
                    maybe_null(rng.randrange(3)),
                    maybe_null(random_timestamp()),
                )
                for _ in range(120)
            ]
        ),
        "right_records": with_duplicates(
            [
                (
                    choice([*KEYS, 99]),
                    maybe_null(random_text(2)),
                    maybe_null(choice([0, 1, 2**32 + 1])),
                    maybe_null(random_timestamp()),
                    choice(KEYS),
                )
                for _ in range(40)
            ]
        ),
        "record_lines": with_duplicates([make_record_line() for _ in range(200)]),
        "lexicon": with_duplicates(
            [
                (
                    maybe_null(choice(WORDS[11:])),
                    maybe_null(choice(["good", "bad"])),
                    maybe_null(rng.randint(-5, 5)),
                )
                for _ in range(40)
            ]
            + [
                ("OF!", "stop", 0),
                (" the", "stop", 0),
                (None, "stop", 0),
                ("unseen", "good", 1),
            ]
        ),
        "phrases": list(
            enumerate(
                [
                    None,
                    " ",
                    "the",
                    "the the",
                    " the\tthe ",
                    "unseen",
                    *(random_text(3) for _ in range(9)),
                ]
            )
        ),
        "documents": [(i, maybe_null(random_text(30))) for i in range(20)],
        "lineitem": with_duplicates(
            [
                (choice([1] * 15 + list(range(30))), maybe_null(rng.random()))
                for _ in range(150)
            ]
        ),
        "orders": [(i, maybe_null(rng.randrange(12))) for i in range(25)],
        "customer": [
            (i, maybe_null(rng.randrange(4)), maybe_null(choice(["m", "M"])))
            for i in range(10)
        ],
        "nation": [(0, "NORTH"), (1, "SOUTH"), (2, "EAST")],
    }
