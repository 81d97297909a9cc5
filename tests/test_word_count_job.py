import pytest

from tallyweave import read_counts, word_count_files
from tests.awkward_tables import BOM
from tests.support import read_part_texts, write_files

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
WORDS_IN_BYTE_ORDER = [
    "10",
    "2",
    "B",
    "b",
    "\xe9",
    "\N{HANGUL SYLLABLE GA}",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]

CASES = {
    "repeats": ("red fish red\nblue fish\n", "blue\t1\nfish\t2\nred\t2\n"),
    "line_endings": ("a b\r\nb\rc\n\na", "a\t2\nb\t2\nc\t1\n"),
    "byte_order_mark": (f"{BOM}a a\n", "a\t2\n"),
    "delimiters": ("  off\tfee\f\foff  \n", "fee\t1\noff\t2\n"),
    "not_delimiters": (
        f"p\vq p{NBSP}q p{WIDE_SPACE}q\n",
        f"p\vq\t1\np{NBSP}q\t1\np{WIDE_SPACE}q\t1\n",
    ),
    "no_normalizing": ("cat, cat Cat cat\n", "Cat\t1\ncat\t2\ncat,\t1\n"),
    "byte_order": (
        " ".join(reversed(WORDS_IN_BYTE_ORDER)),
        "".join(f"{word}\t1\n" for word in WORDS_IN_BYTE_ORDER),
    ),
    "no_escaping": ('a\\b "q" \vz\n', '\vz\t1\n"q"\t1\na\\b\t1\n'),
    # These malformed bytes are synthetic test data.
    "malformed": (b"a\xff a\xfe\n", "a\N{REPLACEMENT CHARACTER}\t2\n"),
    "blank": (" \t\n\n", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("text, expected", CASES.values(), ids=CASES)
def test_part_files_in_name_order_contain_sorted_counts(
    spark, tmp_path, either_size, text, expected
):
    word_count_files(
        spark, write_files(tmp_path / "in", {"text.txt": text}), str(tmp_path / "out")
    )
    assert "".join(read_part_texts(tmp_path / "out")) == expected
    assert (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize("shards", [1, 4, 8])
def test_shards_are_sorted_balanced_and_disjoint(spark, tmp_path, shards):
    words = [f"w{i}" for i in range(1200)]
    word_count_files(
        spark,
        write_files(tmp_path / "in", {"a": " ".join(words * 2)}),
        str(tmp_path / "out"),
        shards,
    )
    parts = [text.splitlines() for text in read_part_texts(tmp_path / "out")]
    assert len(parts) == shards
    assert all(
        lines == sorted(lines) and len(lines) > 0.8 * len(words) / shards
        for lines in parts
    )
    assert sorted(sum(parts, [])) == sorted(f"{word}\t2" for word in words)
    for word, count, part in read_counts(spark, str(tmp_path / "out")).collect():
        assert f"{word}\t{count}" in parts[part]


def test_existing_output_folder_is_not_overwritten(spark, tmp_path):
    output = write_files(tmp_path / "out", {"keep.txt": "precious"})
    with pytest.raises(FileExistsError):
        word_count_files(spark, write_files(tmp_path / "in", {"a": "x"}), output)
    assert [(file.name, file.read_text()) for file in (tmp_path / "out").iterdir()] == [
        ("keep.txt", "precious")
    ]


def test_failed_run_leaves_no_output_and_retry_does_not_double_count(spark, tmp_path):
    # The corrupt archive is synthetic test data.
    source = write_files(tmp_path / "in", {"a.txt": "x y x", "b.gz": "not gzip"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        word_count_files(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    (tmp_path / "in" / "b.gz").unlink()
    word_count_files(spark, source, str(tmp_path / "out"))
    assert "".join(read_part_texts(tmp_path / "out")) == "x\t2\ny\t1\n"


def test_staging_output_from_killed_run_is_ignored(spark, tmp_path):
    source = write_files(tmp_path, {"a.txt": "x", ".out.draft-0/part-00000": "x\t1\n"})
    word_count_files(spark, source, str(tmp_path / "out"))
    assert "".join(read_part_texts(tmp_path / "out")) == "x\t1\n"
