import bz2
import gzip
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tallyweave import read_lines
from tallyweave.sources.text import stream_lines
from tallyweave.streaming.sink import start_store_sink
from tests.awkward_tables import BOM
from tests.support import collect_multiset, file_lines, final_plan, write_files

# The malformed bytes are synthetic test data.
FILES = {
    "endings.txt": b"lf\ncrlf\r\ncr\r\rlast",
    "ended.txt": " padded \n\nsame\nsame\nv\vf\f\N{LINE SEPARATOR}\x85\n".encode(),
    "empty.txt": b"",
    "marked.txt": f"{BOM}{BOM}a\n{BOM}b".encode(),
    "only mark.txt": BOM.encode(),
    "malformed.txt": b"a\xff b\xe2\x82 c\xc3\n",
    "packed.txt.gz": gzip.compress(f"{BOM}one\n".encode()) + gzip.compress(b"two\n"),
    "deep/er/a+b %41#[1].txt": b"odd name",
    "k=1/inner.txt": b"inner",
    "_hidden.txt": b"no",
    "deep/.hidden": b"no",
    "_staging/shown.txt": b"no",
    "_k=1/shown.txt": b"no",
    "_metadata": b"no",
    "_spark_metadata/0": b"no",
    "notes.bz2": f"{BOM}plain\r\n\n\x85é\rlast\n".encode() + b"\xff",
    "deep/n.GZ": b"plain\n",
    "notes.deflate": b"\n",
    "empty.zst": b"",
    "gzip": b"no extension",
    "b._COPYING_": b"upload\n",
    "deep/er/c d._COPYING_": b"deep upload",
    "_staging/e._COPYING_": b"no",
}
FILES_WITH_COLONS = FILES | {
    "log-10:30.txt": b"colon",
    "at 10:30/f.txt": b"colon in folder",
}


@pytest.mark.parametrize("pattern", ["", "/", "/*"])
def test_reads_all_lines_from_visible_files_in_folder(spark, tmp_path, pattern):
    folder = write_files(tmp_path / "_under hidden" / "in put", FILES)
    assert collect_multiset(read_lines(spark, folder + pattern)) == Counter(
        file_lines(FILES)
    )


def test_reads_file_and_folder_names_with_colons(spark, tmp_path):
    assert collect_multiset(
        read_lines(spark, write_files(tmp_path, FILES_WITH_COLONS))
    ) == Counter(file_lines(FILES_WITH_COLONS))


def test_stream_matches_batch_read_and_requires_opt_in_to_skip_partial_uploads(
    spark, tmp_path, store
):
    folder = write_files(tmp_path / "in", FILES_WITH_COLONS)
    with pytest.raises(ValueError, match="_COPYING_"):
        stream_lines(spark, folder)
    lines = stream_lines(spark, folder, await_uploads=True)
    start_store_sink(
        lines, store, lambda commit, batch_df: commit.append("lines", batch_df)
    ).awaitTermination()
    assert collect_multiset(store.read("lines")) == Counter(
        row for row in file_lines(FILES_WITH_COLONS) if "_COPYING_" not in row[0]
    )


def test_selecting_only_lines_prunes_file_path_expressions(spark, tmp_path):
    plan = final_plan(
        read_lines(spark, write_files(tmp_path, {"a.txt": "x"})).select("line")
    )
    assert "file_path" not in plan and "file_name" not in plan and "Union" not in plan


def test_folder_path_is_not_split_on_commas(spark, tmp_path):
    write_files(tmp_path, {"a/1.txt": "no", "a,b/2.txt": "yes"})
    assert collect_multiset(read_lines(spark, str(tmp_path / "a,b"))) == {
        ("2.txt", "yes"): 1
    }


def test_file_and_glob_inputs_return_paths_relative_to_base_folder(spark, tmp_path):
    folder = write_files(tmp_path, {"a/1.txt": "x", "a/2.log": "y", "b/3.txt": "z"})
    assert collect_multiset(read_lines(spark, f"{folder}/a/2.log")) == {
        ("2.log", "y"): 1
    }
    assert collect_multiset(read_lines(spark, f"file://{folder}/*/*.txt")) == {
        ("a/1.txt", "x"): 1,
        ("b/3.txt", "z"): 1,
    }


def test_large_file_is_split_across_partitions_without_losing_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    files = {"big.txt": "".join(f"{BOM}line {i}\r\n" for i in range(1000)).encode()}
    lines = read_lines(spark, write_files(tmp_path, files))
    assert lines.rdd.getNumPartitions() > 10
    assert collect_multiset(lines) == Counter(file_lines(files))


def test_any_codec_reads_and_validates_other_compression_formats(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.bz2": bz2.compress(b"packed\n"), "empty.bz2": bz2.compress(b"")}
    )
    assert collect_multiset(read_lines(spark, folder, any_codec=True)) == {
        ("a.bz2", "packed"): 1
    }
    with pytest.raises(ValueError, match="b.bz2 is not a bzip2 file"):
        read_lines(
            spark,
            write_files(tmp_path, {"b.bz2": "plain text, made up for the test"}),
            any_codec=True,
        )


@pytest.mark.parametrize("name", ["absent", "*.absent"])
def test_missing_path_raises(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / name))


# Both corrupt archives are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [b"not gzip", gzip.compress(b"cut short " * 99)[:-12]],
    ids=["junk", "cut"],
)
def test_corrupt_archive_fails_even_with_ignore_corrupt_files_enabled(
    spark, tmp_path, configure, content
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lines(spark, write_files(tmp_path, {"bad.gz": content})).collect()
