import os
import subprocess
import sys
from pathlib import Path

import pytest

import tallyweave
from tallyweave import Store
from tallyweave.cli import main
from tallyweave.queries.vocabulary import NORMALIZED_WORD_COUNT_SQL
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    read_part_texts,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_word_count_does_not_overwrite_existing_output(tmp_path, as_if_large, capsys):
    arguments = [
        "word-count",
        write_files(tmp_path / "in", {"a": "b a b"}),
        str(tmp_path / "out"),
        "--single-file",
    ]
    assert main(arguments) == 0
    assert main(arguments) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_part_texts(tmp_path / "out") == ["a\t1\nb\t2\n"]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "word-count {0}/in",
        "word-count {0}/absent {0}/out",
        "word-count {0}/in {0}/out --shards 0",
        "join {0}/in {0}/in {0}/out --partitions 0",
        "query no_such_query {0}/in {0}/out",
    ],
)
def test_failures_return_exit_code_1_and_write_no_output(tmp_path, arguments):
    write_files(tmp_path / "in", {"a": "1\tx"})
    assert main([argument.format(tmp_path) for argument in arguments.split()]) == 1
    assert not (tmp_path / "out").exists()


def test_join_and_sweep(tmp_path):
    left = write_files(tmp_path / "l", {"a": "1\tx\r\n"})
    right = write_files(tmp_path / "r", {"a": "01\ty\r\n"})
    assert (
        main(
            ["join", left, right, str(tmp_path / "out"), "--partitions", "1", "--crlf"]
        )
        == 0
    )
    assert read_part_texts(tmp_path / "out") == ["1\tx\ty\n"]
    assert (
        main(
            [
                "sweep",
                left,
                right,
                str(tmp_path / "report"),
                "--crlf",
                "--partitions",
                "1",
                "2",
            ]
        )
        == 0
    )
    assert len(read_part_texts(tmp_path / "report")[0].splitlines()) == 3


def test_merge_runs_combines_word_count_outputs(tmp_path):
    for corpus, text in {"news": "a b", "mail": "b"}.items():
        assert (
            main(
                [
                    "word-count",
                    write_files(tmp_path / corpus, {"t": text}),
                    f"{tmp_path}/runs/{corpus}/1",
                ]
            )
            == 0
        )
    assert main(["merge-runs", str(tmp_path / "runs"), str(tmp_path / "out")]) == 0
    assert "".join(read_part_texts(tmp_path / "out")) == "a\t1\nb\t2\n"


def test_watch_ingests_available_files(spark, tmp_path):
    assert (
        main(
            [
                "watch",
                write_files(tmp_path / "in", {"a": "x x"}),
                str(tmp_path / "store"),
            ]
        )
        == 0
    )
    assert collect_multiset(Store(spark, str(tmp_path / "store")).read("counts")) == {
        ("x", 2, 1): 1
    }


def test_query_runs_in_subprocess_without_package_on_worker_pythonpath(
    spark, tmp_path, awkward_dir
):
    source_root = str(Path(tallyweave.__file__).parents[1])
    launcher = f"import runpy, sys; sys.path.append({source_root!r}); runpy.run_module('tallyweave', run_name='__main__')"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    environment["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    )
    command = [
        sys.executable,
        "-c",
        launcher,
        "query",
        "normalized_word_count",
        awkward_dir,
        "out",
    ]
    assert (
        subprocess.run(command, cwd=tmp_path, env=environment, timeout=300).returncode
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        NORMALIZED_WORD_COUNT_SQL,
        awkward_dir,
    )
