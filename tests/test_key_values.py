from collections import Counter

import pytest

from tallyweave import write_key_values
from tallyweave.sources.key_values import read_parts
from tests.awkward_tables import BOM
from tests.support import collect_multiset, read_part_texts

SCHEMA = "word string, cnt int"
UNWRITABLE_ROW_REASONS = {
    (None, 1): "null_key",
    ("a", None): "null_value",
    ("a\tb", 1): "separator_in_key",
    ("a\r", 1): "separator_in_key",
    ("\na", 1): "separator_in_key",
}


def test_rows_are_written_verbatim_and_in_order(spark, tmp_path):
    rows = [("", 0), (' "q" ', -3), ("a\\b", 1), ("a\\b", 1)]
    write_key_values(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    assert (
        "".join(read_part_texts(tmp_path / "out"))
        == '\t0\n "q" \t-3\na\\b\t1\na\\b\t1\n'
    )


@pytest.mark.parametrize("row, reason", UNWRITABLE_ROW_REASONS.items())
def test_write_fails_on_unwritable_row(spark, tmp_path, row, reason):
    with pytest.raises(Exception, match=f"unwritable row: {reason}"):
        write_key_values(
            spark.createDataFrame([("fine", 1), row], SCHEMA), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_writes_valid_rows_and_quarantines_unwritable_rows(spark, tmp_path):
    write_key_values(
        spark.createDataFrame([("fine", 1), *UNWRITABLE_ROW_REASONS], SCHEMA),
        str(tmp_path / "out"),
        quarantine=True,
    )
    assert collect_multiset(
        read_parts(spark, str(tmp_path / "out")).select("line")
    ) == {("fine\t1",): 1}
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "_quarantine"))
    assert collect_multiset(quarantined_df) == Counter(
        (*row, reason) for row, reason in UNWRITABLE_ROW_REASONS.items()
    )


@pytest.mark.parametrize("others", [[], ["plain"] * 600])
def test_keys_with_bom_prefix_round_trip(spark, tmp_path, configure, others):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    words = [f"{BOM}{i}" for i in range(300)] + others
    df = spark.createDataFrame([(word, 1) for word in words], SCHEMA).coalesce(2)
    write_key_values(df, str(tmp_path / "out put"))
    lines = read_parts(spark, str(tmp_path / "out put")).select("line")
    assert collect_multiset(lines) == Counter((f"{word}\t1",) for word in words)
