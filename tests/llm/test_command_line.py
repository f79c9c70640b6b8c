import pytest

from runledger.llm.__main__ import main
from tests.compare import query


@pytest.mark.parametrize(
    ("operator", "rows"),
    [
        ("fingerprints", "FROM documents"),
        ("format-chats", "SELECT DISTINCT conv_id FROM conversations"),
    ],
)
def test_writes_output_and_refuses_to_overwrite(
    spark, tiny_dir, tmp_path, operator, rows
):
    assert [main([operator, tiny_dir, str(tmp_path)]) for _ in range(2)] == [0, 1]
    assert spark.read.parquet(str(tmp_path)).count() == len(query(tiny_dir, rows))
