"""Tests that corpus CLI commands can read each other's output. The email address is fictitious."""

from __future__ import annotations

from chronomart.llm.__main__ import main
from tests.llm.support import table
from tests.support import to_multiset


def test_commands_can_be_chained(spark, tmp_path):
    table(
        spark,
        [(1, "a line that both have"), (2, "a line that both have\njo@example.org")],
    ).write.parquet(f"{tmp_path}/0")
    for step, command in enumerate(["drop-lines", "redact", "encode", "decode"]):
        main([command, f"{tmp_path}/{step}", "--output", f"{tmp_path}/{step + 1}"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/4")) == to_multiset(
        [(1, "a line that both have"), (2, "[EMAIL]")]
    )
