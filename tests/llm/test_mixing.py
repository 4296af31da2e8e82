"""Tests for temperature-based source mixing: exponent selection, token budgets and sampling."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chronomart.llm.mixing import (
    RESULT_COLUMNS,
    Mix,
    mix_sources,
    compute_source_weights,
)
from tests.llm.support import EDGE_CASE_ROWS, table, add_conflicting_columns
from tests.support import to_multiset, get_physical_plan, written_plans

SCHEMA = "doc_id long, text string, source string"
DOC_COUNTS_BY_SOURCE = {"web": 1500, "books": 300, "code": 100, None: 30}
SOURCES = [
    source for source, n_docs in DOC_COUNTS_BY_SOURCE.items() for _ in range(n_docs)
]
CORPUS = [
    (doc_id, "word " * (doc_id % 19), source) for doc_id, source in enumerate(SOURCES)
]
TOKEN_COUNTS_BY_SOURCE = {
    name: sum(doc_id % 19 + 1 for doc_id, _, source in CORPUS if source == name)
    for name in DOC_COUNTS_BY_SOURCE
}
MIX = Mix(budget=1.0, entropy=0.8, max_epochs=10, block_tokens=100)


def compute_expected_weights(exponent: float) -> dict:
    return {
        source: n_tokens**exponent
        / sum(count**exponent for count in TOKEN_COUNTS_BY_SOURCE.values())
        for source, n_tokens in TOKEN_COUNTS_BY_SOURCE.items()
    }


def compute_actual_weights(spark, config: Mix) -> tuple[float, dict]:
    rows = compute_source_weights(table(spark, CORPUS, SCHEMA), config).collect()
    assert {row.source: row.weight for row in rows} == pytest.approx(
        compute_expected_weights(rows[0].exponent)
    )
    return rows[0].exponent, {row.source: row.weight for row in rows}


@pytest.fixture(scope="module")
def drawn(spark):
    return mix_sources(table(spark, CORPUS, SCHEMA), MIX).collect()


def test_exponent_achieves_target_entropy(spark):
    _, weights = compute_actual_weights(spark, MIX)
    assert -sum(
        weight * math.log(weight, 4) for weight in weights.values()
    ) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_overrides_target_entropy(spark):
    _, weights = compute_actual_weights(
        spark, Mix(budget=1.0, entropy=1.0, max_epochs=3)
    )
    assert (
        2.9999
        < weights[None]
        * sum(TOKEN_COUNTS_BY_SOURCE.values())
        / TOKEN_COUNTS_BY_SOURCE[None]
        <= 3 + 1e-9
    )


@pytest.mark.parametrize("entropy, exponent", [(0.1, 1.0), (1.0, 0.0)])
def test_exponent_is_clamped_between_proportional_and_uniform_mix(
    spark, entropy, exponent
):
    assert (
        compute_actual_weights(spark, Mix(entropy=entropy, max_epochs=99))[0]
        == exponent
    )


def test_source_token_budgets_are_met_within_half_a_document(drawn):
    for source, weight in compute_expected_weights(drawn[0].exponent).items():
        sampled_tokens = sum(row.n_tokens for row in drawn if row.source == source)
        assert abs(sampled_tokens - weight * sum(TOKEN_COUNTS_BY_SOURCE.values())) <= 10


def test_source_completes_each_epoch_before_repeating_documents(drawn):
    ids_by_source_epoch = defaultdict(list)
    for row in drawn:
        ids_by_source_epoch[row.source, row.epoch].append(row.doc_id)
    assert all(len(ids) == len(set(ids)) for ids in ids_by_source_epoch.values())
    assert all(
        len(ids_by_source_epoch[source, epoch - 1]) == DOC_COUNTS_BY_SOURCE[source]
        for source, epoch in list(ids_by_source_epoch)
        if epoch
    )
    assert (
        len(ids_by_source_epoch["web", 0]) < DOC_COUNTS_BY_SOURCE["web"]
        and (None, 3) in ids_by_source_epoch
    )


def test_each_epoch_is_a_different_permutation_of_whole_blocks(drawn):
    block_orders = []
    for epoch in (0, 1):
        rows = sorted(
            (row.position, row.block)
            for row in drawn
            if (row.source, row.epoch) == ("code", epoch)
        )
        block_orders.append(
            [
                block
                for i, (_, block) in enumerate(rows)
                if not i or rows[i - 1][1] != block
            ]
        )
    assert block_orders[0] != block_orders[1] and sorted(block_orders[0]) == sorted(
        block_orders[1]
    ) == sorted(set(block_orders[0]))


def test_token_shares_within_position_range_match_target_weights(drawn):
    tokens_by_source = Counter()
    for row in drawn:
        tokens_by_source[row.source] += row.n_tokens * (0.3 < row.position < 0.5)
    shares = {
        source: n_tokens / tokens_by_source.total()
        for source, n_tokens in tokens_by_source.items()
    }
    assert shares == pytest.approx(
        compute_expected_weights(drawn[0].exponent), abs=0.01
    )


def test_sampling_is_independent_of_row_order_and_uses_no_python_udfs(spark, drawn):
    with written_plans() as plans:
        resampled_df = mix_sources(
            table(spark, CORPUS[::-1], SCHEMA).repartition(5), MIX
        )
    assert to_multiset(
        resampled_df.select("doc_id", "epoch", "position")
    ) == to_multiset((r.doc_id, r.epoch, r.position) for r in drawn)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans[None], get_physical_plan(resampled_df)]),
    )


def test_edge_case_rows_are_sampled_as_regular_documents(spark):
    rows = [(*row, None) for row in [*EDGE_CASE_ROWS, (1, "long " * 300_000)]]
    docs_df = add_conflicting_columns(
        table(spark, rows, SCHEMA), "weight", "budget", "row", "key", "draw", "blocks"
    )
    two_epochs_df = mix_sources(docs_df, Mix(budget=2.0))
    assert two_epochs_df.columns == [
        *(name for name in docs_df.columns if name != "weight"),
        *RESULT_COLUMNS,
    ]
    assert to_multiset(
        two_epochs_df.select("doc_id", "text", "source", "budget")
    ) == to_multiset((*row, "clash") for row in rows * 2)


def test_accepts_token_count_column(spark):
    docs_df = table(
        spark,
        [(1, "a", "x", 7), (2, "a", "x", None), (3, "a", "y", -4)],
        f"{SCHEMA}, size int",
    )
    weights_df = compute_source_weights(docs_df, tokens=F.col("size"))
    assert to_multiset(weights_df.select("source", "source_tokens")) == to_multiset(
        [("x", 8), ("y", 1)]
    )


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(table(spark, [], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        Mix(budget=5, max_epochs=4)
