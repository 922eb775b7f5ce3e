"""Test raking against dense iterative proportional fitting, and samples against target marginals."""

from __future__ import annotations

import numpy as np
import pytest

from clickspark.llm import jobs
from clickspark.llm.mixing import Marginal, Mixture, calibrate, mixture_report
from clickspark.session import MAX_BROADCAST_ROWS
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import materialize
from tests.helpers import plan_operators, collect_rows
from tests.llm.made_up import documents, edge_case_texts, make_prose

TARGETS = {"source": [0.4, 0.35, 0.25], "lang": [0.5, 0.5], "topic": [0.3, 0.7]}


def test_probabilities_match_reference_raking_and_sample_meets_marginals(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "least(id % 5, 2) AS source",
        "int(id % 11 < 3 + 2 * source) AS lang",
        "int(id % 13 < 4 + 5 * lang) AS topic",
    )
    marginals = [
        Marginal(name, dict(enumerate(shares))) for name, shares in TARGETS.items()
    ]
    mixture = Mixture(marginals, token_share=0.15, tolerance=1e-9)

    calibrated_df = calibrate(docs_df, mixture)

    cells_df = calibrated_df.groupBy(*TARGETS, "probability").sum("n_tokens")
    probabilities, tokens = np.array(collect_rows(cells_df))[:, 3:].T.reshape(
        2, 3, 2, 2
    )
    fitted = tokens.copy()
    for _ in range(200):
        for axis, shares in enumerate(TARGETS.values()):
            levels = np.moveaxis(fitted, axis, -1)
            levels *= 0.15 * tokens.sum() * np.array(shares) / levels.sum(axis=(0, 1))
    np.testing.assert_allclose(probabilities, fitted / tokens, atol=1e-7)
    for row in mixture_report(calibrated_df, mixture).collect():
        target = 0.15 * tokens.sum() * TARGETS[row.dimension][int(row.level)]
        assert row.expected_tokens == pytest.approx(target)
        assert row.selected_tokens == pytest.approx(target, rel=0.08)
    assert not any(
        word in " ".join(plan_operators(calibrated_df))
        for word in ("Python", "Arrow", "RDD")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_undersized_level_is_fully_sampled_and_shortfall_is_redistributed(
    spark, configure, broadcast_rows
):
    configure(MAX_BROADCAST_ROWS, broadcast_rows)
    tokens_by_source = {
        "scarce": 20,
        "large": 600,
        None: 300,
        "unwanted": 80,
        "silent": None,
    }
    rows = [(n, "", *item) for n, item in enumerate(tokens_by_source.items())]
    docs_df = materialize(
        literal_table(spark, rows, "doc_id long, text string, source string, n int")
    )
    weights = {"scarce": 1, "large": 2, None: 1, "silent": 1}

    calibrated_df = calibrate(
        docs_df, Mixture([Marginal("source", weights)], 0.5, tokens="n")
    )

    probabilities = [
        p for (p,) in collect_rows(calibrated_df, "probability", order=["doc_id"])
    ]
    assert probabilities == pytest.approx([1, 320 / 600, 160 / 300, 0, 0])


def compute_two_way_probabilities(spark, cells, source_weights, lang_weights):
    rows = [(n, "", *cell) for n, cell in enumerate(cells)]
    docs_df = literal_table(
        spark, rows, "doc_id long, text string, source string, lang string, n int"
    )
    mixture = Mixture(
        [Marginal("source", source_weights), Marginal("lang", lang_weights)],
        0.2,
        tokens="n",
    )
    probabilities = collect_rows(
        calibrate(materialize(docs_df), mixture), "probability", order=["doc_id"]
    )
    return np.array(probabilities).ravel()


def test_strongly_correlated_rare_levels_converge_to_targets(spark, caplog):
    cells = [("big", "en", 10**7), ("a", "de", 950), ("a", "fr", 50), ("b", "fr", 1000)]
    source_weights = {"big": 10**7, "a": 1200, "b": 800}
    lang_weights = {"en": 10**7, "de": 1000, "fr": 1000}
    tokens = compute_two_way_probabilities(
        spark, cells, source_weights, lang_weights
    ) * [cell[2] for cell in cells]
    assert [tokens[1] + tokens[2], tokens[3]] == pytest.approx([240, 160], rel=1e-3)
    assert "off its target" not in caplog.text


def test_conflicting_targets_log_a_warning(spark, caplog):
    cells = [("a", "de", 1000), ("b", "fr", 1000)]
    probabilities = compute_two_way_probabilities(
        spark, cells, {"a": 3, "b": 1}, {"de": 1, "fr": 1}
    )
    assert (
        probabilities == pytest.approx([0.2, 0.2])
        and "100% off its target" in caplog.text
    )


def test_sampling_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [(n, make_prose(n, 3)) for n in range(300)] + edge_case_texts(1000)
    results = [
        collect_rows(calibrate(documents(spark, rows, n_files), jobs.TRAINING_MIXTURE))
        for n_files in (1, 3)
    ]
    assert [row[-1] for row in results[0]] == [row[-1] for row in results[1]]
    assert len(results[0]) == len(rows) and {row[-1] for row in results[0]} == {
        True,
        False,
    }
    for _, text, *_, n_tokens, probability, _ in results[0]:
        assert n_tokens == len((text or "").encode().split()) and 0 <= probability <= 1
