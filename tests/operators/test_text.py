"""Test term counting and vocabulary lookups."""

import re
from functools import partial

from foldwise import jobs, runtime
from foldwise.operators import text
from foldwise.operators.text import ngram_counts, with_term_facts
from foldwise.runtime import create_local_df
from tests.support.tables import assert_rows_equal


def test_counts_overlapping_ngrams_of_any_length(spark):
    docs_df = create_local_df(
        spark, [(1, "Ha, ha! x HA ha"), (2, "solo"), (3, None)], "id int, text string"
    )
    expected = [
        (1, "ha", 1, 4),
        (1, "ha ha", 2, 3),
        (1, "ha ha ha", 3, 2),
        (2, "solo", 1, 1),
    ]
    assert_rows_equal(ngram_counts(docs_df, 3), expected)


def test_joins_all_terms_when_vocabulary_exceeds_broadcast_limit(
    spark, many_partitions
):
    frequencies = {f"word{index}": 600 // (index + 1) for index in range(30)}
    terms = list(enumerate([*frequencies, *["word0"] * 20, "unknown", None]))
    vocabulary_df = create_local_df(
        spark, frequencies.items(), "term string, df bigint"
    )
    joined_df = with_term_facts(
        create_local_df(spark, terms, "id int, term string"),
        vocabulary_df,
        broadcast_rows=5,
    )
    assert_rows_equal(
        joined_df, [(term, key, frequencies.get(term)) for key, term in terms]
    )


def test_tf_idf_counts_terms_of_large_input_without_shuffling_them(
    spark, odd, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(runtime, "SPLIT_BYTES", 0)
    monkeypatch.setattr(text, "staged", lambda df: staged_dfs.append(df) or df)
    jobs.tf_idf_weights(spark, odd)
    plan = staged_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Generate|Exchange", plan) == ["Generate", "Exchange"]


def test_tf_idf_with_large_vocabulary_shuffles_only_rare_terms(
    spark, odd, many_partitions, monkeypatch
):
    expected = jobs.tf_idf_weights(spark, odd).toArrow()
    monkeypatch.setattr(
        text, "with_term_facts", partial(with_term_facts, broadcast_rows=9)
    )
    result_df = jobs.tf_idf_weights(spark, odd)
    plan_above_union, union_node, _ = (
        result_df._jdf.queryExecution().executedPlan().toString().partition("Union")
    )
    assert union_node and "Exchange" not in plan_above_union
    assert_rows_equal(result_df, expected)


def test_tf_idf_sizes_partitions_by_bytes_and_terms_and_merges_duplicate_ids(
    spark, monkeypatch
):
    staged_dfs = []
    num_tasks = runtime.choose_partition_count(spark) + 3
    monkeypatch.setattr(
        text, "staged", lambda df: staged_dfs.append(df) or runtime.staged(df)
    )
    monkeypatch.setattr(text, "TEXT_BYTES_PER_TASK", 80)
    monkeypatch.setattr(text, "TERMS_PER_TASK", 30)
    records = [
        (key, fragment)
        for key in range(10 * num_tasks)
        for fragment in ("one two", "two three")
    ]
    weights_df = text.compute_tf_idf(
        create_local_df(spark, records, "id int, text string")
    )
    assert (
        staged_dfs[0].rdd.getNumPartitions(),
        weights_df.rdd.getNumPartitions(),
    ) == (2 * num_tasks, num_tasks)
    expected = [
        (key, *term_count)
        for key in range(10 * num_tasks)
        for term_count in (("one", 1), ("two", 2), ("three", 1))
    ]
    assert_rows_equal(weights_df.select("id", "term", "tf"), expected)
