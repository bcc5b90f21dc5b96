"""Test jobs against hand-computed results to catch bugs shared by a job and its reference SQL."""

from datetime import datetime

from foldwise import jobs
from tests.support.tables import assert_rows_equal


def test_text_classifier(spark, blank):
    blank.write("question_pairs", [(1, 1, 2, "aa", "aa", 1), (2, 3, 4, "bbb", None, 0)])
    blank.write("question_tests", [(7, "aa", "cc"), (7, "aa", "cc")]).write(
        "lexicon", [("aa",)]
    )
    # Smoothed counts of aa, bbb, characters, words and misspellings: 2, 1, 6, 3, 1 (class 1); 1, 2, 5, 2, 2 (class 0).
    # The test pair's counts are 1, 0, 5, 2 and 1.
    pos_likelihood = 2 * 6**5 * 3**2 * 1 / 13**9
    neg_likelihood = 1 * 5**5 * 2**2 * 2 / 12**9
    assert_rows_equal(
        jobs.text_classifier(spark, blank),
        [(7, pos_likelihood / (pos_likelihood + neg_likelihood))],
    )


def test_rank_weighted_vote(spark, blank):
    scores = {
        "best": (0.9, 0.2),
        "tied": (0.6, 0.8),
        "tied too": (0.6, 1.0),
        "worst": (0.1, 0.1),
    }
    rows = [
        (key, name, score, datetime(2021, 3, 1))
        for name, model_scores in scores.items()
        for key, score in enumerate(model_scores)
    ]
    blank.write("member_scores", rows).write("training_rows", [(0, *[0.5] * 12, 1)])
    # The weights are 4, 2, 2 and 1.
    assert_rows_equal(
        jobs.rank_weighted_vote(spark, blank).select("row_id", "probability"),
        [(0, 6.1 / 9), (1, 4.5 / 9)],
    )


def test_mixed_feature_union(spark, blank):
    rows = [
        (1, datetime(2018, 1, 1), 3.0, 0.0, 4.0, "sun", None, None, 10.0),
        (2, datetime(2018, 1, 3), 0.0, 0.0, 0.0, "rain", "north", None, 14.0),
        (3, datetime(2020, 6, 1, 12), 2.0, -1.0, 2.0, "hail", "north", None, 99.0),
    ]
    feature_names = "temperature humidity wind weather=sun weather=rain district=north weekday=0 weekday=2 month=1 hour growth"
    values_by_id = {
        1: [0.6, 0, 0.8, 1, 0, 0, 1, 0, 1, 0, 10],
        2: [0, 0, 0, 0, 1, 1, 0, 1, 1, 0, 14],
        3: [2 / 3, -1 / 3, 2 / 3, 0, 0, 1, 1, 0, 0, 12, 10 + 2 * 882.5],
    }
    expected = [
        (key, *feature)
        for key, values in values_by_id.items()
        for feature in zip(feature_names.split(), values, strict=True)
    ]
    assert_rows_equal(
        jobs.mixed_feature_union(spark, blank.write("demand_log", rows)), expected
    )


def test_pair_profile_writes_first_five_pairs(spark, blank, output):
    blank.write(
        "question_pairs",
        [(key, key, 0, f"question {key}", "other", 0) for key in range(9, 0, -1)],
    )
    jobs.pair_profile(spark, blank, output)
    header, *lines = (output / "first_pairs.txt").read_text().splitlines()
    assert header.startswith("pair_id") and [line.split("'")[1] for line in lines] == [
        f"question {n}" for n in "12345"
    ]
