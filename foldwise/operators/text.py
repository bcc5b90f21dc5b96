"""Text features and a multinomial naive Bayes classifier trained on them.

Documents are rows with a unique `id` and a `text` column, which is never truncated. Vocabularies are
kept as DataFrames, so their size is not limited by the memory of a single machine.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import evaluate_once, sigmoid
from foldwise.functions.strings import text_or_empty, words
from foldwise.functions.vectors import weighted_sum_sql
from foldwise.operators.learners import require_two_classes
from foldwise.operators.lookups import lookup_join
from foldwise.runtime import (
    BROADCAST_ROWS,
    BROADCAST_TEXT_BYTES,
    cached,
    checkpoint_to_shared_dir,
    dealt,
    staged,
    choose_partition_count,
    run_concurrently,
)

# Document-level count features.
TEXT_METRIC_COLUMNS = ("n_chars", "n_words", "n_misspelled")
# Target text bytes per counting task and terms per sorting task. Compressed file size predicts neither.
TEXT_BYTES_PER_TASK = 8 * 2**20
TERMS_PER_TASK = 1_000_000


def _count_terms(input_df: DataFrame, terms: str, keep: Sequence[str]) -> DataFrame:
    """Return one row per input row and distinct array element (`term`), with its count `tf`.

    The array is sorted and run-length encoded, so counting needs no shuffle. An empty
    array produces one row with a null term.
    """
    boundaries_sql = "filter(sequence(0, size(_sorted)), at -> NOT get(_sorted, at) <=> get(_sorted, at - 1))"
    sorted_df = input_df.select(
        *keep, evaluate_once(F.sort_array(terms)).alias("_sorted")
    )
    boundaries_df = sorted_df.withColumn(
        "_changes", evaluate_once(F.expr(boundaries_sql))
    )
    run_ends_sql = "slice(_changes, 2, size(_changes))"
    runs_df = boundaries_df.selectExpr(
        "*", f"posexplode_outer({run_ends_sql}) AS (_run, _end)"
    )
    return runs_df.selectExpr(
        *keep, "_sorted[_end - 1] AS term", "coalesce(_end - _changes[_run], 0L) AS tf"
    )


def ngram_counts(documents: DataFrame, max_n: int = 2) -> DataFrame:
    """Return the `term_count` of each word n-gram (`term`) per document, for `n` from 1 to `max_n`."""
    stack_args = ["1, words"]
    for n in range(2, max_n + 1):
        next_words_sql = ", ".join(
            f"' ', words[at + {offset}]" for offset in range(1, n)
        )
        start_words_sql = f"slice(words, 1, greatest(size(words) - {n - 1}, 0))"
        stack_args.append(
            f"{n}, transform({start_words_sql}, (word, at) -> concat(word, {next_words_sql}))"
        )
    tokenized_df = documents.select("id", evaluate_once(words("text")).alias("words"))
    ngrams_df = tokenized_df.selectExpr(
        "id", f"stack({max_n}, {', '.join(stack_args)}) AS (n, terms)"
    )
    counts_df = _count_terms(ngrams_df, "terms", ["id", "n"]).filter("tf > 0")
    return counts_df.selectExpr("id", "term", "n", "tf AS term_count")


def count_words(documents: DataFrame, *keep: str) -> DataFrame:
    """Return the count `tf` of each word (`term`) per document. A document without words gets one null-term row."""
    return _count_terms(
        documents.withColumn("words", words("text")), "words", ["id", *keep]
    )


def _repartition_by_document(documents: DataFrame) -> DataFrame:
    """Repartition by id before tokenizing, which is cheaper than shuffling the exploded words for a window."""
    return dealt(documents, "id")


def with_term_facts(
    terms: DataFrame,
    vocabulary: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join a materialized vocabulary that has one row per `term` with its document frequency `df`.

    A few terms appear in most documents and would skew a shuffle join. If the vocabulary is too large
    to broadcast, only short terms with over 1/broadcast_rows of all occurrences are broadcast; there can
    be at most `broadcast_rows` of them. The remaining rows are sort-merge joined on term and then
    repartitioned by document, using `tasks` partitions if given.
    """
    n_terms, n_occurrences, n_bytes = vocabulary.agg(
        F.count("*"), F.sum("df"), F.sum(F.octet_length("term"))
    ).first()
    if n_terms <= broadcast_rows and (n_bytes or 0) <= BROADCAST_TEXT_BYTES:
        return terms.join(F.broadcast(vocabulary), "term", "left")
    is_short = F.octet_length("term") <= BROADCAST_TEXT_BYTES / broadcast_rows
    frequent_df = vocabulary.filter(
        (F.col("df") > n_occurrences / broadcast_rows) & is_short
    )
    broadcast_joined_df = terms.join(F.broadcast(frequent_df), "term", "left")
    is_resolved = F.col("df").isNotNull() | F.col("term").isNull()
    unmatched_df = broadcast_joined_df.filter(~is_resolved).select(*terms.columns)
    if tasks:
        unmatched_df, vocabulary = (
            side.repartition(tasks, "term") for side in (unmatched_df, vocabulary)
        )
    merge_joined_df = unmatched_df.join(vocabulary.hint("merge"), "term", "left")
    return broadcast_joined_df.filter(is_resolved).unionByName(
        merge_joined_df.repartition(tasks, "id")
        if tasks
        else _repartition_by_document(merge_joined_df)
    )


def _tf_idf_weight(documents: int) -> Column:
    """Return the smoothed TF-IDF weight, or null for an out-of-vocabulary term."""
    return F.expr(f"tf * (ln({1 + documents} / (1 + df)) + 1)")


def _normalized_weight(documents: int) -> Column:
    """Return the TF-IDF weight, L2-normalized within each document."""
    weight = _tf_idf_weight(documents)
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("id")))


def compute_tf_idf(documents: DataFrame) -> DataFrame:
    """Return `tf`, `df` and L2-normalized `weight` per document and `term`. N includes documents without words."""
    spark, (n_documents, n_bytes) = (
        documents.sparkSession,
        documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first(),
    )
    partitioned_df = documents.repartition(
        max(
            choose_partition_count(spark),
            math.ceil((n_bytes or 0) / TEXT_BYTES_PER_TASK),
        ),
        "id",
    )
    tokens_df = partitioned_df.select("id", F.explode(words("text")).alias("term"))
    counts_df = staged(tokens_df.groupBy("id", "term").agg(F.count("*").alias("tf")))
    n_partitions = max(
        choose_partition_count(spark), math.ceil(counts_df.count() / TERMS_PER_TASK)
    )
    vocabulary = checkpoint_to_shared_dir(
        counts_df.groupBy("term").agg(F.count("*").alias("df"))
    )
    terms_df = with_term_facts(
        counts_df.repartition(n_partitions, "id"), vocabulary, tasks=n_partitions
    )
    return terms_df.select(
        "id", "term", "tf", "df", _normalized_weight(n_documents).alias("weight")
    )


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate the lexicon's `word` column to produce the join key `term`."""
    terms_df = lexicon.select(F.lower(F.trim("word")).alias("term")).dropna().distinct()
    return checkpoint_to_shared_dir(terms_df.withColumn("known", F.lit(True)))


def _join_lexicon(terms: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
    return lookup_join(terms, known, "term", F.struct(*keys), known.count())


def compute_text_metrics(
    documents: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `n_chars` (code points), `n_words` and `n_misspelled` (words not in the lexicon) per document."""
    with_length_df = documents.withColumn(
        "n_chars", evaluate_once(F.length(text_or_empty("text")))
    )
    tokens_df = with_length_df.select(
        *keys, "n_chars", F.explode_outer(words("text")).alias("term")
    )
    return (
        _join_lexicon(tokens_df, normalize_lexicon(lexicon), *keys)
        .groupBy(*keys, "n_chars")
        .agg(
            F.expr("int(count(term)) AS n_words"),
            F.expr("int(count(term) - count(known)) AS n_misspelled"),
        )
    )


def _aggregate_terms_by_class(documents: DataFrame, total: int) -> DataFrame:
    """Return each term's `df` and its per-class weight and count totals: `weight0`, `weight1`, `tf0`, `tf1`."""
    with cached(
        count_words(_repartition_by_document(documents), "label").filter("tf > 0")
    ) as counts_df:
        vocabulary = checkpoint_to_shared_dir(
            counts_df.groupBy("term").agg(F.count("*").alias("df"))
        )
        weighted_df = with_term_facts(counts_df, vocabulary).withColumn(
            "weight", _normalized_weight(total)
        )
        sum_exprs = [
            f"sum(if(label = {c}, {name}, 0)) AS {name}{c}"
            for name in ("weight", "tf")
            for c in (0, 1)
        ]
        return checkpoint_to_shared_dir(
            weighted_df.groupBy("term", "df").agg(*map(F.expr, sum_exprs))
        )


@dataclass(frozen=True)
class TextBayesModel:
    """Binary multinomial naive Bayes on TF-IDF weights followed by the `TEXT_METRIC_COLUMNS`.

    Each feature has a log-likelihood ratio, stored in the vocabulary's `ratio` column for terms
    and in `measure_ratios` for text metrics.
    """

    vocabulary: DataFrame
    lexicon: DataFrame
    documents: int
    prior_log_odds: float
    measure_ratios: Sequence[float]

    @classmethod
    def fit(
        cls, documents: DataFrame, lexicon: DataFrame, smoothing: float = 1.0
    ) -> "TextBayesModel":
        """Fit on documents with a 0/1 `label`."""
        class_stats_df = documents.groupBy("label").agg(
            F.count("*"), F.sum(F.length(text_or_empty("text")))
        )
        lexicon_df, class_stats = run_concurrently(
            documents.sparkSession,
            lambda: normalize_lexicon(lexicon),
            class_stats_df.collect,
        )
        _, class_counts, n_chars = (
            np.array(sorted(class_stats), np.int64).reshape(-1, 3).T
        )
        require_two_classes(class_counts)
        vocabulary = _aggregate_terms_by_class(documents, class_counts.sum())
        n_terms, *class_sums = (
            vocabulary.join(lexicon_df, "term", "left")
            .selectExpr(
                "count(*)",
                "array(sum(weight0), sum(weight1))",
                "array(sum(tf0), sum(tf1))",
                "array(sum(if(known, 0, tf0)), sum(if(known, 0, tf1)))",
            )
            .first()
        )
        weights, n_words, n_misspelled = np.nan_to_num(np.array(class_sums, float))
        smoothed_metrics = np.array([n_chars, n_words, n_misspelled]) + smoothing
        # A feature's likelihood is its smoothed sum divided by the class total, a denominator shared by all features.
        class_totals = weights + smoothing * n_terms + smoothed_metrics.sum(axis=0)
        log_normalizer = math.log(class_totals[0] / class_totals[1])
        log_ratio = (
            F.log((F.col("weight1") + smoothing) / (F.col("weight0") + smoothing))
            + log_normalizer
        )
        return cls(
            vocabulary=vocabulary.select("term", "df", log_ratio.alias("ratio")),
            lexicon=lexicon_df,
            documents=int(class_counts.sum()),
            prior_log_odds=math.log(class_counts[1] / class_counts[0]),
            measure_ratios=np.log(smoothed_metrics[:, 1] / smoothed_metrics[:, 0])
            + log_normalizer,
        )

    def chance(self, documents: DataFrame) -> DataFrame:
        """Return the class 1 `probability` per distinct document. Unseen words affect only the text metrics."""
        deduplicated_df = _repartition_by_document(documents).distinct()
        with_length_df = deduplicated_df.withColumn(
            "n_chars", evaluate_once(F.length(text_or_empty("text")))
        )
        counts_df = count_words(with_length_df, "n_chars")
        terms_df = _join_lexicon(
            with_term_facts(counts_df, self.vocabulary), self.lexicon, "id"
        )
        totals_df = (
            terms_df.withColumn("weight", _tf_idf_weight(self.documents))
            .groupBy("id", "n_chars")
            .agg(
                F.expr(
                    "coalesce(sum(weight * ratio) / sqrt(sum(weight * weight)), 0D) AS evidence"
                ),
                F.expr("sum(tf) AS n_words"),
                F.expr("sum(if(known, 0, tf)) AS n_misspelled"),
            )
        )
        log_odds = F.expr(
            f"evidence + {weighted_sum_sql(TEXT_METRIC_COLUMNS, self.measure_ratios, self.prior_log_odds)}"
        )
        return totals_df.select("id", sigmoid(log_odds).alias("probability"))
