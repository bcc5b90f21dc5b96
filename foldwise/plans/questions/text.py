"""Jobs that extract text features and use them to classify question pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.strings import text_or_empty
from foldwise.operators import text
from foldwise.runtime import repartition_small_input
from foldwise.sources.tables import Source, read_table


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "documents").withColumnRenamed("doc_id", "id")


def _concat_pair_text() -> Column:
    return F.concat_ws(
        " ", text_or_empty("question1"), text_or_empty("question2")
    ).alias("text")


def ngram_counts(spark: SparkSession, source: Source, *, longest: int = 2) -> DataFrame:
    """Count the word n-grams in each document, for n from 1 to `longest`."""
    return text.ngram_counts(
        repartition_small_input(_read_documents(spark, source), "id"), longest
    ).withColumnRenamed("id", "doc_id")


def tf_idf_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Compute smoothed TF-IDF weights for each document, normalised to unit length."""
    return text.compute_tf_idf(_read_documents(spark, source)).withColumnRenamed(
        "id", "doc_id"
    )


def text_length_misspellings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each question's length and its number of words missing from the lexicon."""
    pairs_df = repartition_small_input(
        read_table(spark, source, "question_pairs"), "pair_id"
    )
    questions_df = pairs_df.selectExpr(
        "pair_id", "stack(2, 1, question1, 2, question2) AS (side, text)"
    )
    return text.compute_text_metrics(
        questions_df, read_table(spark, source, "lexicon"), ["pair_id", "side"]
    )


def text_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Classify test pairs with multinomial naive Bayes on TF-IDF weights, text length and misspelling counts."""
    pairs_df = read_table(spark, source, "question_pairs").filter(
        "is_duplicate IN (0, 1)"
    )
    train_df = pairs_df.select(
        F.col("pair_id").alias("id"),
        _concat_pair_text(),
        F.col("is_duplicate").alias("label"),
    )
    test_df = read_table(spark, source, "question_tests").select(
        F.col("test_id").alias("id"), _concat_pair_text()
    )
    model = text.TextBayesModel.fit(train_df, read_table(spark, source, "lexicon"))
    return model.chance(test_df).withColumnRenamed("id", "test_id")
