"""Jobs that score, filter, deduplicate and tokenise a text corpus.

Each job takes a SparkSession and a folder of Parquet tables, and returns one row per input row. Large results are
reported as SHA-256 digests, which are cheap to store and compare between runs; the operators return them in full.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrays import flatten_lists
from foldwise.llm.columns import with_expensive_column, chunked_udf
from foldwise.llm.decontamination import is_contaminated, with_benchmark_overlap
from foldwise.llm.inputs import (
    is_held_out,
    load_tokenizer,
    read_table,
    read_training_labels,
)
from foldwise.llm.language import fit_language_model
from foldwise.llm.pii import fit_pii_model
from foldwise.llm.pseudo_likelihood import fit_masked_model
from foldwise.llm.quality import fit_quality_model, log2_bucket
from foldwise.llm.simhash import near_duplicate_groups
from foldwise.llm.top_k import quantize, top_inner_products
from foldwise.llm.toxicity import fit_toxicity_model
from foldwise.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from foldwise.runtime import repartition_small_input

__all__ = [
    "benchmark_contamination",
    "document_languages",
    "embedding_top_k",
    "personal_data_spans",
    "piece_round_trip",
    "pseudo_likelihood_scores",
    "quality_scores",
    "simhash_components",
    "toxicity_scores",
    "url_verdicts",
]

MIN_QUALITY_SCORE = 0.7


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, folder, "documents").select("doc_id", "text", *columns)
    )


def toxicity_scores(
    spark: SparkSession,
    folder: str,
    terms: str = "",
    threshold: float = 0.5,
    max_examples: int = 30_000,
) -> DataFrame:
    """Score each document for toxicity with a model trained on an 80% split of `labels.toxic`.

    The space-separated `terms` are added to the learned lexicon. Returns `doc_id`, `held_out`, `score`,
    `predicted` and the matched `terms`, comma-separated.
    """
    docs = _read_documents(spark, folder)
    held_out = is_held_out(5, 0)
    labels = read_training_labels(spark, folder, "toxic", held_out)
    model = fit_toxicity_model(docs, labels, terms.split(), max_examples=max_examples)
    return with_expensive_column(docs, "found", model.judge("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"),
        F.array_join("found.terms", ",").alias("terms"),
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(lists)
    packed = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(packed[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def piece_round_trip(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model, including BOS and EOS ids, and decode it again.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of little-endian 32-bit ids) and `decoded_sha256` (of UTF-8).
    """
    tokenizer = load_tokenizer(model_file)
    return with_expensive_column(
        _read_documents(spark, folder), "ids", tokenizer.encode("text")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        chunked_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def embedding_top_k(
    spark: SparkSession, folder: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each embedding whose id is a multiple of `query_step`.

    Components are quantised to floor(1024 x), so scores are exact. Returns `query_id`, `rank`, `vec_id` and `score`.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantize("embedding").alias("vector")
    )
    neighbours = top_inner_products(
        vectors.filter(F.col("id") % query_step == 0), vectors, k
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_score(
    spark: SparkSession, docs: DataFrame, folder: str, max_examples: int = 12_000
) -> Column:
    """Fit a model on a 75% split of `labels.quality`, with `n_chars` as the only metadata, and return its score column."""
    labels = read_training_labels(spark, folder, "quality", is_held_out(4, 2))
    metadata = [log2_bucket("n_chars")]
    return fit_quality_model(docs, labels, metadata, max_examples=max_examples).score(
        "text", metadata
    )


def quality_scores(
    spark: SparkSession,
    folder: str,
    threshold: float = MIN_QUALITY_SCORE,
    max_examples: int = 12_000,
) -> DataFrame:
    """Score each document for quality with a model trained on a 75% split of `labels.quality`.

    Returns `doc_id`, `held_out`, `score` and `predicted`.
    """
    docs = _read_documents(spark, folder, "n_chars")
    scored = with_expensive_column(
        docs, "score", quality_score(spark, docs, folder, max_examples)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(4, 2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Measure each document's overlap with the `benchmark` items, using n-grams of `window` words.

    Returns `doc_id`, `n_words`, `n_hit`, `n_items`, `items_sha256` (of the comma-separated ids, sorted as strings),
    `contaminated` and `removal_spans`, as comma-separated start:end code point offsets.
    """
    overlaps = with_benchmark_overlap(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        window=window,
    )
    spans = F.transform(
        "overlap.spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return overlaps.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap"), one_word_in).alias("contaminated"),
        F.array_join(spans, ",").alias("removal_spans"),
    )


def simhash_components(
    spark: SparkSession, folder: str, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most `distance` bits.

    Returns `doc_id`, the `fingerprint` as 16 hex digits, and `component_id`, the group's smallest id.
    """
    groups = near_duplicate_groups(
        _read_documents(spark, folder), shingle=shingle, distance=distance
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_spans(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Detect personally identifiable information (PII) in each document.

    Returns `doc_id`; `n_email`, `n_ip`, `n_card` and `n_phone`, which count the spans flagged `certain`;
    `base_sha256`, the digest of those spans; and all `spans`. Spans are formatted as comma-separated
    kind:start:end, with offsets in code points.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, folder)
    certain_spans = F.filter("found", lambda span: span["certain"])
    return with_expensive_column(
        docs, "found", fit_pii_model(docs).spans("text", threshold)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def document_languages(
    spark: SparkSession, folder: str, max_passages: int = 40_000
) -> DataFrame:
    """Predict each document's language with a model trained on the `lang` labels of a 75% split.

    Returns `doc_id`, `held_out`, `lang_pred` (`und` for text with no letters), the calibrated `score`, and whether
    the prediction is `rejected` for low confidence.
    """
    docs = _read_documents(spark, folder, "lang")
    held_out = is_held_out(4, 2)
    model = fit_language_model(docs.filter(~held_out), max_passages=max_passages)
    return with_expensive_column(docs, "found", model.identify("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def pseudo_likelihood_scores(
    spark: SparkSession, folder: str, mask_rate: float = 1.0, passes: int = 3
) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the whole corpus.

    Returns `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity`.
    """
    docs = _read_documents(spark, folder)
    return fit_masked_model(docs, mask_rate=mask_rate, passes=passes).score(docs)


def url_verdicts(
    spark: SparkSession,
    folder: str,
    allow: tuple[str, ...] = ("com/", "www.example.com/en/"),
    block: tuple[str, ...] = ("example.com/en/", "net/es/", "net/fr/"),
    labelled: str | None = None,
) -> DataFrame:
    """Allow or block each page's URL using the longest matching host/path rule, falling back to boosted trees.

    The trees are trained on the Parquet table of `url` and `verdict` at `labelled` or, by default, on the pages
    labelled by blocklisted keywords in their hosts. Returns `page_id`, `host`, `path`, `rule`, `verdict` and the
    model's `score`.
    """
    rules = [
        Rule.parse(verdict, pattern)
        for verdict, patterns in ((ALLOW, allow), (BLOCK, block))
        for pattern in patterns
    ]
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    examples = spark.read.parquet(labelled) if labelled else label_by_keywords(pages)
    return classify_urls(repartition_small_input(pages), rules, fit_url_model(examples))
