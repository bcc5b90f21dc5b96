"""Classify URLs as allowed or blocked by rules, falling back to gradient-boosted trees on lexical features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.columns import ColumnOrName, sanitize_text
from foldwise.llm.training import hash_sample
from foldwise.operators.lookups import lookup_join
from foldwise.runtime import checkpoint_to_shared_dir

ALLOW, BLOCK = "allow", "block"
# Host keywords for common blocklist categories: gambling, adult, drugs, advertising and piracy.
BLOCKED_KEYWORDS = (
    "casino poker bets betting gambling jackpot lottery adult porn xxx escort pills viagra cialis "
    "ads adserver tracker spam warez torrent"
).split()

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
_SUFFIX_PRIOR_WEIGHT = 20
# The sample size is bounded, and a fixed partition count makes the trees reproducible across clusters.
_TRAINING_TASKS = 4


class Rule(NamedTuple):
    """A verdict for URLs on a lowercase host or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, pattern: str) -> "Rule":
        """Parse a combined host and path prefix, such as `example.org/forum/`."""
        host, slash, path = pattern.partition("/")
        return cls(verdict, host.lower(), slash + path)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased; empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(sanitize_text(url), _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(sanitize_text(url), _URL_PATTERN, 2)


def _apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the matching `rule` and its `verdict`."""
    host, path = F.col("host"), F.col("path")
    rule_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    first_match = F.coalesce(*rule_exprs, F.lit(None).cast("array<string>"))
    parsed_df = df.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed_df.withColumns({"rule": first_match[0], "verdict": first_match[1]})


def _entropy_sql(text_col: str) -> str:
    """Build a SQL expression for the character-level Shannon entropy of a string column, in bits."""
    char_freqs = f"transform(array_distinct(split({text_col}, '')), one -> 1 - length(replace({text_col}, one)) / length({text_col}))"
    return f"if({text_col} = '', 0, aggregate({char_freqs}, 0D, (total, share) -> total - share * log2(share)))"


FEATURE_EXPRS = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "depth": "regexp_count(path, '[^/]+')",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
    "extension_length": "length(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1))",
    "suffix_length": "length(suffix)",
    "suffix_share": "coalesce(suffix_share, 0)",
    "suffix_blocked": "suffix_blocked",
}


def _host_suffix() -> Column:
    return F.substring_index(F.substring_index("host", ".", -1), ":", 1)


@dataclass(frozen=True)
class UrlModel:
    """Global and per-suffix block rates, plus a GBT model if the training data contained both classes."""

    blocked_share: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None = None

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a `features` array computed from `FEATURE_EXPRS`. Requires `url`, `host` and `path` columns."""
        joined_df = lookup_join(
            df.withColumn("suffix", _host_suffix()),
            self.suffixes,
            "suffix",
            F.struct(*df.columns),
        )
        features = F.array(
            *(F.expr(expr).cast("double") for expr in FEATURE_EXPRS.values())
        )
        return joined_df.fillna({"suffix_blocked": self.blocked_share}).select(
            *df.columns, features.alias("features")
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability of being blocked. Requires `url`, `host` and `path` columns."""
        if self.trees is None:
            return df.withColumn("score", F.lit(self.blocked_share))
        scored_df = self.trees.transform(
            self.with_features(df).withColumn("features", array_to_vector("features"))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 100_000,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a URL classifier on the `url` and `verdict` columns.

    Suffix statistics use all rows; the trees are trained on at most `max_examples` distinct rows. Extra columns and
    rows with a null or unknown verdict are ignored. If there is only one class, the model always predicts it; if
    there are no valid rows, it allows every URL.
    """
    valid_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    urls_df = valid_df.select(
        sanitize_text("url").alias("url"),
        (F.col("verdict") == BLOCK).cast("double").alias("label"),
    )
    by_suffix = _apply_rules(urls_df, ()).groupBy(_host_suffix().alias("suffix"))
    counts_df = checkpoint_to_shared_dir(
        by_suffix.agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    )
    total_count, blocked_count = counts_df.agg(F.sum("n"), F.sum("blocked")).first()
    block_rate = blocked_count / total_count if total_count else 0.0
    smoothed_rate = (F.col("blocked") + _SUFFIX_PRIOR_WEIGHT * block_rate) / (
        F.col("n") + _SUFFIX_PRIOR_WEIGHT
    )
    suffix_stats_df = counts_df.select(
        "suffix",
        (F.col("n") / total_count).alias("suffix_share"),
        smoothed_rate.alias("suffix_blocked"),
    )
    model = UrlModel(block_rate, suffix_stats_df)
    if not 0 < block_rate < 1:
        return model
    sample_df = hash_sample(
        urls_df.distinct(), max_examples, "url", "label", total=total_count
    ).repartition(_TRAINING_TASKS)
    train_df = model.with_features(_apply_rules(sample_df, ())).select(
        "label", array_to_vector("features").alias("features")
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minInstancesPerNode=5,
        seed=seed,
    )
    return UrlModel(
        block_rate, suffix_stats_df, classifier.fit(checkpoint_to_shared_dir(train_df))
    )


def label_by_keywords(
    pages_df: DataFrame,
    keywords: Sequence[str] = BLOCKED_KEYWORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak labels when no ground truth exists: a `url` gets a block `verdict` if its host contains a keyword.

    Rules are a poor source of labels. They cover only the sites they list, and trees trained on a rule that blocks
    one section of a domain generalise to blocking the whole domain.
    """
    has_keyword = F.arrays_overlap(
        F.split(extract_host(url_col), "[^a-z]+"),
        F.lit(list(keywords)).cast("array<string>"),
    )
    return pages_df.select(
        F.col(url_col).alias("url"),
        F.when(has_keyword, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    key_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each URL and return its key, `host`, `path`, `rule`, `verdict` and model `score`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the URL is blocked when
    its score exceeds `threshold`. A null URL, or one without `://`, has an empty host and path and falls back to the
    model. The output has one row per input row, including duplicates. Extra columns are ignored.
    """
    scored_df = model.with_score(
        _apply_rules(
            pages_df.select(
                F.col(key_col).alias("id"), sanitize_text(url_col).alias("url")
            ),
            rules,
        )
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored_df.select(
        F.col("id").alias(key_col),
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "score",
    )
