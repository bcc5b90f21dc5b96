"""Labels partitioned by hash bucket, so joins with small micro-batches can use partition pruning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.plans.members.inputs import read_labels
from foldwise.runtime import prepare_lookup_table
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source, read_table, get_table_locations

# Number of consecutive IDs hashed to the same bucket, since rows tend to be scored in ID order.
_ID_BLOCK_SIZE = 256


def _row_id_bucket(n_buckets: int) -> Column:
    return F.pmod(F.hash(F.expr(f"row_id div {_ID_BLOCK_SIZE}")), n_buckets).alias(
        "bucket"
    )


@dataclass(frozen=True)
class LabelBuckets:
    """A table of `row_id` and `label`, partitioned into `buckets` hash buckets."""

    table: DataFrame
    buckets: int

    @classmethod
    def store(
        cls, source: Source, job_output: JobOutput, bucket_labels: int
    ) -> "LabelBuckets":
        """Write the `labels` table, or reuse it if the training data and bucket count are unchanged."""
        spark = job_output.spark
        n_buckets = (
            read_table(spark, source, "training_rows").count() // bucket_labels + 1
        )

        def build_labels() -> DataFrame:
            return (
                read_labels(spark, source)
                .select("*", _row_id_bucket(n_buckets))
                .repartition(n_buckets, "bucket")
            )

        inputs = get_table_locations(spark, source, "training_rows")
        return cls(
            job_output.stage(
                "labels", build_labels, inputs, ["bucket"], buckets=n_buckets
            ),
            n_buckets,
        )

    def attach(self, scores_df: DataFrame) -> DataFrame:
        """Inner join cached scores to their labels on `row_id`, reading only the required buckets."""
        bucket_counts = dict(
            scores_df.groupBy(_row_id_bucket(self.buckets)).count().collect()
        )
        labels_df = self.table.filter(
            f"bucket IN ({', '.join(map(str, [-1, *bucket_counts]))})"
        ).drop("bucket")
        return labels_df.join(
            prepare_lookup_table(scores_df, sum(bucket_counts.values())), "row_id"
        )
