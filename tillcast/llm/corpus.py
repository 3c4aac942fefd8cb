"""Document representation and helpers shared by the text operators.

Operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, these rules apply:

- Every row is a document, so a repeated row is a duplicate of its first occurrence.
- Documents are ordered by ``doc_id``, nulls last. Ties keep their input order.
- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Other columns are never inspected. When passed through, they are nested in the ``document``
  struct or are the only output columns, so their names cannot collide.
- An empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.joins import lookup_join
from tillcast.sources.scratch import scratch_scope, stage

WORKING_SPARK_CONF = {
    # Clean up shuffle files so a multi-step job only needs enough disk for its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default batch size assumes short rows; long texts would make each batch tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
MAX_BROADCAST_VALUES = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """Documents identified by a unique, non-null ``key`` that increases in document order.

    ``rows`` has the columns ``key``, ``doc_id``, ``text`` and ``document``.
    """

    rows: DataFrame
    keys_are_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Key documents by ``doc_id`` if it is unique and non-null, else stage surrogate keys."""
        df = wrap_documents(docs)
        n_rows, n_distinct_ids = df.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if n_rows == n_distinct_ids:
            return cls(df.withColumn("key", F.col("doc_id")), keys_are_ids=True)
        indexed_df = df.withColumn("key", F.monotonically_increasing_id())
        sorted_df = indexed_df.orderBy(F.asc_nulls_last("doc_id"), "key")
        keyed_df = sorted_df.withColumn("key", F.monotonically_increasing_id())
        return cls(stage(keyed_df, "numbered-documents"), keys_are_ids=False)

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("key", "text")

    def text_bytes(self) -> int:
        return self.rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def with_ids(
        self, df: DataFrame, key_col: str = "key", id_col: str = "doc_id"
    ) -> DataFrame:
        """Add ``id_col`` with the document ID for each key in ``key_col``."""
        if self.keys_are_ids:
            return df.withColumn(id_col, F.col(key_col))
        id_lookup = self.rows.select(
            F.col("key").alias(key_col), F.col("doc_id").alias(id_col)
        )
        return lookup_join(df, id_lookup, [key_col])

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in the staged table ``excluded_df``."""
        excluded_keys = broadcast_if_small(excluded_df.select("key"))
        return self.rows.join(excluded_keys, "key", "left_anti").select("document.*")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the full input row as the ``document`` struct."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.struct("*").alias("document"),
    )


def broadcast_if_small(
    staged_df: DataFrame, values_per_row: Column | int = 1
) -> DataFrame:
    """Count a table's values and add a broadcast hint if it has at most ``MAX_BROADCAST_VALUES``.

    Broadcasting avoids shuffling the document text. Larger tables fall back to a shuffle join.
    """
    n_values = staged_df.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    return F.broadcast(staged_df) if n_values <= MAX_BROADCAST_VALUES else staged_df


@contextmanager
def working_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a ``scratch_scope`` with ``WORKING_SPARK_CONF`` temporarily applied to the session."""
    with ExitStack() as exit_stack, scratch_scope() as stage_result:
        for name, value in WORKING_SPARK_CONF.items():
            # Unset on exit: an explicitly set default would override limits chosen by later jobs.
            if spark.conf.get(name, None) is None:
                exit_stack.callback(spark.conf.unset, name)
            else:
                exit_stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield stage_result


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into an array lambda, where it is re-evaluated for
    every element. Lambda variables are never inlined.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def hash_bucket(value: str | Column, n_buckets: int) -> Column:
    """Hash ``value`` into [0, ``n_buckets``). Unlike a random bucket, it is stable on retries."""
    return F.pmod(F.xxhash64(value), F.lit(n_buckets))


def required_partitions(total_size: float, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` for ``total_size``, at least 1."""
    return max(1, int(-(-total_size // partition_size)))
