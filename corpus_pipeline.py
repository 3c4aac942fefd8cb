"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve
the input columns. See ``tillcast.llm.corpus`` for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import queries
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.jaccard import drop_near_duplicates
from tillcast.llm.lines import drop_repeated_lines
from tillcast.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the dataset's quality classifier rejects, including null and empty texts."""
    return queries.quality_classifier(spark, sf_dir).keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, drop documents left empty, and recompute ``n_chars``.

    Null and empty input texts pass through unchanged. A null text gets a null ``n_chars``.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of exact or near duplicates, and all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Texts with no words are kept."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token IDs and sequence position. Null or empty text is one EOS token."""
    return queries.packing_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with scratch_scope() as stage_result:
            docs = stage_result(stage_fn(spark, docs, sf_dir), name)
    return docs
