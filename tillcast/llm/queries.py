"""Queries that run each operator with its production parameters on a data directory's tables.

The results are audit reports, with digests in place of the texts or token ids an operator outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import find_contamination
from tillcast.llm.jaccard import near_copy_groups
from tillcast.llm.lines import find_repeated_lines
from tillcast.llm.neighbours import nearest_neighbours
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tillcast.llm.secret_scan import BASE_RULES, scan_secrets
from tillcast.llm.sharding import assign_shards
from tillcast.llm.substrings import remove_repeated_substrings
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.llm.tokens import Encoding
from tillcast.sources.files import Folder
from tillcast.sources.scratch import new_scratch_path

N_SHARDS = 16
QUERY_SAMPLE_INTERVAL = 100


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, plus base-rule counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out of training to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the classifier on the labelled documents, excluding the held-out set."""
    train_labels = table(spark, data_dir, "labels").where(~is_held_out())
    return QualityClassifier.fit(table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good and whether it meets the threshold."""
    scored = quality_classifier(spark, data_dir).score(
        table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard threshold 0.75, five-word shingles)."""
    return near_copy_groups(table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document as a repeat of an earlier 100-byte substring."""
    return remove_repeated_substrings(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size.

    Adding a shard reassigns the documents from scratch, so ``grown_shard`` is always null.
    """
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    return assign_shards(table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(vectors, queries).withColumnRenamed("distance", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with documents containing at least 75% of its five-word shingles."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen runs of three lines or eight words."""
    deduplicated = find_repeated_lines(table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each piece's ``ids`` and position."""
    packing = pack_documents(
        docs, _load_encoding(docs, tokenizer_dir, "byte_bpe_50k.json", end_id=0)
    )
    digests = packing.pieces.withColumn("ids_crc32", F.crc32("ids"))
    return digests.join(packing.places, ["key", "piece"]).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_report`` for all documents, keeping only digests of the token ids."""
    return packing_report(table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and report what is read back for each."""
    docs = table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "token-ids")
    write_token_files(
        docs, _load_encoding(docs, tokenizer_dir, "word_bpe_49k.json", end_id=1), path
    )
    Folder(spark, path).remove_on_exit()
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _load_encoding(
    docs: DataFrame, tokenizer_dir: str | None, filename: str, end_id: int
) -> Encoding:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    return Encoding.load(docs.sparkSession, path, end_id)
