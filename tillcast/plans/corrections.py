"""Apply corrections and late-arriving reports to the stored history and its lag features.

Both tables are partitioned by day, and a change rewrites only the affected partitions. A small
table can be created with a ``span`` of several days per partition.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.lags import lookback_rows
from tillcast.operators.cleaning import clean
from tillcast.operators.features import find_days_for_lag_refresh, with_lag_inputs
from tillcast.operators.joins import lookup_join
from tillcast.operators.membership import KeySet
from tillcast.operators.versions import latest_per_key
from tillcast.schemas import REPORT_COLUMNS, ddl
from tillcast.settings import SAME_DAY_DIFFERENCES, CleaningRules
from tillcast.sources.scratch import scratch_scope, stage
from tillcast.sources.tables import read_parquet_dirs
from tillcast.sources.versioned import VersionedTable, partition_by_day

SERIES_COLUMNS = ("store", "sale_date", "sales")
FEATURE_VALUES = (*SERIES_COLUMNS, "lag1", "lag7", "rolling_3", "rolling_7")

_HISTORY_SCHEMA = f"{ddl(['row_id', *REPORT_COLUMNS])}, origin string, update_id bigint, version_at timestamp"
_CHANGES = "changed-reports"


def open_history_table(spark: SparkSession, root: str, span: int = 1) -> VersionedTable:
    """Open the history table, which holds the current version of each report and its origin."""
    return VersionedTable(spark, root, _HISTORY_SCHEMA, partition_by_day(span))


def open_features_table(
    spark: SparkSession, root: str, span: int = 1
) -> VersionedTable:
    """Open the table of lag features for reports that pass cleaning."""
    return VersionedTable(
        spark, root, ddl(["row_id", *FEATURE_VALUES]), partition_by_day(span)
    )


def as_originals(reports: DataFrame) -> DataFrame:
    """Convert reports to the history schema, marking them as original versions."""
    return reports.select(
        "row_id",
        *REPORT_COLUMNS,
        F.lit("original").alias("origin"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.col("received_at").alias("version_at"),
    )


def winning_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update per report, if it is an insert or supersedes the stored row.

    The later version takes precedence. Timestamp ties favor an update over an original, then the
    higher update id. ``stored_date`` is the date of the replaced row, or null for an insert.
    """
    latest_updates = latest_per_key(
        updates.withColumnRenamed("updated_at", "version_at"),
        ["row_id"],
        ["version_at", "update_id"],
    )
    version = F.struct("version_at", "update_id")
    # Filter the history to the updated keys first to avoid shuffling the whole table.
    update_keys = KeySet(updates.select("row_id"))
    stored_versions = update_keys.inside(stored).select(
        "row_id",
        version.alias("stored_version"),
        F.col("origin").alias("stored_origin"),
        F.col("sale_date").alias("stored_date"),
    )
    origin = F.when(F.col("stored_origin") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        latest_updates.join(stored_versions, "row_id", "left")
        .where(F.col("stored_version").isNull() | (version > F.col("stored_version")))
        .withColumn("origin", origin)
        .select(*stored.columns, "stored_date")
    )


def corrected_history(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows :func:`merge_updates` would produce, for jobs without a history table."""
    originals = as_originals(reports)
    upserts = stage(
        winning_updates(originals, updates).drop("stored_date"), "winning-updates"
    )
    return originals.join(upserts.select("row_id"), "row_id", "left_anti").unionByName(
        upserts
    )


def merge_updates(history: VersionedTable, updates: DataFrame) -> None:
    """Upsert the updates. Ordering, batching and duplicates do not affect the result."""
    with scratch_scope():
        upserts = stage(winning_updates(history.read(), updates), "winning-updates")
        if upserts.isEmpty():
            return
        # Write the change log before committing, so that no merge is visible without it.
        changelog_dir = (
            history.root / _CHANGES / str(history.version + 1) / uuid.uuid4().hex
        )
        upserts.drop("stored_date").write.parquet(changelog_dir.path)
        _commit_changes(history, upserts, upserts)


def changed_reports(history: VersionedTable, after: int) -> DataFrame:
    """Return the current rows of reports changed by merges since version ``after``.

    The result may include unchanged reports: those logged by an interrupted merge or, if any
    version has no change log, every report that was ever corrected.
    """
    changelog_dir = history.root / _CHANGES
    versions = [str(version) for version in range(after + 1, history.version + 1)]
    if not set(versions) <= set(changelog_dir.names()):
        return history.read().where(F.col("update_id").isNotNull())
    paths = [(changelog_dir / version).path for version in versions]
    changed = read_parquet_dirs(changelog_dir.spark, paths, _HISTORY_SCHEMA)
    current = history.read(history.partitions_of(changed))
    return current.join(changed.select("row_id"), "row_id", "left_semi")


def _commit_changes(
    table: VersionedTable,
    changes: DataFrame,
    new_rows: DataFrame,
    batch: int | None = None,
) -> None:
    """Delete the rows whose ids are in ``changes`` and insert ``new_rows`` in a single commit."""
    dates = changes.select(
        F.explode(F.array("sale_date", "stored_date")).alias("sale_date")
    )
    affected_partitions = table.partitions_of(dates.dropna())
    if affected_partitions:
        with scratch_scope():
            changed_keys = KeySet(changes.select("row_id"))
            unshuffled, shuffled = changed_keys.outside_in_parts(
                table.read(affected_partitions)
            )
            repartitioned = table.gathered(
                shuffled.unionByName(new_rows.select(*unshuffled.columns))
            )
            table.replace(
                unshuffled.unionByName(repartitioned), affected_partitions, batch
            )


def lag_features(
    history: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute lag features for the full history. An incremental refresh must match this result."""
    series = clean(history, rules).select("row_id", *SERIES_COLUMNS)
    return with_lag_inputs(series, SAME_DAY_DIFFERENCES).select(
        "row_id", *FEATURE_VALUES
    )


def sync_features(
    features: VersionedTable,
    history: VersionedTable,
    rules: CleaningRules = CleaningRules(),
) -> None:
    """Build the feature table from the history, or incrementally apply unprocessed merges.

    Only changed reports are cleaned again, so changing ``rules`` requires a new feature table.
    """
    if features.last_batch is None:
        initial_features = features.gathered(lag_features(history.read(), rules))
        features.replace(initial_features, batch=history.version)
    elif features.last_batch < history.version:
        changed = changed_reports(history, after=features.last_batch)
        refresh_features(
            features, stage(changed, "changed-reports"), rules, history.version
        )


def refresh_features(
    features: VersionedTable,
    reports: DataFrame,
    rules: CleaningRules = CleaningRules(),
    history_version: int | None = None,
) -> DataFrame:
    """Incrementally refresh the stored features from the current versions of the given reports.

    Returns the rows that were ``added``, ``changed`` or ``removed``, with their new values.
    Reports that were already applied have no effect, so the refresh is idempotent.
    """
    with scratch_scope() as stage_result:
        changes = stage_result(
            _compute_feature_changes(features.read(), reports, rules), "feature-changes"
        )
    _commit_changes(
        features,
        changes,
        changes.where(F.col("change_kind") != "removed"),
        history_version,
    )
    return changes.drop("stored_date")


def _compute_feature_changes(
    stored: DataFrame, reports: DataFrame, rules: CleaningRules
) -> DataFrame:
    before = F.col("before")
    existing = stored.select(
        "row_id", *SERIES_COLUMNS, F.struct(*FEATURE_VALUES).alias("before")
    )
    report_keys = KeySet(reports.select("row_id"))
    edits = stage(
        _build_report_edits(report_keys.inside(existing), reports, rules),
        "feature-edits",
    )
    series = report_keys.outside(existing).unionByName(
        edits.where("is_kept").select(*existing.columns)
    )
    edited_days = edits.select("store", "sale_date").union(
        edits.select("before.store", "before.sale_date")
    )
    days = stage(
        find_days_for_lag_refresh(
            series, edited_days.dropna(), lookback_rows(diff_shift=0)
        ),
        "edited-days",
    )
    # Extra candidate rows are harmless: every row on an affected day has its full lookback here.
    context_rows = stage(
        KeySet(days.drop("affected")).candidates(series), "rows-around-edits"
    )
    stored_date = before["sale_date"].alias("stored_date")
    recomputed = (
        with_lag_inputs(context_rows, SAME_DAY_DIFFERENCES)
        .where(~before.eqNullSafe(F.struct(*FEATURE_VALUES)))
        .withColumn(
            "change_kind", F.when(before.isNull(), "added").otherwise("changed")
        )
        .select("row_id", "change_kind", *FEATURE_VALUES, stored_date)
    )
    affected = days.where("affected").drop("affected")
    candidates = KeySet(affected).candidates(recomputed)
    upserts = lookup_join(
        candidates, affected, affected.columns, "left_semi", keys_like=context_rows
    )
    deletes = edits.where(~F.col("is_kept") & before.isNotNull()).select(
        "row_id", stored_date, F.lit("removed").alias("change_kind")
    )
    return upserts.unionByName(deletes, allowMissingColumns=True).select(
        *recomputed.columns
    )


def _build_report_edits(
    known: DataFrame, reports: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Join each report id to its cleaned values and stored features, where they exist."""
    report_ids = reports.select("row_id")
    cleaned = clean(reports, rules).select("row_id", *SERIES_COLUMNS)
    stored = known.select("row_id", "before")
    edits = report_ids.join(cleaned, "row_id", "left").join(stored, "row_id", "left")
    return edits.withColumn("is_kept", F.col("store").isNotNull())
