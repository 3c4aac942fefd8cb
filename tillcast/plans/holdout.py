"""Persisted train/holdout split of the prepared history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.measures import to_root_scale
from tillcast.models.forecaster import exceeds_mllib_limit
from tillcast.operators.cleaning import clean
from tillcast.operators.splits import Fold, Period, validation_fold
from tillcast.plans.preparation import FEATURE_COLUMNS, training_features
from tillcast.schemas import LAG_INPUTS, ddl
from tillcast.settings import Settings
from tillcast.sources.commits import CommitLog
from tillcast.sources.files import Folder, digest
from tillcast.sources.tables import checksum, create_small_dataframe

TRAIN = "train"
HOLDOUT = "holdout"

_SCHEMA = f"{ddl([*FEATURE_COLUMNS, 'label'])}, split_name string"
# Dictionary encoding ids and amounts is slower than compressing the plain values.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("row_id", "sales", "label", *LAG_INPUTS)
    },
}


@dataclass(frozen=True)
class Split:
    """Feature rows on disk, partitioned by ``split_name``, and the settings that produced them."""

    spark: SparkSession
    path: str
    settings: Settings
    training: Period
    holdout: Period

    @classmethod
    def write(
        cls, history: DataFrame, stores: DataFrame, path: str, settings: Settings
    ) -> "Split":
        """Build features, split them by date and write them to a new directory.

        Raises ``ValueError`` if the training or holdout set is empty.
        """
        labelled = history.where(F.col("sales").isNotNull())
        period = Period.of(clean(labelled, settings.cleaning))
        training, holdout = period.split(settings.holdout_share)
        if not training or not holdout:
            raise ValueError(
                f"holding out {settings.holdout_share} of {len(period)} dates leaves a side empty"
            )
        df = training_features(labelled, stores, settings.cleaning, settings.features)
        df = df.withColumns(
            {
                "label": to_root_scale(F.col("sales")),
                "split_name": F.when(training.holds(), TRAIN).otherwise(HOLDOUT),
            }
        )
        if settings.parameters is None and exceeds_mllib_limit(training.row_count):
            # Cluster rows by fold so the hyperparameter search can skip other folds' Parquet pages.
            fold = validation_fold(training.expanding_folds(settings.search.folds))
            sorted_df = df.withColumn("_fold", fold).sortWithinPartitions(
                "split_name", "_fold"
            )
            df = sorted_df.drop("_fold")
        df.write.options(**_WRITE_OPTIONS).partitionBy("split_name").parquet(
            f"{path}/rows"
        )
        rows_per_date = dict(
            zip(map(str, period.dates), period.rows_per_date, strict=True)
        )
        Folder(history.sparkSession, path).write_json(
            "split.json",
            {"settings": settings.to_dict(), "rows_per_date": rows_per_date},
        )
        return cls(history.sparkSession, path, settings, training, holdout)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Split":
        metadata = Folder(spark, path).read_json("split.json")
        settings = Settings.from_dict(metadata["settings"])
        counts = metadata["rows_per_date"]
        period = Period(tuple(map(date.fromisoformat, counts)), tuple(counts.values()))
        return cls(spark, path, settings, *period.split(settings.holdout_share))

    def rows(self, split_name: str | None = None) -> DataFrame:
        """Read all rows, or only ``TRAIN`` or ``HOLDOUT`` using partition pruning."""
        if split_name not in (None, TRAIN, HOLDOUT):
            raise ValueError(
                f"a split has the sides {TRAIN!r} and {HOLDOUT!r}, not {split_name!r}"
            )
        df = self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/rows")
        return df if split_name is None else df.where(F.col("split_name") == split_name)


def save_split(
    history: DataFrame,
    stores: DataFrame,
    root: str,
    settings: Settings = Settings(),
    name: str | None = None,
) -> str:
    """Save a split under ``root`` and return its name, which defaults to a timestamp."""
    commit_log = CommitLog(history.sparkSession, root, "split")
    split = Split.write(history, stores, commit_log.draft(), settings)
    row_counts = {
        "train_rows": split.training.row_count,
        "holdout_rows": split.holdout.row_count,
    }
    return commit_log.publish(split.path, row_counts, name).name


def load_split(spark: SparkSession, root: str, name: str | None = None) -> Split:
    """Load the named or latest committed split, raising ``FileNotFoundError`` if there is none."""
    return Split.read(spark, CommitLog(spark, root, "split").find(name).path)


def get_or_create_split(
    history: DataFrame, stores: DataFrame, root: str, settings: Settings
) -> Split:
    """Return the split under ``root`` for these exact inputs and settings, creating it if needed."""
    fingerprint = digest([settings.to_dict(), checksum(history), checksum(stores)])
    try:
        split = load_split(history.sparkSession, root, fingerprint)
    except FileNotFoundError:
        save_split(history, stores, root, settings, fingerprint)
        split = load_split(history.sparkSession, root, fingerprint)
    return split


def summarize_folds(cleaned_df: DataFrame, folds: list[Fold]) -> DataFrame:
    """Return each fold's train/validation date ranges and row counts, and its validation sales."""
    fold_bounds = create_small_dataframe(
        cleaned_df.sparkSession,
        (
            (
                fold.number,
                fold.fit.first,
                fold.fit.last,
                fold.valid.first,
                fold.valid.last,
            )
            + (fold.fit.row_count, fold.valid.row_count)
            for fold in folds
        ),
        "fold int, fit_first date, fit_last date, valid_first date, valid_last date, "
        "fit_rows bigint, valid_rows bigint",
    )
    validation_sales = cleaned_df.groupBy(validation_fold(folds).alias("fold")).agg(
        F.sum("sales").alias("valid_sales")
    )
    return fold_bounds.join(validation_sales, "fold")
