"""Settings for the cleaning, feature and training jobs, with their production defaults."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

# Default hyperparameter search space for each learner.
SEARCH_SPACES = {
    "boosted_trees": {
        "trees": [200, 300, 400],
        "learning_rate": [0.01, 0.03, 0.05, 0.1],
        "max_depth": [5, 8, 12],
        "min_leaf_rows": [1, 5, 10],
        "subsample": [0.7, 0.8, 1.0],
        "min_gain": [0.0, 0.1, 0.5],
    },
    "random_forest": {
        "trees": [100, 200, 300, 400],
        "max_depth": [5, 8, 12, None],
        "min_leaf_rows": [1, 2, 4, 8],
        "inputs_per_split": ["all", "sqrt", "0.8"],
        "bootstrap": [True, False],
    },
}
SEARCH_METHODS = ("random", "grid")

# Trial-run overrides for the expensive hyperparameters in each search space.
TRIAL_DIMENSIONS = {
    "boosted_trees": {"trees": [2, 3, 4]},
    "random_forest": {"trees": [2, 4, 6, 8], "max_depth": [5, 8]},
}
TRIAL_CANDIDATES = 2


@dataclass(frozen=True)
class CleaningRules:
    """Data cleaning rules for reports. Each of the three rules can be toggled independently.

    ``filter_sales`` keeps rows whose ln(1 + sales) is at most ``log_sales_at_most`` or at least
    ``log_sales_at_least``, retaining closed days and normal trading days but not low-sales outliers.
    Either bound may be ``None``. ``filter_customers`` keeps rows below ``customers_below``.
    ``replace_sales`` replaces sales above ``sales_above`` with ``replacement``.
    """

    filter_sales: bool = True
    log_sales_at_most: float | None = 2.0
    log_sales_at_least: float | None = 6.0
    filter_customers: bool = True
    customers_below: int = 7000
    replace_sales: bool = True
    sales_above: int = 40000
    replacement: int = 0

    def __post_init__(self) -> None:
        if (
            self.filter_sales
            and self.log_sales_at_most is None
            and self.log_sales_at_least is None
        ):
            raise ValueError(
                "the sales filter needs at least one bound, or it keeps nothing"
            )


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for lag features.

    With ``diff_shift=1``, differences end at the previous report. With 0 they include the current
    row's sales, which suits historical analysis but causes target leakage. ``across_stores`` lets
    rolling means cross store boundaries, to reproduce feature tables built that way.
    """

    diff_shift: int = 1
    across_stores: bool = False

    def __post_init__(self) -> None:
        if self.diff_shift < 0:
            raise ValueError(
                "diff_shift cannot be negative: differences would see the future"
            )


SAME_DAY_DIFFERENCES = FeatureSettings(diff_shift=0)


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings. ``space`` defaults to the learner's full search space."""

    learner: str = "boosted_trees"
    method: str = "random"
    folds: int = 3
    candidates: int = 30
    space: Mapping[str, Sequence[Any]] | None = None
    concurrent_fits: int = 6

    def __post_init__(self) -> None:
        if self.learner not in SEARCH_SPACES:
            raise ValueError(
                f"unknown learner {self.learner!r}; use one of {list(SEARCH_SPACES)}"
            )
        if self.method not in SEARCH_METHODS:
            raise ValueError(
                f"unknown search method {self.method!r}; use one of {SEARCH_METHODS}"
            )
        if min(self.folds, self.candidates, self.concurrent_fits) < 1:
            raise ValueError("folds, candidates and concurrent_fits must be at least 1")

    @property
    def dimensions(self) -> Mapping[str, Sequence[Any]]:
        return SEARCH_SPACES[self.learner] if self.space is None else self.space

    def trial(self) -> "SearchSettings":
        """Return a copy with few trees and candidates, for a cheap smoke test of a job."""
        return replace(
            self,
            candidates=min(self.candidates, TRIAL_CANDIDATES),
            space={**self.dimensions, **TRIAL_DIMENSIONS[self.learner]},
        )


@dataclass(frozen=True)
class Settings:
    """Complete configuration of a training run, saved with the run.

    Setting ``parameters`` fixes the model's hyperparameters and skips the search. Experiments
    never run a search and use ``parameters`` in place of their own defaults.
    """

    seed: int = 42
    holdout_share: float = 0.2
    recipe: str = "default"
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    search: SearchSettings = field(default_factory=SearchSettings)
    parameters: Mapping[str, Any] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.holdout_share < 1:
            raise ValueError("holdout_share must lie strictly between 0 and 1")

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from nested mappings. Missing keys use defaults; unknown keys raise."""
        return _build_settings(cls, values)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a local JSON file."""
        return cls.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_settings(settings_cls: type, values: Mapping[str, Any]) -> Any:
    field_types = {f.name: f.type for f in fields(settings_cls)}
    unknown_keys = sorted(set(values) - set(field_types))
    if unknown_keys:
        raise ValueError(
            f"unknown settings {unknown_keys}; {settings_cls.__name__} has {list(field_types)}"
        )
    sections = {
        name: _build_settings(field_types[name], value)
        for name, value in values.items()
        if is_dataclass(field_types[name])
    }
    return settings_cls(**{**values, **sections})
