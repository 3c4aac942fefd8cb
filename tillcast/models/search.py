"""Hyperparameter search with expanding-window cross-validation.

MLlib's ``CrossValidator`` trains on all other folds, including later ones, so it cannot be used on
a time series. Each fit here is a distributed MLlib job, and several run concurrently.
"""

import logging
import math
import random
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillcast.execution import run_concurrently
from tillcast.models.forecaster import exceeds_mllib_limit, training_set
from tillcast.models.learners import LEARNERS, Learner, Parameters
from tillcast.models.recipes import Encoder, fit_encoders, get_recipe
from tillcast.operators.splits import Fold, Period, require_folds
from tillcast.settings import SearchSettings, Settings
from tillcast.sources.files import Folder, digest
from tillcast.sources.tables import checksum, create_small_dataframe

log = logging.getLogger(__name__)


def list_candidates(search: SearchSettings, seed: int) -> list[Parameters]:
    """Return all grid points, or a seeded sample without replacement, with defaults applied."""
    learner = LEARNERS[search.learner]
    search_space = {
        name: list(dict.fromkeys(values)) for name, values in search.dimensions.items()
    }
    grid_indices = range(math.prod(map(len, search_space.values())))
    if not grid_indices:
        raise ValueError("every dimension of the search space needs at least one value")
    if search.method == "random":
        grid_indices = random.Random(seed).sample(
            grid_indices, min(search.candidates, len(grid_indices))
        )
    return [
        learner.complete(_get_grid_point(search_space, index)) for index in grid_indices
    ]


def _get_grid_point(
    search_space: Mapping[str, Sequence[Any]], index: int
) -> dict[str, Any]:
    """Return the grid point at ``index``, with the last dimension varying fastest."""
    point = {}
    for name in reversed(search_space):
        index, value_index = divmod(index, len(search_space[name]))
        point[name] = search_space[name][value_index]
    return point


@dataclass(frozen=True)
class SearchResult:
    """``scores[c][f]`` is the validation R2 of candidate c on fold f, on the square-root scale."""

    learner: Learner
    candidates: Sequence[Parameters]
    folds: Sequence[Fold]
    scores: Sequence[Sequence[float]]

    @property
    def best_index(self) -> int:
        """The index of the candidate with the highest mean score; the first one on ties."""
        mean_scores = [fmean(scores) for scores in self.scores]
        return mean_scores.index(max(mean_scores))

    @property
    def best_parameters(self) -> Parameters:
        return self.candidates[self.best_index]

    @property
    def best_score(self) -> float:
        return fmean(self.scores[self.best_index])

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate and fold."""
        types = {
            name: data_type for name, (data_type, _) in self.learner.parameters.items()
        }
        best_index = self.best_index
        rows = [
            (
                index + 1,
                fold.number,
                *(
                    str(params[name]) if types[name] == "string" else params[name]
                    for name in types
                ),
                fold.fit.row_count,
                fold.valid.row_count,
                score,
                fmean(self.scores[index]),
                index == best_index,
            )
            for index, params in enumerate(self.candidates)
            for fold, score in zip(self.folds, self.scores[index], strict=True)
        ]
        param_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in types.items()
        )
        schema = (
            f"candidate int, fold int, {param_schema}, fit_rows bigint, valid_rows bigint, "
            "r2 double, mean_r2 double, is_best boolean"
        )
        return create_small_dataframe(spark, rows, schema).coalesce(1)


class FitScoreCache:
    """A cache of the scores of completed fits on a dataset, with one small file per fit.

    The cache key hashes the data and everything else that determines the score, so a restarted
    search reuses its completed fits, while a search on different data gets no cache hits.
    """

    def __init__(self, path: str, rows: DataFrame) -> None:
        self._folder = Folder(rows.sparkSession, path)
        self._finished = set(self._folder.names())
        self._checksum = checksum(rows)

    def score(
        self, fit_config: Mapping[str, Any], compute_score: Callable[[], float]
    ) -> float:
        """Return the cached score for ``fit_config``, computing and saving it on a cache miss."""
        filename = f"{digest([fit_config, self._checksum])}.json"
        if filename in self._finished:
            return self._folder.read_json(filename)["r2"]
        r2 = compute_score()
        self._folder.write_json(filename, {**fit_config, "r2": r2})
        log.info("R2 %.4f for %s", r2, fit_config)
        return r2


def run_search(
    rows: DataFrame, training_period: Period, settings: Settings, cache_path: str
) -> SearchResult:
    """Score each candidate on each fold of the prepared training ``rows``.

    Imputation and encoding are refitted on each fold's training rows. Each score is saved under
    ``cache_path`` immediately, so an interrupted search resumes without repeating completed fits.
    For a large training set, only one fold at a time is kept in memory or on disk.
    """
    learner = LEARNERS[settings.search.learner]
    candidates = list_candidates(settings.search, settings.seed)
    folds = require_folds(training_period, settings.search.folds)
    encoders = fit_encoders(
        rows, get_recipe(settings.recipe), [fold.fit for fold in folds]
    )
    score_cache = FitScoreCache(cache_path, rows)
    base_config = {
        "learner": learner.name,
        "recipe": settings.recipe,
        "seed": settings.seed,
    }

    def score_folds(
        fold_batch: Sequence[tuple[Fold, Encoder]],
    ) -> dict[tuple[Fold, int], float]:
        def score_fit(fit: tuple[Fold, int]) -> float:
            fold, params = fit[0], candidates[fit[1]]
            end_dates = {
                "fit_last": str(fold.fit.last),
                "valid_last": str(fold.valid.last),
            }
            compute_score = partial(
                training_sets[fold].validation_score, learner, params, settings.seed
            )
            return score_cache.score(
                {**base_config, **end_dates, **params}, compute_score
            )

        with ExitStack() as exit_stack:
            training_sets = {
                fold: exit_stack.enter_context(
                    training_set(
                        fold.fit.select(rows), encoder, fold.valid.select(rows)
                    )
                )
                for fold, encoder in fold_batch
            }
            fits = list(product(training_sets, range(len(candidates))))
            results = run_concurrently(
                rows.sparkSession, score_fit, fits, settings.search.concurrent_fits
            )
        return dict(zip(fits, results, strict=True))

    # Run the largest folds first to avoid stragglers at the end of the search.
    largest_first = zip(reversed(folds), reversed(encoders), strict=True)
    scores_by_fit = {}
    for fold_batch in batched(
        largest_first,
        1 if exceeds_mllib_limit(training_period.row_count) else len(folds),
    ):
        scores_by_fit |= score_folds(fold_batch)
    scores = [
        [scores_by_fit[fold, index] for fold in folds]
        for index in range(len(candidates))
    ]
    return SearchResult(learner, candidates, folds, scores)
