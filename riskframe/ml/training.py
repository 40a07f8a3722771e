"""Train models from recipes and compare them on a holdout set."""

import logging
import math
from collections.abc import Callable, Hashable, Mapping
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.ml.model import FEATURE_VECTOR, FraudModel, assemble_features
from riskframe.ml.recipes import WEIGHT_COLUMN, Recipe
from riskframe.operators.balancing import COPY_NO, ClassCounts
from riskframe.operators.cleaning import coerce_labelled_upload, get_labelled_payments
from riskframe.operators.evaluation import compute_metrics
from riskframe.operators.preprocessing import Preprocessor
from riskframe.operators.sampling import (
    split_stratified,
    split_by_hash,
    separate_train_test,
    undersample_log,
)
from riskframe.operators.selection import get_best_model_name
from riskframe.runtime import (
    CacheBudget,
    cached,
    checkpoint,
    materialize,
    run_concurrently,
    create_small_df,
)
from riskframe.schema import LABEL, MODEL, PREDICTION, PROBABILITY, ROW_ID

logger = logging.getLogger(__name__)

# Each training task sends its statistics back many times, so partitions should be large. Small training
# sets are still split into a few partitions, as long as each has enough rows to process per pass.
ROWS_PER_PARTITION = 1_000_000
MIN_ROW_VISITS_PER_TASK = 50_000
SMALL_INPUT_PARTITION_BOUNDS = (2, 8)

# A random forest task reads about 14 bytes of sample counts and node IDs per row per tree; this caps it at 225 MB.
MAX_ROW_VISITS_PER_TASK = 16_000_000

# About 0.5 GB of cached training data for a single tree. A random forest needs at least ten times as much.
CACHED_ROWS_PER_CORE = 4_000_000


def choose_num_partitions(n_rows: int, visits_per_row: int = 1) -> int:
    """Choose a power-of-two partition count based on the work in one pass over the training data."""
    lower_bound, upper_bound = SMALL_INPUT_PARTITION_BOUNDS
    row_visits = n_rows * visits_per_row
    required_partitions = max(
        n_rows / ROWS_PER_PARTITION, row_visits / MAX_ROW_VISITS_PER_TASK
    )
    target_partitions = max(
        lower_bound,
        min(row_visits / MIN_ROW_VISITS_PER_TASK, upper_bound),
        required_partitions,
    )
    return 2 ** math.ceil(math.log2(target_partitions))


class TrainingSet:
    """Training data with its class counts and fitted preprocessor.

    MLlib seeds its sampling per partition, so rows are partitioned and sorted by ID. This makes training
    deterministic regardless of the input's storage layout, the cluster size or executor failures.
    """

    def __init__(self, rows: DataFrame, preprocessor: Preprocessor):
        """Wrap ``rows``, which is scanned more than once. Raises an error unless both classes are present."""
        self.rows = rows
        self.preprocessor = preprocessor
        self.counts = ClassCounts.of(rows).require_both()

    @classmethod
    def plain(cls, rows: DataFrame) -> "TrainingSet":
        """Build a training set on the nine unscaled features, with the mean amount computed from ``rows``."""
        return cls(rows, Preprocessor.fit_plain(rows))

    @property
    def room_for_fits(self) -> int:
        """Maximum number of concurrent fits. Each caches its own copy of the data, and a large fit needs all cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(1, cores * CACHED_ROWS_PER_CORE // self.counts.total)

    def fit(self, recipe: Recipe) -> FraudModel:
        """Train one model."""
        with self._vectors(*self._layout(recipe)) as features_df:
            return self._fit(recipe, features_df)

    def fit_all(
        self, recipes: Mapping[Hashable, Recipe], budget: CacheBudget | None = None
    ) -> dict[Hashable, FraudModel]:
        """Train several models concurrently, as far as their cached data fits in executor memory or ``budget``.

        Recipes with the same partitioning and persistence settings share their feature vectors.
        """
        spark = self.rows.sparkSession
        budget = budget or CacheBudget.of(spark)

        def fit_within_budget(recipe: Recipe, features_df: DataFrame) -> FraudModel:
            with budget.reserve(
                self.counts.total * recipe.cached_bytes(self.preprocessor.width)
            ):
                return self._fit(recipe, features_df)

        layouts = {name: self._layout(recipe) for name, recipe in recipes.items()}
        with ExitStack() as stack:
            dfs = {
                layout: stack.enter_context(self._vectors(*layout))
                for layout in set(layouts.values())
            }
            jobs = {
                name: partial(fit_within_budget, recipe, dfs[layouts[name]])
                for name, recipe in recipes.items()
            }
            return run_concurrently(spark, jobs, self.room_for_fits)

    def _layout(self, recipe: Recipe) -> tuple[int, bool]:
        return (
            choose_num_partitions(self.counts.total, recipe.visits_per_row),
            recipe.is_boosted,
        )

    def _vectors(
        self, num_partitions: int, for_boosting: bool
    ) -> AbstractContextManager[DataFrame]:
        key_columns = [name for name in (ROW_ID, COPY_NO) if name in self.rows.columns]
        prepared_df = self.preprocessor.prepare(self.rows)
        partitioned_df = prepared_df.repartition(
            num_partitions, *key_columns
        ).sortWithinPartitions(*key_columns)
        # Declaring two classes in the label metadata saves MLlib a pass to count them.
        label = F.col(LABEL).alias(
            LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        features_df = assemble_features(partitioned_df, self.preprocessor).select(
            FEATURE_VECTOR, label
        )
        # Checkpoint for boosting so that its hundreds of jobs don't each carry the full lineage. Otherwise persist to
        # disk: a fit reads the vectors only until it has cached its own copy, which needs the memory more.
        return (
            nullcontext(checkpoint(features_df))
            if for_boosting
            else cached(features_df, StorageLevel.DISK_ONLY)
        )

    def _fit(self, recipe: Recipe, features_df: DataFrame) -> FraudModel:
        logger.info(
            "Fitting %s %s on %s",
            recipe.classifier.__name__,
            dict(recipe.settings),
            self.counts,
        )
        train_df = (
            features_df.withColumn(WEIGHT_COLUMN, recipe.weight(self.counts))
            if recipe.weight
            else features_df
        )
        return FraudModel(
            self.preprocessor,
            recipe.estimator(self.counts).fit(train_df),
            recipe.threshold,
        )


def fit_models(
    trials: Mapping[TrainingSet, Mapping[Hashable, Recipe]],
) -> dict[Hashable, FraudModel]:
    """Fit the named recipes of several training sets, concurrently where resources allow."""
    spark = next(iter(trials)).rows.sparkSession
    parallelism = max(
        1,
        min(
            train_set.room_for_fits // len(recipes)
            for train_set, recipes in trials.items()
        ),
    )
    budget = CacheBudget.of(spark)
    jobs = {
        train_set: partial(train_set.fit_all, recipes, budget)
        for train_set, recipes in trials.items()
    }
    models_by_set = run_concurrently(spark, jobs, parallelism)
    return {
        name: model
        for models in models_by_set.values()
        for name, model in models.items()
    }


def score_with_models(
    models: Mapping[Hashable, FraudModel], rows: DataFrame, keep_col: str = LABEL
) -> DataFrame:
    """Score ``rows`` with every model and return the predictions in the schema the evaluation operators expect.

    Each model runs in a separate job so that no task has to receive more than one ensemble.
    """

    def score(name: Hashable) -> DataFrame:
        return materialize(
            models[name]
            .score(rows)
            .select(F.lit(name).alias(MODEL), keep_col, PREDICTION, PROBABILITY)
        )

    scored_dfs = run_concurrently(
        rows.sparkSession, {name: partial(score, name) for name in models}
    )
    return reduce(DataFrame.union, scored_dfs.values())


@dataclass(frozen=True)
class Comparison:
    """Named models, their predictions on a shared test set, and one row of metrics per model."""

    models: Mapping[str, FraudModel]
    scored: DataFrame
    quality: DataFrame

    @classmethod
    def of(cls, models: Mapping[str, FraudModel], test_df: DataFrame) -> "Comparison":
        """Evaluate the models on the test set. If it is empty, the counts are 0 and ROC AUC is null."""
        scored_df = score_with_models(models, test_df)
        metrics_df = compute_metrics(scored_df).selectExpr(
            "*", "n_rows AS test_rows", "frauds AS test_frauds"
        )
        names_df = create_small_df(
            test_df.sparkSession, [(name,) for name in models], f"{MODEL} string"
        )
        fill_columns = [
            name for name in metrics_df.columns if name not in (MODEL, "auc")
        ]
        return cls(
            models,
            scored_df,
            checkpoint(
                names_df.join(metrics_df, MODEL, "left").fillna(0, fill_columns)
            ),
        )

    def best(self, rule: str = "auc") -> str:
        """Return the name of the best model under a rule from ``riskframe.operators.selection``."""
        return get_best_model_name(self.quality, rule)


@dataclass(frozen=True)
class Holdout:
    """A training set and its held-out test set. Nothing is fitted on the test set."""

    training: TrainingSet
    test: DataFrame

    @classmethod
    def of_split(
        cls,
        rows: DataFrame,
        fit: Callable[[DataFrame], Preprocessor] = Preprocessor.fit_plain,
    ) -> "Holdout":
        """Separate ``rows`` by its ``split`` column and fit the preprocessor on the training split."""
        train_df, test_df = separate_train_test(rows)
        return cls(TrainingSet(train_df, fit(train_df)), test_df)

    @classmethod
    def of_log(cls, log: DataFrame) -> "Holdout":
        """Clean the payment log and hold out about 20% of it."""
        return cls.of_split(materialize(split_by_hash(get_labelled_payments(log))))

    @classmethod
    def of_undersampled_log(cls, log: DataFrame) -> "Holdout":
        """Clean and undersample the payment log, then hold out exactly 20% of each class."""
        return cls.of_split(split_stratified(undersample_log(log), pool_lone_row=False))

    @classmethod
    def of_upload(cls, upload: DataFrame, pool_lone_row: bool = True) -> "Holdout":
        """Hold out 20% of each class of a labelled upload; the models impute, scale and encode its features."""
        return cls.of_split(
            split_stratified(
                coerce_labelled_upload(upload), pool_lone_row=pool_lone_row
            ),
            Preprocessor.fit_full,
        )

    def scores(self, recipe: Recipe) -> DataFrame:
        """Train one model and score the test set."""
        return (
            self.training.fit(recipe)
            .score(self.test)
            .select(ROW_ID, LABEL, PREDICTION, PROBABILITY)
        )

    def compare(self, recipes: Mapping[str, Recipe]) -> Comparison:
        """Train several models and evaluate them on the test set; the metrics include ``train_rows``."""
        comparison = Comparison.of(self.training.fit_all(recipes), self.test)
        train_rows = F.lit(self.training.counts.total).cast("bigint")
        return replace(
            comparison, quality=comparison.quality.withColumn("train_rows", train_rows)
        )


def fit_on_full_log(log: DataFrame, recipe: Recipe) -> FraudModel:
    """Train a production model on all cleaned payments, with no holdout set."""
    return TrainingSet.plain(materialize(get_labelled_payments(log))).fit(recipe)
