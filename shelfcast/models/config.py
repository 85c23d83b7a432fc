"""Tree model configurations and the hyperparameter tuning grid."""

from dataclasses import dataclass

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

FOREST, BOOSTED = "random_forest", "boosted_trees"
MODEL_CLASSES = {FOREST: RandomForestRegressionModel, BOOSTED: GBTRegressionModel}

# Enough bins for positive and negative quantities up to 25 tonnes. MLlib derives the bins from a sample of
# MAX_BINS ** 2 rows, which must be large enough to include the few best sellers.
MAX_BINS = 2048


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for one tree ensemble. `learning_rate` applies to boosting only.

    A candidate split is evaluated every `split_spacing` bins of a feature. Each node needs one histogram over those
    candidates, and a forest has up to 100 times as many nodes as a boosted model.
    """

    name: str
    family: str
    trees: int
    depth: int
    min_leaf_rows: int = 1
    learning_rate: float | None = None
    row_share: float = 1.0
    split_spacing: int = 1
    seed: int = 42

    def estimator(self) -> RandomForestRegressor | GBTRegressor:
        """Build an MLlib estimator that reads the `features`, `label` and `weight` columns."""
        common_params = {
            "weightCol": "weight",
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": "all",
            "maxBins": MAX_BINS,
            "seed": self.seed,
        }
        if self.family == FOREST:
            return RandomForestRegressor(
                numTrees=self.trees,
                cacheNodeIds=True,
                maxMemoryInMB=64,
                **common_params
            )
        # MLlib fits each tree to twice the residual, so halve the step size to get the configured learning rate.
        return GBTRegressor(
            maxIter=self.trees,
            stepSize=self.learning_rate / 2,
            lossType="squared",
            **common_params
        )


# The default configuration for each model family, and the full tuning grid.
DEFAULT_FOREST = TreeConfig(
    "forest_d8", FOREST, trees=150, depth=8, min_leaf_rows=5, split_spacing=2
)
DEFAULT_BOOSTED = TreeConfig(
    "boosted_d4", BOOSTED, trees=150, depth=4, learning_rate=0.1, row_share=0.8
)
TUNING_GRID = (
    DEFAULT_FOREST,
    TreeConfig(
        "forest_d12", FOREST, trees=150, depth=12, min_leaf_rows=3, split_spacing=4
    ),
    DEFAULT_BOOSTED,
    TreeConfig(
        "boosted_d6", BOOSTED, trees=200, depth=6, learning_rate=0.05, row_share=0.8
    ),
)
