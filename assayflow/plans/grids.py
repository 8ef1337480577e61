"""Model specifications and their hyperparameter grids."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Pipeline, Transformer

from assayflow.learners.base import Learner, Hyperparameters
from assayflow.learners.boosting import GradientBoosting
from assayflow.learners.forest import ExtraTrees, RandomForest
from assayflow.learners.knn import NearestNeighbours
from assayflow.learners.linear import ElasticNet, Lasso, Logistic, Ridge
from assayflow.learners.svr import SupportVectorRegression


@dataclass(frozen=True)
class ModelSpec:
    """A learner and its hyperparameter grid. The keys `kept_features` and `components` tune preprocessing.

    `stages` maps names to custom pipeline stages. They run in order before preprocessing and are refitted on each
    training set. They receive `row_id`, `label` and the feature columns, and the features they output are used
    downstream. Use a grid key of the form `<stage>.<parameter>` to tune a stage.
    """

    name: str
    learner: Learner
    grid: Mapping[str, Sequence]
    stages: Mapping[str, Estimator | Transformer] = field(default_factory=dict)

    def __post_init__(self):
        if (
            unknown_keys := {key for key in self.grid if "." in key}
            - self._stage_keys()
        ):
            raise ValueError(
                f"the stages of {self.name} have no parameter {', '.join(sorted(unknown_keys))}"
            )

    def _stage_keys(self) -> set[str]:
        return {
            f"{name}.{param.name}"
            for name, stage in self.stages.items()
            for param in stage.params
        }

    def pipeline(self, hyperparams: Hyperparameters) -> Pipeline:
        """Build a pipeline of the custom stages, configured with the given hyperparameters."""

        def configure_stage(
            name: str, stage: Estimator | Transformer
        ) -> Estimator | Transformer:
            grid_keys = {param: f"{name}.{param.name}" for param in stage.params}
            return stage.copy(
                {
                    param: hyperparams[key]
                    for param, key in grid_keys.items()
                    if key in hyperparams
                }
            )

        return Pipeline(
            stages=[
                configure_stage(*named_stage) for named_stage in self.stages.items()
            ]
        )

    def settings(self) -> list[Hyperparameters]:
        """Return the Cartesian product of the grid values, with the last key varying fastest."""
        return [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]

    def narrowed(self, **values: Sequence) -> "ModelSpec":
        """Return a copy of this spec with the given grid entries overridden."""
        if (
            unknown_keys := values.keys()
            - self.grid.keys()
            - PREPROCESSING_GRID.keys()
            - self._stage_keys()
        ):
            raise ValueError(
                f"{self.name} has no setting {', '.join(sorted(unknown_keys))}"
            )
        return replace(self, grid={**self.grid, **values})


# Feature selection sizes and PCA component counts searched for every classifier; 0.95 is an explained variance ratio.
PREPROCESSING_GRID = {
    "kept_features": (10, 20, 50, "all"),
    "components": (2, 3, 4, 5, 7, 10, 0.95),
}

# In the grids, a depth of None means unlimited.
_BOOSTING_GRID = {"trees": (100, 200), "rate": (0.01, 0.1), "depth": (3, 5)}

REGRESSORS = (
    ModelSpec("ridge", Ridge(), {"alpha": (0.01, 0.1, 1, 10, 100)}),
    ModelSpec("lasso", Lasso(), {"alpha": (0.001, 0.01, 0.1, 1)}),
    ModelSpec(
        "elastic_net",
        ElasticNet(),
        {"alpha": (0.01, 0.1, 1), "l1_ratio": (0.2, 0.5, 0.8)},
    ),
    ModelSpec(
        "svr",
        SupportVectorRegression(),
        {"c": (0.1, 1, 10), "epsilon": (0.01, 0.1, 0.5), "kernel": ("linear", "rbf")},
    ),
    ModelSpec(
        "random_forest",
        RandomForest(classification=False),
        {"trees": (50, 100), "depth": (5, 10, None)},
    ),
    ModelSpec(
        "gradient_boosting", GradientBoosting(classification=False), _BOOSTING_GRID
    ),
    ModelSpec(
        "knn",
        NearestNeighbours(),
        {"neighbours": (3, 5, 7), "weights": ("uniform", "distance")},
    ),
)

CLASSIFIERS = tuple(
    ModelSpec(name, learner, {**grid, **PREPROCESSING_GRID})
    for name, learner, grid in (
        ("logistic", Logistic(), {"c": (0.01, 0.1, 1, 10), "penalty": ("l1", "l2")}),
        (
            "knn",
            NearestNeighbours(),
            {
                "neighbours": (3, 5, 7, 9),
                "weights": ("uniform", "distance"),
                "metric": ("manhattan", "euclidean"),
            },
        ),
        (
            "random_forest",
            RandomForest(classification=True),
            {"trees": (50, 100, 200), "depth": (3, 5, None), "min_split": (2, 5, 10)},
        ),
        ("extra_trees", ExtraTrees(), {"trees": (100, 200), "depth": (None, 5, 10)}),
        ("gradient_boosting", GradientBoosting(classification=True), _BOOSTING_GRID),
    )
)

# Reduced grids for expensive models in a quick run. Linear models keep their full grids because their fits share scans.
_QUICK_GRIDS = {
    "svr": {"c": (1,), "epsilon": (0.1,)},
    "random_forest": {"trees": (50, 100), "depth": (5,), "min_split": (2,)},
    "extra_trees": {"trees": (100,), "depth": (5, 10)},
    "gradient_boosting": {"trees": (100,), "depth": (3,)},
    "knn": {},
}
_QUICK_PREPROCESSING_GRID = {"kept_features": (20,), "components": (7,)}


def quick(specs: Sequence[ModelSpec]) -> tuple[ModelSpec, ...]:
    """Return the specs with reduced grids for a quick run. Each grid still has multiple combinations."""

    def reduce_grid(spec: ModelSpec) -> ModelSpec:
        overrides = {**_QUICK_GRIDS[spec.name], **_QUICK_PREPROCESSING_GRID}
        return spec.narrowed(
            **{key: values for key, values in overrides.items() if key in spec.grid}
        )

    return tuple(
        reduce_grid(spec) if spec.name in _QUICK_GRIDS else spec for spec in specs
    )


def select_specs(specs: Sequence[ModelSpec], *names: str) -> tuple[ModelSpec, ...]:
    """Return the specs with the given names."""
    specs_by_name = {spec.name: spec for spec in specs}
    if unknown_names := set(names) - specs_by_name.keys():
        raise ValueError(
            f"unknown models {', '.join(sorted(unknown_names))}; choose from {', '.join(specs_by_name)}"
        )
    return tuple(specs_by_name[name] for name in names)
