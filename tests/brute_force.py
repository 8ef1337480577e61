"""Single-machine pandas and NumPy reference for the modelling workflow. Shares no code with the library."""

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pandas as pd

TARGETS = ["ic50", "cc50", "si"]
SURFACE_CHARGE_DESCRIPTORS = sorted(f"peoe_vsa{number}" for number in range(1, 15))
CORE_DESCRIPTORS = [
    "molwt",
    "mollogp",
    "tpsa",
    "qed",
    "fractioncsp3",
    "ringcount",
    *SURFACE_CHARGE_DESCRIPTORS,
]


def mask_non_finite(df: pd.DataFrame) -> pd.DataFrame:
    return df.where(np.isfinite(df))


def load_compounds(data_dir: str) -> pd.DataFrame:
    df = (
        pd.read_parquet(f"{data_dir}/compounds.parquet")
        .set_index("row_id")
        .drop(columns="compound_id")
    )
    return mask_non_finite(df.astype(float)).rename(
        columns={"ic50_mm": "ic50", "cc50_mm": "cc50"}
    )


def candidates(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/screening_compounds.parquet").drop_duplicates(
        "candidate_id"
    )
    return mask_non_finite(
        df.set_index("candidate_id").drop(columns="submitted_at").astype(float)
    )


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and test sets, each in shuffled order."""
    shuffled = df.loc[
        sorted(df.index, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest())
    ]
    test_size = -(-3 * len(df) // 10)
    return shuffled.iloc[test_size:], shuffled.iloc[:test_size]


def make_folds(
    train_df: pd.DataFrame, stratified: bool
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    ordered = train_df.sort_values("label", kind="stable") if stratified else train_df
    fold_ids = np.arange(len(ordered)) % 5
    return [(ordered[fold_ids != fold], ordered[fold_ids == fold]) for fold in range(5)]


def components(matrix: np.ndarray) -> tuple[Callable, np.ndarray]:
    """Fit PCA and return the projection function and the explained variance of every component."""
    mean = matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(matrix - mean, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    return lambda rows: (np.asarray(rows) - mean) @ axes.T, singular_values**2 / (
        len(matrix) - 1
    )


def choose_component_count(variances: np.ndarray) -> int:
    return int((np.cumsum(variances) / variances.sum() <= 0.95).sum()) + 1


@np.errstate(all="ignore")
def base_features(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    features = {}
    for name in ("molwt", "labuteasa", "tpsa", "numrotatablebonds"):
        features |= {
            f"log_{name}": np.log(1 + df[name]),
            f"sqrt_{name}": df[name] ** 0.5,
        }
    counts = df.filter(regex="^fr_").fillna(0)
    nitro = counts.eval("fr_nitro + fr_nitro_arom + fr_nitro_arom_nonortho")
    amine = counts.eval("fr_nh0 + fr_nh1 + fr_nh2")
    scores = components(train_df[SURFACE_CHARGE_DESCRIPTORS].fillna(0).to_numpy())[0](
        df[SURFACE_CHARGE_DESCRIPTORS].fillna(0)
    )
    features |= {
        "logp_per_weight": df.eval("mollogp / (molwt + 1)"),
        "h_don_acc_ratio": df.eval("numhdonors / (numhacceptors + 1)"),
        "ring_density": df.eval("ringcount / (heavyatomcount + 1)"),
        "fr_nitro_total": nitro,
        "fr_amine_total": amine,
        "fr_total": counts.sum(axis=1) + nitro + amine,
        "peoe_vsa_pc1": scores[:, 0],
        "peoe_vsa_pc2": scores[:, 1],
    }
    return mask_non_finite(pd.DataFrame(features))


def clean_compounds(
    raw_df: pd.DataFrame, ic50: float = 1001, cc50: float = math.inf, si: float = 1001
) -> pd.DataFrame:
    df = raw_df.join(base_features(raw_df, raw_df)).dropna()
    df = df.assign(si=df.cc50 / df.ic50)
    return df[(df.ic50 != 0) & (df.ic50 < ic50) & (df.cc50 < cc50) & (df.si < si)]


@np.errstate(all="ignore")
def task_features(df: pd.DataFrame, task: str) -> pd.DataFrame:
    mass = df.molwt + 1e-6
    base_df = df.drop(columns=TARGETS, errors="ignore").assign(
        logp_per_weight=df.mollogp / mass, fr_total=2 * df.fr_total
    )
    shared = {"log_mollogp": np.log(1 + df.mollogp), "molwt_x_tpsa": df.molwt * df.tpsa}
    per_mass = {
        "numrings_per_weight": df.ringcount / mass,
        "numhacceptors_per_weight": df.numhacceptors / mass,
    }
    totals = {
        "fr_aromatic_total": df.fr_nitro_arom.fillna(0)
        + df.fr_nitro_arom_nonortho.fillna(0),
        "fr_halogen_total": df.fr_halogen.fillna(0),
    }

    def aggregate_descriptors(prefix: str) -> dict:
        descriptors = df.filter(regex=f"^{prefix}").T
        return {f"{prefix}_sum": descriptors.sum(), f"{prefix}_std": descriptors.std()}

    flags = {
        f"{name}_bin": 1.0 * (count > 0)
        for name, count in (dict(base_df.filter(regex="^fr_")) | totals).items()
    }
    features_by_task = {
        "ic50": shared | per_mass | totals | aggregate_descriptors("peoe_vsa"),
        "cc50": shared | per_mass | totals | aggregate_descriptors("slogp_vsa"),
        "si": shared | totals | aggregate_descriptors("estate_vsa") | per_mass,
        "ic50_median": shared | totals | flags,
        "cc50_median": shared | totals | flags,
        "si_median": shared | totals | aggregate_descriptors("peoe_vsa"),
        "si_gt8": shared | totals | aggregate_descriptors("slogp_vsa"),
    }
    return mask_non_finite(base_df.join(pd.DataFrame(features_by_task[task])))


@np.errstate(all="ignore")
def task_table(raw_df: pd.DataFrame, task: str) -> pd.DataFrame:
    """Return the task's label column followed by its feature columns."""
    df = clean_compounds(raw_df)
    features = task_features(df, task)
    if task in TARGETS:
        label = np.log(1 + (df.cc50 / (df.ic50 + 1e-8) if task == "si" else df[task]))
    else:
        features = features.dropna()
        target = df.loc[features.index, task.split("_")[0]]
        label = 1.0 * (target > (8 if task == "si_gt8" else target.median()))
    return mask_non_finite(pd.concat([label.rename("label"), features], axis=1))


def fit_scaler(train_df: pd.DataFrame) -> Callable[[pd.DataFrame], pd.DataFrame]:
    iqr = (train_df.quantile(0.75) - train_df.quantile(0.25)).replace(0, 1)
    return (
        lambda df: (df[train_df.columns].fillna(train_df.median()) - train_df.median())
        / iqr
    )


def correlation_score(values: pd.Series, label: pd.Series) -> float:
    return abs(np.corrcoef(values, label)[0, 1])


def anova_score(values: pd.Series, label: pd.Series) -> float:
    groups = [
        values.to_numpy()[label.to_numpy() == class_label] for class_label in (0, 1)
    ]
    ss_between = sum(
        len(group) * (group.mean() - values.mean()) ** 2 for group in groups
    )
    return (
        (len(values) - 2)
        * ss_between
        / sum(len(group) * group.var() for group in groups)
    )


def information_score(values: pd.Series, label: pd.Series) -> float:
    joint = np.zeros((10, 10))
    bins = tuple(
        10 * np.searchsorted(np.sort(series), series) // len(series)
        for series in (values, label)
    )
    np.add.at(joint, bins, 1 / len(label))
    expected = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return (joint[joint > 0] * np.log(joint[joint > 0] / expected[joint > 0])).sum()


def fit_preparation(
    train_df: pd.DataFrame, score_fn: Callable, top_k: int | str = 20
) -> tuple[Callable, np.ndarray]:
    """Fit preprocessing and return a function mapping features to all PCA scores, plus the explained variances."""
    features = train_df.drop(columns="label")
    medians = features.median()
    imputed = features.where(features.notna(), medians, axis=1)
    high_variance = imputed.loc[:, imputed.var(ddof=0) > 0.01]
    sort_keys = {
        name: (float(f"{score_fn(high_variance[name], train_df.label):.9g}"), i)
        for i, name in enumerate(high_variance)
    }
    top_features = set(
        sorted(sort_keys, key=sort_keys.get, reverse=True)[
            : None if top_k == "all" else top_k
        ]
    )
    selected = high_variance[[name for name in high_variance if name in top_features]]
    iqr = (selected.quantile(0.75) - selected.quantile(0.25)).replace(0, 1)

    def scale_features(df: pd.DataFrame) -> np.ndarray:
        return np.nan_to_num(
            ((df[selected.columns] - medians[selected.columns]) / iqr).to_numpy()
        )

    project, variances = components(scale_features(selected))
    return lambda df: project(scale_features(df)), variances


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def fit_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    penalty_rows = math.sqrt(alpha) * np.eye(x.shape[1], x.shape[1] + 1)
    design = np.vstack([with_intercept(x), penalty_rows])
    column_norms = np.linalg.norm(design, axis=0)
    return (
        np.linalg.lstsq(design / column_norms, np.append(y, np.zeros(x.shape[1])))[0]
        / column_norms
    )


def _soft_threshold(value: float, threshold: float) -> float:
    return math.copysign(max(abs(value) - threshold, 0), value)


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float
) -> np.ndarray:
    centred = x - x.mean(axis=0)
    weights = np.zeros(x.shape[1])
    residual = y - y.mean()
    for _ in range(5000):
        prev_residual = residual.copy()
        for i, column in enumerate(centred.T):
            residual += column * weights[i]
            thresholded = _soft_threshold(column @ residual / len(y), alpha * l1_ratio)
            weights[i] = thresholded and thresholded / (
                column @ column / len(y) + alpha * (1 - l1_ratio)
            )
            residual -= column * weights[i]
        if np.abs(residual - prev_residual).max() < 1e-11:
            break
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(with_intercept(x) @ weights / 2)) / 2


def logistic(x: np.ndarray, y: np.ndarray, c: float, penalty: str) -> np.ndarray:
    """Fit logistic regression by coordinate descent, using Newton steps with backtracking line search."""
    design = with_intercept(x)
    weights, margin = np.zeros(design.shape[1]), np.zeros(len(y))
    for _ in range(5000):
        prev_activation = np.tanh(margin / 2)
        for i, column in enumerate(design.T):
            l1, l2 = (penalty == kind and i < x.shape[1] for kind in ("l1", "l2"))
            probs, weight = (1 + np.tanh(margin / 2)) / 2, weights[i]
            curvature = c * (probs * (1 - probs)) @ column**2 + l2 + 1e-300
            step = (
                _soft_threshold(
                    weight * curvature - c * (probs - y) @ column - l2 * weight, l1
                )
                / curvature
                - weight
            )

            def compute_loss(delta: float) -> float:
                new_margin = margin + delta * column
                new_weight = weight + delta
                return (
                    c * (np.logaddexp(0, new_margin) - y * new_margin).sum()
                    + l1 * abs(new_weight)
                    + l2 * new_weight**2 / 2
                )

            while np.abs(step * column).max() > 0.1 and compute_loss(
                step
            ) > compute_loss(0):
                step /= 2
            weights[i], margin = weight + step, margin + step * column
        if np.abs(np.tanh(margin / 2) - prev_activation).max() < 1e-8:
            break
    return weights


def solve_svr_dual(
    kernel: np.ndarray, y: np.ndarray, c: float, epsilon: float
) -> tuple[np.ndarray, float, float]:
    """Return the dual coefficients, intercept and optimal objective, using sequential minimal optimisation (SMO)."""
    dual, residual = np.zeros(len(y)), y.astype(float)
    while True:
        gain = np.where(
            dual < c, residual - np.where(dual >= 0, epsilon, -epsilon), -np.inf
        )
        loss = np.where(
            dual > -c, residual - np.where(dual > 0, epsilon, -epsilon), np.inf
        )
        i = gain.argmax()
        if gain[i] - loss.min() < 1e-4:
            return (
                dual,
                gain[i],
                dual @ y - dual @ kernel @ dual / 2 - epsilon * np.abs(dual).sum(),
            )
        curvature = np.maximum(kernel[i, i] + np.diag(kernel) - 2 * kernel[i], 1e-12)
        j = (np.maximum(gain[i] - loss, 0) ** 2 / curvature).argmax()
        step_limits = (-dual[i] if dual[i] < 0 else c - dual[i]), (
            dual[j] if dual[j] > 0 else c + dual[j]
        )
        step = min((gain[i] - loss[j]) / curvature[j], *step_limits)
        dual[i], dual[j], residual = (
            dual[i] + step,
            dual[j] - step,
            residual - step * (kernel[i] - kernel[j]),
        )


def fit_predict_tree(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Fit a squared-error regression tree with exhaustive split search and return its in-sample predictions."""
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    predictions = np.full(len(y), y.mean())
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: y[mask].var() * mask.sum()
            + y[~mask].var() * (~mask).sum(),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_predict_tree(x[mask], y[mask], depth - 1)
    return predictions


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        actual
    )


def roc_area(actual, scores) -> float:
    actual = np.asarray(actual)
    scores = np.asarray(scores)
    return (np.sign(scores[actual == 1][:, None] - scores[actual == 0]).mean() + 1) / 2


def distances(left: np.ndarray, right: np.ndarray, norm_order: int = 2) -> np.ndarray:
    return np.array(
        [np.linalg.norm(right - row, ord=norm_order, axis=1) for row in left]
    )


def find_nearest_neighbours(points: np.ndarray, k: int) -> np.ndarray:
    relative_sq_distances = (
        (points**2).sum(axis=1)
        - 2 * points @ points.T
        + np.diag(np.full(len(points), np.inf))
    )
    return relative_sq_distances.argsort(axis=1)[:, :k]
