"""Feature engineering on molecular descriptors: shared base features and task-specific recipes."""

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from assayflow.functions.columns import columns_with_prefix
from assayflow.operators import features
from assayflow.stages.components import PrincipalComponents

# Any DataFrame-to-DataFrame transformation.
Recipe = Callable[[DataFrame], DataFrame]

# Right-skewed molecule size descriptors, which get log and root transforms.
SIZE_DESCRIPTORS = ("molwt", "labuteasa", "tpsa", "numrotatablebonds")

# Output column -> (numerator, denominator). Smoothed by adding 1 to the denominator.
SMOOTHED_RATIOS = {
    "logp_per_weight": ("mollogp", "molwt"),
    "h_don_acc_ratio": ("numhdonors", "numhacceptors"),
    "ring_density": ("ringcount", "heavyatomcount"),
}

# Counts normalised by molecular weight, and offsets that avoid dividing by a zero mass or concentration.
PER_MASS_RATIOS = {
    "numrings_per_weight": ("ringcount", "molwt"),
    "numhacceptors_per_weight": ("numhacceptors", "molwt"),
}
MASS_OFFSET = 1e-6
CONCENTRATION_OFFSET = 1e-8

# The fragment counts that are summed into one total per chemical group.
FRAGMENT_PREFIX = "fr_"
FRAGMENT_GROUPS = {
    "fr_nitro_total": ("fr_nitro", "fr_nitro_arom", "fr_nitro_arom_nonortho"),
    "fr_amine_total": ("fr_nh0", "fr_nh1", "fr_nh2"),
}

# Column prefixes of the surface area (VSA) descriptors, binned by partial charge, logP and electrotopological state.
CHARGE_SURFACE, SOLUBILITY_SURFACE, ELECTRONIC_SURFACE = SURFACE_FAMILIES = (
    "peoe_vsa",
    "slogp_vsa",
    "estate_vsa",
)


def add_row_features(df: DataFrame) -> DataFrame:
    """Add the 14 shared features that are computed row-wise from the descriptors.

    `fr_total` sums all fragment columns present at that point, including the group totals just added.
    """
    df = features.add_logs_and_roots(df, SIZE_DESCRIPTORS)
    df = features.add_ratios(df, SMOOTHED_RATIOS, offset=1)
    df = features.add_totals(df, FRAGMENT_GROUPS)
    return features.add_totals(
        df, {"fr_total": columns_with_prefix(df, FRAGMENT_PREFIX)}
    )


def fit_charge_components(df: DataFrame) -> Transformer:
    """Fit a two-component PCA on the zero-imputed PEOE_VSA columns. Return a no-op model if there are fewer than three."""
    charge_cols = columns_with_prefix(df, CHARGE_SURFACE)
    pca = PrincipalComponents(
        columns=charge_cols, components=2, fill=0.0, prefix=f"{CHARGE_SURFACE}_pc"
    )
    return PipelineModel([pca.fit(df)] if len(charge_cols) >= 3 else [])


def add_base_features(
    df: DataFrame, charge_components: Transformer | None = None
) -> DataFrame:
    """Add the 16 features shared by all tasks. `charge_components` is fitted on `df` if not provided."""
    return (charge_components or fit_charge_components(df)).transform(
        add_row_features(df)
    )


def add_interactions(df: DataFrame) -> DataFrame:
    """Add log-transformed `mollogp`, the product of `molwt` and `tpsa`, and an unsmoothed `logp_per_weight`."""
    df = features.add_logs(df, ["mollogp"])
    df = features.add_products(df, {"molwt_x_tpsa": ("molwt", "tpsa")})
    return features.add_ratios(
        df, {"logp_per_weight": ("mollogp", "molwt")}, MASS_OFFSET
    )


def add_per_mass_ratios(df: DataFrame) -> DataFrame:
    """Add ring and hydrogen-bond acceptor counts normalised by molecular weight."""
    return features.add_ratios(df, PER_MASS_RATIOS, MASS_OFFSET)


def add_fragment_totals(df: DataFrame) -> DataFrame:
    """Add overall, nitro, amine, aromatic and halogen fragment totals, using 0 for a group with no columns.

    When applied after the base features, `fr_total` includes the earlier totals and its own value, which doubles it.
    """
    groups = {
        "fr_total": columns_with_prefix(df, FRAGMENT_PREFIX),
        **FRAGMENT_GROUPS,
        "fr_aromatic_total": columns_with_prefix(
            df, FRAGMENT_PREFIX, containing="arom"
        ),
        "fr_halogen_total": columns_with_prefix(
            df, FRAGMENT_PREFIX, containing="halogen"
        ),
    }
    return features.add_totals(df, groups, keep_empty=True)


def ic50_regression(df: DataFrame) -> DataFrame:
    """Add features for IC50 (activity) regression, including statistics over PEOE_VSA and its two PCA components."""
    return features.add_block_stats(
        add_fragment_totals(add_per_mass_ratios(add_interactions(df))), CHARGE_SURFACE
    )


def cc50_regression(df: DataFrame) -> DataFrame:
    """Add features for CC50 (toxicity) regression, including SlogP_VSA statistics."""
    return features.add_block_stats(
        add_fragment_totals(add_per_mass_ratios(add_interactions(df))),
        SOLUBILITY_SURFACE,
    )


def si_regression(df: DataFrame) -> DataFrame:
    """Add features for selectivity regression, including EState_VSA statistics."""
    df = features.add_ratios(df, {"si": ("cc50", "ic50")}, CONCENTRATION_OFFSET)
    return add_per_mass_ratios(
        features.add_block_stats(
            add_fragment_totals(add_interactions(df)), ELECTRONIC_SURFACE
        )
    )


def fragment_presence(df: DataFrame) -> DataFrame:
    """Add features for activity and toxicity classification, including a presence flag for each fragment column."""
    df = add_fragment_totals(add_interactions(df))
    return features.add_presence_flags(df, columns_with_prefix(df, FRAGMENT_PREFIX))


def si_median(df: DataFrame) -> DataFrame:
    """Add features for classifying selectivity above its median, including PEOE_VSA statistics."""
    return features.add_block_stats(
        add_fragment_totals(add_interactions(df)), CHARGE_SURFACE
    )


def si_gt8(df: DataFrame) -> DataFrame:
    """Add features for classifying selectivity above 8, including SlogP_VSA statistics."""
    return features.add_block_stats(
        add_fragment_totals(add_interactions(df)), SOLUBILITY_SURFACE
    )
