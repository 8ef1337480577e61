"""The three cleaning presets for assay tables and the four class label rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from assayflow.functions.columns import with_expressions
from assayflow.operators import cleaning
from assayflow.operators.cleaning import Rule
from assayflow.operators.labels import LabelRule, median
from assayflow.plans.recipes import add_row_features, fit_charge_components
from assayflow.sources.schema import TARGETS, value_columns

# The stored selectivity index is rounded and can be stale, so it is recomputed during cleaning.
SELECTIVITY = "try_divide(cc50, ic50)"

# The selectivity above which a compound is worth developing.
PROMISING_SELECTIVITY = 8.0


@dataclass(frozen=True)
class CleaningPreset:
    """Cleaning configuration: drop incomplete rows, optionally trim each target at a quantile, then apply upper limits."""

    name: str
    limits: Mapping[str, float]
    trim: float | None = None
    base_features: bool = True


# Limits are exclusive: concentrations in mM, selectivity as a ratio.
STANDARD = CleaningPreset("standard", {"ic50": 1001, "si": 1001})
STRICT = CleaningPreset("strict", {"ic50": 400, "cc50": 1500, "si": 60})
EXPLORATORY = CleaningPreset(
    "exploratory", {"ic50": 1000, "si": 1000}, trim=0.99, base_features=False
)
PRESETS = {preset.name: preset for preset in (STANDARD, STRICT, EXPLORATORY)}

LABEL_RULES = {
    "ic50_median": LabelRule("ic50", median),
    "cc50_median": LabelRule("cc50", median),
    "si_median": LabelRule("si", median),
    "si_gt8": LabelRule("si", PROMISING_SELECTIVITY),
}


def build_outlier_rules(complete_df: DataFrame, preset: CleaningPreset) -> list[Rule]:
    """Build a preset's quantile trim and upper limit rules. Computing the trim cutoffs scans `complete_df`."""
    cutoffs = (
        {}
        if preset.trim is None
        else cleaning.compute_trim_cutoffs(complete_df, TARGETS, preset.trim)
    )
    return cleaning.build_trim_rules(cutoffs) + [
        cleaning.upper_limit_rule(
            target, SELECTIVITY if target == "si" else target, limit
        )
        for target, limit in preset.limits.items()
    ]


def build_cleaning_rules(df: DataFrame, preset: CleaningPreset) -> list[Rule]:
    """Build all of a preset's rules for `df`, in the order they are applied."""
    completeness_rule = Rule(
        "complete", cleaning.completeness_predicate(df, value_columns(df))
    )
    return [
        completeness_rule,
        *build_outlier_rules(cleaning.apply_rules(df, [completeness_rule]), preset),
    ]


def apply_cleaning_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to the rows that pass all rules and recompute `si`."""
    return with_expressions(cleaning.apply_rules(df, rules), {"si": SELECTIVITY})


def clean_assays(
    assays_df: DataFrame,
    preset: CleaningPreset = STANDARD,
    charge_components: Transformer | None = None,
) -> DataFrame:
    """Apply a cleaning preset, recompute `si`, and add the base features if the preset enables them.

    If `charge_components` is not provided, it is fitted on the unfiltered input.
    """
    df = add_row_features(assays_df) if preset.base_features else assays_df
    cleaned_df = apply_cleaning_rules(df, build_cleaning_rules(df, preset))
    if not preset.base_features:
        return cleaned_df
    return (charge_components or fit_charge_components(assays_df)).transform(cleaned_df)


def compare_presets(
    assays_df: DataFrame, presets: Sequence[CleaningPreset] = tuple(PRESETS.values())
) -> DataFrame:
    """Count the rows before and after each rule of each preset: (preset, step_no, rule_name, rows_in, rows_out)."""
    features_df = add_row_features(assays_df)
    rules = {
        preset.name: build_cleaning_rules(
            features_df if preset.base_features else assays_df, preset
        )
        for preset in presets
    }
    return cleaning.compute_rule_funnel(features_df, rules)
