"""An additive model over categorical features: a baseline plus one effect per factor.

Training scans the input once to compute a count and sum per feature combination. Each factor's
effects are the mean residuals from the preceding factors, shrunk toward zero for small samples.
Unseen categories have zero effect, and null is treated as its own category.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookups import join_lookup
from tripmart.sources.workspace import prepare_lookup_table, materialize_with_metrics


@dataclass(frozen=True)
class Factor:
    """Columns with one effect per combination, shrunk by half at a sample size of `prior_rows`."""

    columns: tuple[str, ...]
    prior_rows: float


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. The baseline and all predictions are null if the training set is empty."""

    baseline: float | None
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return `df` with predictions added as `output_col`."""
        df = df.withColumn(output_col, F.lit(self.baseline).cast("double"))
        for factor, effects in self.effects:
            prediction = F.col(output_col) + F.zeroifnull("effect")
            df = (
                join_lookup(df, effects, factor.columns)
                .withColumn(output_col, prediction)
                .drop("effect")
            )
        return df


def fit_effects(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    weight: Column | None = None,
) -> EffectsModel:
    """Fit `factors` sequentially in the given order. List the coarsest factor first."""
    weight = F.lit(1) if weight is None else weight
    feature_cols = dict.fromkeys(
        column for factor in factors for column in factor.columns
    )
    group_sums = df.groupBy(*feature_cols).agg(
        F.sum(weight).alias("n"), F.sum(weight * target).alias("total")
    )
    group_stats, metrics = materialize_with_metrics(
        group_sums, "training", mean="try_divide(sum(total), sum(n))"
    )

    model = EffectsModel(metrics["mean"])
    for factor in factors:
        residual_sum = F.sum(F.col("total") - F.col("n") * F.col("fitted"))
        effect = (residual_sum / (F.sum("n") + factor.prior_rows)).alias("effect")
        effects = (
            model.predict(group_stats, "fitted").groupBy(*factor.columns).agg(effect)
        )
        fitted_factor = (factor, prepare_lookup_table(effects, "effects"))
        model = EffectsModel(model.baseline, (*model.effects, fitted_factor))
    return model
