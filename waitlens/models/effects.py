"""A multiplicative effects model: a wait is an overall level times one factor per term, such as ride or weekday.

Terms are fitted sequentially in log space. Each term's factors are a DataFrame produced by a single aggregation,
so the model scales to one factor per ride and hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from waitlens.scratch import materialize


@dataclass(frozen=True)
class Term:
    """One factor per value of `keys`, regularized towards 1 by `shrinkage` pseudo-observations with no effect."""

    keys: tuple[str, ...]
    shrinkage: float


@dataclass(frozen=True)
class EffectsModel:
    """The intercept (`level`) and each term's effects table, all in log space."""

    level: float
    effects: tuple[tuple[Term, DataFrame], ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame, terms: Sequence[Term]) -> EffectsModel:
        """Fit each term in turn to the log residuals of `actual_wait` from the preceding terms."""
        model = cls(train_df.selectExpr("ifnull(avg(ln(actual_wait)), 0)").first()[0])
        for term in terms:
            effect = expr(
                f"sum(ln(actual_wait) - log_wait) / (count(*) + {term.shrinkage:f}D) AS effect"
            )
            effects_df = materialize(
                model.predict(train_df).groupBy(*term.keys).agg(effect), "effects"
            )
            model = cls(model.level, (*model.effects, (term, effects_df)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `log_wait`, the log of the expected wait. Keys not seen in training contribute no effect."""
        predictions = df.withColumn("log_wait", lit(self.level))
        for term, effects_df in self.effects:
            joined_df = predictions.join(effects_df, list(term.keys), "left")
            predictions = joined_df.selectExpr(
                "* EXCEPT (log_wait, effect)",
                "log_wait + ifnull(effect, 0) AS log_wait",
            )
        return predictions
