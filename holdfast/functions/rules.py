"""Business rules that override the model. Applied after missing numeric values are imputed."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

LOYAL = "loyal"
MODEL = "model"


@dataclass(frozen=True)
class RiskRule:
    """Predicts churn when ``field`` is strictly above (or strictly below) ``threshold``."""

    name: str
    field: str
    threshold: int
    above: bool = True

    def holds(self) -> Column:
        value = F.col(self.field)
        return value > self.threshold if self.above else value < self.threshold


@dataclass(frozen=True)
class LoyaltyRule:
    """Predicts no churn for long-tenured, high-spending, active customers who pay on time."""

    FIELDS = ("tenure", "total_spend", "last_interaction", "payment_delay")

    tenure_above: int = 24
    spend_above: float = 500
    last_interaction_below: int = 7

    def holds(self) -> Column:
        return (
            (F.col("tenure") > self.tenure_above)
            & (F.col("total_spend") > self.spend_above)
            & (F.col("last_interaction") < self.last_interaction_below)
            & (F.col("payment_delay") == 0)
        )


@dataclass(frozen=True)
class BusinessRules:
    """An ordered rule set where the first match applies. Risk rules precede the loyalty rule."""

    risks: tuple[RiskRule, ...] = (
        RiskRule("late_payment", "payment_delay", 15),
        RiskRule("many_calls", "support_calls", 5),
        RiskRule("low_usage", "usage_frequency", 2, above=False),
        RiskRule("long_silence", "last_interaction", 30),
    )
    loyalty: LoyaltyRule = LoyaltyRule()

    @property
    def fields(self) -> list[str]:
        """The numeric columns referenced by the rules."""
        return sorted({*LoyaltyRule.FIELDS, *(rule.field for rule in self.risks)})

    def matches(self) -> dict[str, Column]:
        """Map rule names to predicates. Risks may overlap; ``loyal`` and ``model`` cover the rest."""
        not_at_risk = ~self._at_risk()
        is_loyal = self.loyalty.holds().eqNullSafe(True)
        risk_predicates = {rule.name: rule.holds() for rule in self.risks}
        return {
            **risk_predicates,
            LOYAL: not_at_risk & is_loyal,
            MODEL: not_at_risk & ~is_loyal,
        }

    def reason(self) -> Column:
        """Return the name of the first matching rule, or ``model`` if none matches."""
        risk_cases = [F.when(rule.holds(), rule.name) for rule in self.risks]
        return F.coalesce(
            *risk_cases, F.when(self.loyalty.holds(), LOYAL).otherwise(MODEL)
        )

    def rule_class(self) -> Column:
        """Return 1 for a risk match, 0 for a loyalty match, or null to defer to the model."""
        return F.when(self._at_risk(), 1).when(self.loyalty.holds(), 0)

    def _at_risk(self) -> Column:
        return reduce(
            or_, (rule.holds() for rule in self.risks), F.lit(False)
        ).eqNullSafe(True)


DEFAULT_RULES = BusinessRules()
