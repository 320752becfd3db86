"""Per-customer explanations of churn scores using feature ablation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.rules import DEFAULT_RULES, BusinessRules
from holdfast.model.scoring import ChurnModel
from holdfast.operators.frames import named_struct
from holdfast.schema import FEATURE_FIELDS


def explain_scores(
    customers: DataFrame, model: ChurnModel, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the deciding rule, churn probability and per-field effects for each ``customer_id``.

    ``<field>_effect`` is the baseline probability minus the probability with that field set to
    null. ``top_field`` is the field with the largest positive effect, if any; ties are broken by
    name. Each row is exploded into eleven variants, scored and reaggregated within the same task.
    """
    masked_field = F.col("hidden")
    probability = F.col("churn_probability")
    variants = customers.select(
        "customer_id",
        rules.reason().alias("reason"),
        *FEATURE_FIELDS,
        F.explode(F.lit(["", *FEATURE_FIELDS])).alias("hidden"),
    ).withColumns(
        {field: F.when(masked_field != field, F.col(field)) for field in FEATURE_FIELDS}
    )

    baseline = F.max(F.when(masked_field == "", probability))
    effects = {
        f: baseline - F.max(F.when(masked_field == f, probability))
        for f in FEATURE_FIELDS
    }
    top = F.least(
        *[named_struct(rank=-effect, field=field) for field, effect in effects.items()]
    )
    return (
        model.predict(variants)
        .groupBy("customer_id", "reason")
        .agg(
            baseline.alias("churn_probability"),
            *[effect.alias(f"{field}_effect") for field, effect in effects.items()],
            F.when(top["rank"] < 0, top["field"]).alias("top_field"),
        )
    )
