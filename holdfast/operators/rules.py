"""Apply the business rules and evaluate their coverage and accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.rules import DEFAULT_RULES, MODEL, BusinessRules
from holdfast.functions.values import has_binary_label
from holdfast.operators.frames import alias_columns, literal_df, unpivot_fields
from holdfast.operators.ranking import running_totals


def explain_rules(df: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Add the deciding ``reason`` and the resulting ``rule_class`` to each imputed row."""
    return df.withColumns({"reason": rules.reason(), "rule_class": rules.rule_class()})


def override_with_rules(
    df: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    model_class: str = "model_class",
) -> DataFrame:
    """Add ``rule_class`` and use it as ``churn_prediction``, falling back to the model's class."""
    classified = df.withColumn("rule_class", rules.rule_class())
    return classified.withColumn(
        "churn_prediction", F.coalesce("rule_class", model_class)
    )


def reapply_rules(
    predictions: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Apply rule overrides to stored predictions, keeping the previous class as ``old_class``."""
    with_old_class = predictions.withColumn("old_class", F.col("churn_prediction"))
    return override_with_rules(with_old_class, rules, model_class="old_class")


def rule_coverage(
    records: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count each rule's total, exclusive, labeled and churned matches among imputed records."""
    conditions = rules.matches()
    pattern_counts = records.groupBy(*alias_columns(conditions)).agg(
        F.count("*").alias("records"),
        F.count_if(has_binary_label()).alias("labeled"),
        F.count_if(F.col("churn") == 1).alias("churned"),
    )
    is_exclusive = sum(F.when(F.col(name), 1).otherwise(0) for name in conditions) == 1
    pattern_counts = pattern_counts.withColumn(
        "sole_records", F.when(is_exclusive, F.col("records")).otherwise(0)
    )

    measures = ["records", "sole_records", "labeled", "churned"]
    counts = (
        unpivot_fields(pattern_counts, list(conditions), keep=measures, name="holds")
        .filter("holds")
        .select(F.col("field").alias("rule_name"), *measures)
    )
    zero_rows = [(name, 0, 0, 0, 0) for name in conditions]
    return (
        counts.union(literal_df(records.sparkSession, zero_rows, counts.schema))
        .groupBy("rule_name")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("churned_share", F.try_divide("churned", "labeled"))
    )


def threshold_sweep(
    records: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each risk rule's precision and recall with each observed value as the threshold."""
    fields = [rule.field for rule in rules.risks]
    labeled = records.filter(has_binary_label())
    counts = (
        unpivot_fields(labeled, fields, keep=["churn"], name="threshold")
        .dropna()
        .groupBy("field", "threshold")
        .agg(F.count("*").alias("records"), F.sum("churn").alias("churned"))
    )
    flags_high_values = F.col("field").isin(
        [rule.field for rule in rules.risks if rule.above]
    )
    riskiest_first = F.col("threshold").cast("long") * F.when(
        flags_high_values, -1
    ).otherwise(1)
    measures = {"records_so_far": F.col("records"), "churned_so_far": F.col("churned")}
    cumulative = running_totals(counts, [riskiest_first], measures, by=["field"])

    # One row per rule, so it is safe to broadcast.
    churn_totals = cumulative.groupBy("field").agg(
        F.sum("churned").alias("all_churned")
    )
    flagged = F.col("records_so_far") - F.col("records")
    flagged_churned = F.col("churned_so_far") - F.col("churned")
    return cumulative.join(F.broadcast(churn_totals), "field").select(
        "field",
        "threshold",
        flagged.alias("flagged"),
        flagged_churned.alias("flagged_churned"),
        F.try_divide(flagged_churned, flagged).alias("rule_precision"),
        F.try_divide(flagged_churned, "all_churned").alias("rule_recall"),
    )


def rules_effect(scored: DataFrame) -> DataFrame:
    """Count correct predictions on labeled records, with and without rule overrides."""
    rule_class = F.col("rule_class")
    churn = F.col("churn")
    decided_by = (
        F.when(rule_class == 1, "risk_rule")
        .when(rule_class == 0, "loyalty_rule")
        .otherwise(MODEL)
    )
    return (
        scored.filter(has_binary_label())
        .groupBy(decided_by.alias("decided_by"), churn)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("model_class") == churn).alias("model_right"),
            F.count_if(F.col("churn_prediction") == churn).alias("final_right"),
        )
    )
