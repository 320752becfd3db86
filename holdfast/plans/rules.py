"""Jobs that apply, evaluate and tune the business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.rules import DEFAULT_RULES
from holdfast.operators import rules
from holdfast.operators.medians import impute_median, lower_medians
from holdfast.runtime.scratch import job_folder
from holdfast.sources.store import PredictionStore
from holdfast.sources.tables import Tables


def rules_decide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule that overrides the model, if any, for each incoming record."""
    decisions_df = rules.explain_rules(_imputed_records(Tables(spark, data_dir)))
    return decisions_df.select("msg_offset", "customer_id", "reason", "rule_class")


def rules_reapply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reapply the current rules to the store, write it, and return the class changes."""
    corrected_df = rules.reapply_rules(Tables(spark, data_dir).predictions())
    PredictionStore(spark, job_folder(spark, output)).replace(corrected_df)
    changed_df = corrected_df.filter(F.col("churn_prediction") != F.col("old_class"))
    return changed_df.select(
        "customer_id", "old_class", F.col("churn_prediction").alias("new_class")
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming records each rule matches and compute their observed churn rate."""
    return rules.rule_coverage(_imputed_records(Tables(spark, data_dir)))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk rule's precision and recall on the history at every possible threshold."""
    return rules.threshold_sweep(Tables(spark, data_dir).history())


def _imputed_records(tables: Tables) -> DataFrame:
    return impute_median(
        tables.records(), lower_medians(tables.history(), DEFAULT_RULES.fields)
    )
