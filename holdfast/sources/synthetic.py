"""Synthetic customer data for demos and load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import (
    DEFAULT_SEED,
    uniform_to_integer,
    uniform_to_choice,
    uniform,
)
from holdfast.schema import RECORD_FIELDS

# Values to sample for each field. Ranges are inclusive.
INTEGER_RANGES = {
    "age": (18, 69),
    "tenure": (1, 35),
    "usage_frequency": (1, 9),
    "support_calls": (0, 9),
    "payment_delay": (0, 29),
    "last_interaction": (1, 29),
    "churn": (0, 1),
}
CHOICES = {
    "gender": ("Male", "Female"),
    "subscription_type": ("Basic", "Standard", "Premium"),
    "contract_length": ("Monthly", "Quarterly", "Annual"),
}
SPEND_RANGE = (50, 1000)


def generate_customers(
    spark: SparkSession, count: int, start_id: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` records with consecutive ids, each determined by its id and the seed.

    All fields, including the label, are uniform and independent, so there is no signal to learn.
    """

    def sample(field: str) -> Column:
        return uniform(F.col("id"), field, seed)

    cents = uniform_to_integer(
        sample("total_spend"), *(100 * amount for amount in SPEND_RANGE)
    )
    columns = {
        "customer_id": F.col("id").cast("string"),
        "total_spend": cents / 100,
        "customer_feedback": F.concat(F.lit("Made-up note "), F.col("id")),
        **{
            field: uniform_to_integer(sample(field), *bounds)
            for field, bounds in INTEGER_RANGES.items()
        },
        **{
            field: uniform_to_choice(sample(field), choices)
            for field, choices in CHOICES.items()
        },
    }
    return (
        spark.range(start_id, start_id + count)
        .withColumns(columns)
        .select(*RECORD_FIELDS)
    )
