"""Feature vectors for customer records: seven imputed numeric values, then three one-hot blocks.

Medians and categories are fitted with aggregations, because MLlib's exact median would collect an
entire column on one node. Categories use hash lookups and sparse vectors, so the cost per row is
independent of cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import unpivot_fields
from holdfast.operators.medians import Median, impute_median, lower_medians
from holdfast.operators.ranking import running_totals
from holdfast.runtime.folders import Folder
from holdfast.runtime.session import run_concurrently
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

DERIVED_COLUMNS = [
    f"{field}_{suffix}"
    for suffix in ("index", "encoded")
    for field in CATEGORICAL_FEATURES
]

# Maps each field to its row count per category, in category index order.
Categories = Mapping[str, Mapping[str, int]]


class FeatureSlot(NamedTuple):
    """A feature vector position: a numeric field with its fill value, or one category of a field."""

    field: str
    category: str | None
    fill_value: float | None
    records: int


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted preprocessing parameters."""

    medians: Mapping[str, Median]
    categories: Categories

    @property
    def slots(self) -> list[FeatureSlot]:
        numeric_slots = [
            FeatureSlot(field, None, *self.medians[field]) for field in NUMERIC_FEATURES
        ]
        return numeric_slots + [
            FeatureSlot(field, category, None, count)
            for field in CATEGORICAL_FEATURES
            for category, count in self.categories[field].items()
        ]

    def save(self, path: Folder) -> None:
        path.write_json({"medians": self.medians, "categories": self.categories})

    @classmethod
    def load(cls, path: Folder) -> FeatureSpace:
        data = path.read_json()
        medians = {field: Median(*median) for field, median in data["medians"].items()}
        return cls(medians, data["categories"])


def fit_features(df: DataFrame) -> FeatureSpace:
    """Fit the medians and category indexes on all rows, labeled or not."""
    fit_jobs = (lambda: lower_medians(df), lambda: fit_categories(df))
    return FeatureSpace(*run_concurrently(df.sparkSession, *fit_jobs))


def fit_categories(df: DataFrame) -> Categories:
    """Return each field's category counts, ordered by descending frequency, then code point."""
    counts = count_categories(df).collect()
    counts.sort(key=lambda row: (-row.records, row.category))
    return {
        field: {row.category: row.records for row in counts if row.field == field}
        for field in CATEGORICAL_FEATURES
    }


def prepare_features(df: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    """Impute the numeric columns in place and add the ``features`` vector."""
    imputed_df = impute_median(drop_derived_columns(df), feature_space.medians)
    return drop_derived_columns(
        assemble_features(one_hot_encode(imputed_df, feature_space.categories))
    )


def drop_derived_columns(df: DataFrame) -> DataFrame:
    """Drop the index and one-hot columns left by a previous fit."""
    return df.drop(*DERIVED_COLUMNS)


def index_categories(df: DataFrame, categories: Categories) -> DataFrame:
    """Add ``<field>_index``. With k known categories, null and unseen values get index k."""
    df, index_cols = drop_derived_columns(df), {}
    for field, labels in categories.items():
        name = f"{field}_index"
        indexer = StringIndexerModel.from_labels(
            list(labels), field, name, handleInvalid="keep"
        )
        df = indexer.transform(df)
        # Replace the indexer's metadata: it names each value, and the encoder rejects empty names.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels) + 1}}
        index_cols[name] = F.col(name).cast("int").alias(name, metadata=metadata)
    return df.select(*[index_cols.get(name, name) for name in df.columns])


def one_hot_encode(df: DataFrame, categories: Categories) -> DataFrame:
    """Add the indexes and ``<field>_encoded``, a size-k vector (all zeros if null or unseen)."""
    encoded_df = index_categories(df, categories)
    if fields := [field for field, labels in categories.items() if labels]:
        encoder = OneHotEncoder(
            inputCols=[f"{field}_index" for field in fields],
            outputCols=[f"{field}_encoded" for field in fields],
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    empty_vector = array_to_vector(F.array().cast("array<double>"))
    encoded_cols = [
        (F.col(f"{field}_encoded") if labels else empty_vector).alias(
            f"{field}_encoded", metadata={"ml_attr": {"num_attrs": len(labels)}}
        )
        for field, labels in categories.items()
    ]
    other_cols = encoded_df.drop(*[f"{field}_encoded" for field in fields]).columns
    return encoded_df.select(*other_cols, *encoded_cols)


def one_hot_encode_as_string(df: DataFrame, categories: Categories) -> DataFrame:
    """Like `one_hot_encode`, but encode each field as a bit string such as ``0100``."""
    encoded_cols = {}
    for field, labels in categories.items():
        zeros = "0" * len(labels)
        start = len(labels) + 1 - F.col(f"{field}_index")
        encoded_cols[f"{field}_encoded"] = F.substring(
            F.lit(f"{zeros}1{zeros}"), start, len(labels)
        )
    return index_categories(df, categories).withColumns(encoded_cols)


def assemble_features(encoded_df: DataFrame) -> DataFrame:
    """Assemble the numeric and one-hot columns into the ``features`` vector."""
    input_cols = [
        *NUMERIC_FEATURES,
        *[f"{field}_encoded" for field in CATEGORICAL_FEATURES],
    ]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        encoded_df
    )


def describe_vectors(
    df: DataFrame, feature_space: FeatureSpace, *keep_cols: str
) -> DataFrame:
    """Flatten each vector into its size, numeric values and active ``<field>_slot`` indices."""
    vector = F.unwrap_udt("features")
    entries = F.col("entries")
    values = vector["values"]
    # A dense vector stores neither its size nor its indices.
    indices = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(values) - 1))
    nonzero_entries = F.map_filter(
        F.map_from_arrays(indices, values), lambda _, value: value != 0
    )

    def find_active_slot(start: int, end: int) -> Column:
        return F.get(
            F.filter(F.map_keys(entries), lambda slot: slot.between(start, end - 1)), 0
        )

    columns = [F.coalesce(vector["size"], F.size(values)).alias("vector_size")]
    for slot, field in enumerate(NUMERIC_FEATURES):
        columns.append(F.coalesce(entries[slot], F.lit(0.0)).alias(field))
    start = len(NUMERIC_FEATURES)
    for field in CATEGORICAL_FEATURES:
        end = start + len(feature_space.categories[field])
        columns.append(find_active_slot(start, end).alias(f"{field}_slot"))
        start = end
    return df.withColumn("entries", nonzero_entries).select(*keep_cols, *columns)


def count_categories(df: DataFrame) -> DataFrame:
    """Count ``records`` per ``field`` and non-null ``category``."""
    unpivoted_df = unpivot_fields(df, CATEGORICAL_FEATURES, name="category").dropna()
    return unpivoted_df.groupBy("field", "category").agg(F.count("*").alias("records"))


def rank_categories(df: DataFrame) -> DataFrame:
    """Return each category's ``category_index`` as a DataFrame. Scales to any cardinality."""
    ranked_df = running_totals(
        count_categories(df), _most_frequent_first(), {"place": F.lit(1)}, by=["field"]
    )
    return ranked_df.withColumn(
        "category_index", (F.col("place") - 1).cast("int")
    ).drop("place")


def find_unseen_categories(df: DataFrame, history: DataFrame) -> DataFrame:
    """Return the categories in ``df`` that a model fitted on ``history`` encodes as all zeros."""
    counts = (
        unpivot_fields(df, CATEGORICAL_FEATURES, keep=["batch_no"], name="category")
        .dropna()
        .groupBy("field", "category")
        .agg(F.count("*").alias("records"), F.min("batch_no").alias("first_batch_no"))
    )
    share = F.col("records") / df.agg(F.count("*")).scalar()
    return counts.join(
        count_categories(history), ["field", "category"], "left_anti"
    ).select(
        "field", "category", "records", share.alias("record_share"), "first_batch_no"
    )


def _most_frequent_first() -> list[Column]:
    return [F.desc("records"), F.asc("category")]
