"""Batched text search over the prediction store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parameters import (
    normalize_case,
    matches_search,
    searchable_columns,
)
from holdfast.operators.joins import fits_broadcast, skew_join

MAX_INLINE_SEARCHES = 64


def search_all(
    predictions: DataFrame, requests: DataFrame, max_inline: int = MAX_INLINE_SEARCHES
) -> DataFrame:
    """Return one row per distinct ``search_text`` in ``requests`` and matching prediction.

    The store is scanned once. Up to ``max_inline`` search terms are evaluated as inline predicates.
    Above that, each row is exploded into substrings of the terms' lengths and joined to the terms,
    so the cost does not depend on the number of searches.
    """
    searches = (
        requests.select("search_text").filter(F.col("search_text") != "").distinct()
    )
    terms = [row.search_text for row in searches.take(max_inline + 1)]
    searchable = predictions.withColumns(searchable_columns())
    if len(terms) <= max_inline:
        matches = _search_inline(searchable, terms)
    else:
        matches = _search_by_substring_join(searchable, searches)
    return matches.select("search_text", *predictions.columns)


def _search_inline(predictions: DataFrame, terms: list[str]) -> DataFrame:
    matched_terms = F.array(
        *[F.when(matches_search(normalize_case(F.lit(term))), term) for term in terms]
    )
    exploded = predictions.withColumn(
        "search_text", F.explode(matched_terms.cast("array<string>"))
    )
    return exploded.filter(F.col("search_text").isNotNull())


def _search_by_substring_join(predictions: DataFrame, searches: DataFrame) -> DataFrame:
    terms = searches.withColumn("_part", normalize_case(F.col("search_text")))
    lengths = sorted(terms.agg(F.collect_set(F.length("_part"))).first()[0])
    substrings = F.array_union(
        *[_substrings(F.col(name), lengths) for name in searchable_columns()]
    )
    exploded = predictions.withColumn("_substring", F.explode(substrings))
    join_conditions = [F.col("_substring") == F.col("_part")]
    return skew_join(
        exploded, terms, join_conditions, "customer_id", small=fits_broadcast(terms)
    )


def _substrings(text: Column, lengths: list[int]) -> Column:
    def extract_ngrams(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - length + 1)
        return F.transform(starts, lambda start: text.substr(start, length))

    valid_lengths = F.filter(F.lit(lengths), lambda length: length <= F.length(text))
    return F.flatten(F.transform(valid_lengths, extract_ngrams))
