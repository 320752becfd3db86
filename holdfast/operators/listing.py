"""Paginated listing of predictions, with filtering, search, sorting and row counts."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parameters import (
    normalize_case,
    integer_parameter,
    matches_search,
    searchable_columns,
)
from holdfast.functions.times import timestamp_literal, time_text
from holdfast.operators.charts import newest_first
from holdfast.operators.filters import (
    ALL_CUSTOMERS,
    SEGMENT_KEYS,
    Segment,
    filter_segment,
    join_requests_by_segment,
    search,
    requested_segment_keys,
    with_segment_keys,
)
from holdfast.operators.frames import alias_columns, literal_df, named_struct, union_all
from holdfast.operators.joins import fits_broadcast
from holdfast.operators.ranking import (
    top_k_bounds,
    number_rows,
    ranked_top_k,
    running_totals,
    within_bound,
)
from holdfast.operators.searches import search_all
from holdfast.runtime.scratch import materialize
from holdfast.schema import LISTING_COLUMNS, LISTING_REQUEST_SCHEMA, NUMERIC_FEATURES

MAX_PAGE_LENGTH = 50
MAX_TOP_K = 1_000
PAGING_DEFAULTS = {"page_start": 0, "page_length": 10, "order_column": 0}

_EPOCH = datetime(1970, 1, 1)
_HEX_DIGITS = "0123456789ABCDEF"
_ID_HEX_DIGITS = 13


@dataclass(frozen=True)
class PageRequest:
    """The raw pagination, sort and search parameters of one request."""

    page_start: str | int | None = None
    page_length: str | int | None = None
    order_column: str | int | None = None
    order_dir: str | None = None
    search_text: str | None = None


def page(
    predictions: DataFrame,
    request: PageRequest,
    segment: Segment = ALL_CUSTOMERS,
    max_top_k: int = MAX_TOP_K,
) -> DataFrame:
    """Return one request's page, pushing its filters down to the scan. See `pages` for columns.

    A page that ends within ``max_top_k`` rows uses a plain top-k, with no shuffle.
    Raises ``ValueError`` for pagination values that are negative or not integers.
    """
    parameters = (0, *astuple(request), *astuple(segment))
    requests = literal_df(
        predictions.sparkSession, [parameters], LISTING_REQUEST_SCHEMA
    )
    parsed = _parse_requests(requests).first()
    if parsed.error:
        raise ValueError(parsed.error)

    filtered = search(filter_segment(predictions, segment), request.search_text)
    if parsed.page_end > max_top_k:
        page_df = _page_rows(filtered, requests)
    else:
        column = F.col(LISTING_COLUMNS[parsed.order_column])
        order = [column.desc() if parsed.descending else column, F.col("customer_id")]
        page_df = (
            ranked_top_k(filtered, parsed.page_end, order)
            .filter(F.col("place") > parsed.page_start)
            .withColumns(
                {"row_no": F.col("place"), "group_size": F.lit(filtered.count())}
            )
        )
    return page_df.select(*_page_columns(predictions.count())).orderBy("row_no")


def pages(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the page for each request, with row numbers and the total and filtered row counts.

    Invalid requests return no rows and do not affect the others; `request_errors` reports them.

    Two scans, shared by all requests, avoid a full sort. The first counts each request's matches
    and computes an upper bound on the sort key at the end of its page. The second keeps only the
    rows within that bound for ranking. Their number scales with page depth, not table size.
    """
    columns = _page_columns(predictions.count())
    return _page_rows(predictions, requests).select("request_id", *columns)


def request_errors(requests: DataFrame) -> DataFrame:
    """Return the validation ``error`` for each invalid request."""
    return (
        _parse_requests(requests)
        .filter(F.col("error").isNotNull())
        .select("request_id", "error")
    )


def listing_counts(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and its total and filtered row counts (0 if invalid).

    Counts are pre-aggregated by segment, for the whole table and for each distinct search.
    Requests sum those counts, so an extra request adds no per-row work unless its search is new.
    """
    parsed = _parse_requests(requests)
    is_valid = F.col("error").isNull()
    valid_requests = parsed.filter(is_valid)
    keyed_df = with_segment_keys(predictions)
    segment_counts = materialize(keyed_df.groupBy(*SEGMENT_KEYS).count())
    total = segment_counts.agg(F.sum("count")).first()[0] or 0

    search_hits = search_all(keyed_df, valid_requests).withColumnRenamed(
        "search_text", "found_by"
    )
    partial_counts = union_all(
        [segment_counts, search_hits.groupBy("found_by", *SEGMENT_KEYS).count()]
    )
    same_search = F.col("found_by").eqNullSafe(F.col("search_text"))
    matches = join_requests_by_segment(
        partial_counts,
        valid_requests,
        "plan",
        [same_search],
        small=fits_broadcast(valid_requests),
    )
    counts = matches.groupBy("request_id").agg(F.sum("count").alias("count"))
    return parsed.join(counts, "request_id", "left").select(
        "request_id",
        F.when(is_valid, "ok").otherwise("invalid").alias("status"),
        F.when(is_valid, total).otherwise(0).cast("long").alias("records_total"),
        F.coalesce("count", F.lit(0)).alias("records_filtered"),
    )


def number_pages(
    predictions: DataFrame, page_length: int = MAX_PAGE_LENGTH
) -> DataFrame:
    """Add ``row_no`` and ``page_no`` in the listing's initial sort order, newest first."""
    numbered = number_rows(predictions, newest_first())
    return numbered.withColumn("page_no", F.ceil(F.col("row_no") / page_length))


def _parse_requests(requests: DataFrame) -> DataFrame:
    paging = {
        name: F.when(F.col(name).isNull(), default).otherwise(
            integer_parameter(F.col(name))
        )
        for name, default in PAGING_DEFAULTS.items()
    }
    errors = [
        F.when(value.isNull() | (value < 0), f"{name} must be an integer of 0 or more")
        for name, value in paging.items()
    ]
    page_end = paging["page_start"] + F.least(
        paging["page_length"], F.lit(MAX_PAGE_LENGTH)
    )
    return requests.select(
        "request_id",
        F.coalesce(*errors).alias("error"),
        paging["page_start"].alias("page_start"),
        page_end.alias("page_end"),
        F.least(paging["order_column"], F.lit(len(LISTING_COLUMNS) - 1)).alias(
            "order_column"
        ),
        F.col("order_dir").eqNullSafe("desc").alias("descending"),
        normalize_case(F.col("search_text")).alias("search_text"),
        *requested_segment_keys(),
    )


def _join_matching_predictions(
    predictions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Join each parsed request to the predictions that match its segment and search text."""
    elapsed = F.col("prediction_time") - timestamp_literal(_EPOCH)
    id_prefix = F.conv(F.rpad(F.hex("customer_id"), _ID_HEX_DIGITS, "0"), 16, 10).cast(
        "long"
    )
    sort_columns = {"elapsed": elapsed, "id_fraction": id_prefix / 16**_ID_HEX_DIGITS}
    keyed_df = with_segment_keys(predictions).withColumns(
        searchable_columns() | sort_columns
    )
    matches = join_requests_by_segment(
        keyed_df, requests, "customer_id", small=fits_broadcast(requests)
    )
    return matches.filter(
        F.col("search_text").isNull() | matches_search(F.col("search_text"))
    )


def _page_rows(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each page's rows, with ``row_no`` and the request's match count (``group_size``)."""
    start = F.col("page_start")
    end = F.col("page_end")
    key = F.col("sort_key")
    valid_requests = _parse_requests(requests).filter(
        F.col("error").isNull() & (end > start)
    )
    major_key, numeric_key = _coarse_sort_key()

    matches = _join_matching_predictions(predictions, valid_requests)
    bounds = top_k_bounds(
        matches, numeric_key, end, ["request_id"], F.col("customer_id"), major_key
    )
    bounded_requests = materialize(
        valid_requests.join(bounds, "request_id").filter(F.col("group_size") > start)
    )

    candidates = (
        _join_matching_predictions(predictions, bounded_requests)
        .filter(within_bound(named_struct(major=major_key, lowest=numeric_key)))
        .withColumn("sort_key", _sort_key())
        .select("request_id", start, end, "group_size", key, *LISTING_COLUMNS)
    )
    # Ranking reads its input twice. Shuffle first so the second read does not rescan the table.
    ranked = running_totals(
        candidates.hint("rebalance"), [key], {"row_no": F.lit(1)}, by=["request_id"]
    )
    return ranked.filter(F.col("row_no").between(start + 1, end))


def _page_columns(records_total: int) -> list[Column]:
    counts = {
        "row_no": F.col("row_no"),
        "records_total": F.lit(records_total),
        "records_filtered": F.col("group_size"),
    }
    display_columns = {name: F.col(name) for name in LISTING_COLUMNS}
    display_columns["prediction_time"] = time_text(display_columns["prediction_time"])
    return alias_columns(
        {name: count.cast("long") for name, count in counts.items()} | display_columns
    )


def _sort_key() -> Column:
    """Build a struct key whose ascending order matches the request's sort order.

    A request sorts by a number, a time or a string, and the other two fields are null. For a
    descending sort that field is inverted; the ``customer_id`` tiebreaker is always ascending.
    """
    number = _sort_column([*NUMERIC_FEATURES, "churn_prediction"])
    time = F.when(_is_sorted_by("prediction_time"), F.col("elapsed"))
    text = _sort_column(["customer_id", "subscription_type"])
    descending = F.col("descending")
    return named_struct(
        number=F.when(descending, 0.0 - number).otherwise(number),
        time=F.when(descending, -time).otherwise(time),
        text=F.when(descending, _descending_text_key(text)).otherwise(text),
        customer_id=F.col("customer_id"),
    )


def _coarse_sort_key() -> tuple[Column, Column]:
    """Return a low-cardinality string key and a double key, ordered consistently with `_sort_key`.

    The customer ID prefix, added as a fraction, breaks most ties between equal integers.
    Non-integer values are rounded up instead, because adding the fraction could reorder them.
    """
    descending = F.col("descending")
    id_fraction = F.col("id_fraction")

    def to_numeric_key(value: Column) -> Column:
        value = F.when(descending, -value).otherwise(value)
        return F.when(value % 1 == 0, value + id_fraction).otherwise(
            F.ceil(value).cast("double")
        )

    plan = _sort_column(["subscription_type"])
    numeric_key = (
        F.when(
            _is_sorted_by("customer_id"),
            F.when(descending, -id_fraction).otherwise(id_fraction),
        )
        .when(_is_sorted_by("subscription_type"), id_fraction)
        .when(
            _is_sorted_by("prediction_time"),
            to_numeric_key(F.col("elapsed").cast("decimal(20, 6)")),
        )
        .otherwise(
            to_numeric_key(_sort_column([*NUMERIC_FEATURES, "churn_prediction"]))
        )
    )
    return F.when(descending, _descending_text_key(plan)).otherwise(plan), numeric_key


def _sort_column(names: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(_is_sorted_by(name), F.col(name)) for name in names])


def _is_sorted_by(name: str) -> Column:
    return F.col("order_column") == LISTING_COLUMNS.index(name)


def _descending_text_key(text: Column) -> Column:
    """Encode a string to sort in reverse order. The "~" terminator puts "ab" after "abc"."""
    return F.concat(
        F.translate(F.hex(text), _HEX_DIGITS, _HEX_DIGITS[::-1]), F.lit("~")
    )
