"""Answer a whole table of queries with joins, instead of one job per query.

A request has `request_id`, the name lists `entity_terms` and `attribute_terms`, and the bounds `after_date` and
`before_date`. They mean what they do in `Model.query`; a null column does not filter.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.datetimes import format_datetime, parse_year
from factloom.lookup import resolve_terms
from factloom.model import RESULT_COLUMNS, Model
from factloom.operators.frames import hint_hash_join, union_all
from factloom.schema import DIMENSIONS, RECORD_KEY, Dimension
from factloom.storage import stage

# Requests that only have bounds meet the records by year. Years outside this range share its end buckets.
_FIRST_BUCKET, _LAST_BUCKET = 1970, 2070
_NO_YEAR_BUCKET = 0


class QueryResults(NamedTuple):
    """The matching records by `request_id`, and each refused request with a `term` that its table lacks."""

    answers: DataFrame
    refused: DataFrame


def count_requested_terms(requests: DataFrame, dimension: Dimension) -> DataFrame:
    """Each distinct non-null `term` of the dimension's lists, with `n_requests`, the requests that use it."""
    terms = requests.select(
        F.explode(F.array_distinct(f"{dimension.table}_terms")).alias("term")
    )
    return terms.dropna().groupBy("term").agg(F.count("*").alias("n_requests"))


def answer_requests(model: Model, requests: DataFrame) -> QueryResults:
    """Match every request with the model's records.

    Each request is joined on its most selective filter: entities, else attributes, else years. The other filters
    are tested on the joined rows, so no request is compared with records outside that first selection.
    """
    resolved = stage(resolve_requests(model, requests))
    accepted = resolved.filter("unknown IS NULL").drop("unknown")
    # Requests without entities are few but match much. Staged apart, they are broadcast while they measure small.
    broad = stage(accepted.filter("entity_ids IS NULL"))

    records = model.record.select(*RECORD_KEY, "record_value")
    by_entity = records.join(
        hint_hash_join(_explode_requests(accepted, "entity_ids", "entity_uuid")),
        "entity_uuid",
    ).filter("attribute_ids IS NULL OR array_contains(attribute_ids, attribute_uuid)")
    by_attribute = records.join(
        _explode_requests(broad, "attribute_ids", "attribute_uuid"), "attribute_uuid"
    )
    by_year = records.withColumn(
        "bucket", _year_bucket("datetime", _NO_YEAR_BUCKET)
    ).join(
        _explode_requests(
            broad.filter("attribute_ids IS NULL").withColumn(
                "buckets", _request_year_buckets()
            ),
            "buckets",
            "bucket",
        ),
        "bucket",
    )

    in_range = "(after_date IS NULL OR datetime > after_date) AND (before_date IS NULL OR datetime < before_date)"
    matches = union_all(
        pairs.filter(in_range).select("request_id", *records.columns)
        for pairs in (by_entity, by_attribute, by_year)
    )
    refused = resolved.filter("unknown IS NOT NULL").select("request_id", "unknown.*")
    return QueryResults(
        model.with_names(matches).select("request_id", *RESULT_COLUMNS), refused
    )


def resolve_requests(model: Model, requests: DataFrame) -> DataFrame:
    """The requests with `entity_ids` and `attribute_ids` in place of names; `unknown` is a term without an id."""
    terms = union_all(
        resolve_terms(
            requests.select(
                "request_id",
                F.explode(F.array_distinct(f"{dimension.table}_terms")).alias("term"),
            ),
            model.dimension(dimension),
            dimension,
        ).select(
            "request_id", F.lit(dimension.table).alias("table_name"), "term", "uuid"
        )
        for dimension in DIMENSIONS
    )
    found = terms.groupBy("request_id").agg(
        F.expr("collect_set(uuid) FILTER (WHERE table_name = 'entity') AS entity_ids"),
        F.expr(
            "collect_set(uuid) FILTER (WHERE table_name = 'attribute') AS attribute_ids"
        ),
        F.expr("min(struct(table_name, term)) FILTER (WHERE uuid IS NULL) AS unknown"),
    )
    return requests.join(found, "request_id", "left").selectExpr(
        "request_id",
        "if(entity_terms IS NULL, NULL, coalesce(entity_ids, array())) AS entity_ids",
        "if(attribute_terms IS NULL, NULL, coalesce(attribute_ids, array())) AS attribute_ids",
        "after_date",
        "before_date",
        "unknown",
    )


def _explode_requests(requests: DataFrame, array: str, element: str) -> DataFrame:
    return requests.withColumn(element, F.explode(array)).drop(array)


def _year_bucket(time: str, without_year: int) -> Column:
    year = parse_year(format_datetime(F.col(time), "year"))
    bucket = F.least(F.greatest(year, F.lit(_FIRST_BUCKET)), F.lit(_LAST_BUCKET))
    return F.when(year.isNotNull(), bucket).otherwise(without_year)


def _request_year_buckets() -> Column:
    """Every bucket that can hold a time between a request's bounds. A bound without a year excludes none."""
    first = _year_bucket("after_date", _FIRST_BUCKET)
    last = _year_bucket("before_date", _LAST_BUCKET)
    return F.array_append(F.sequence(first, F.greatest(first, last)), _NO_YEAR_BUCKET)
