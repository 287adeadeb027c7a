"""Jobs that query the stored model. Value structs are flattened into columns, with bytes hex-encoded."""

from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.values import flatten_value
from factloom.lookup import resolve_terms, with_dimension_name
from factloom.model import Model
from factloom.plans.warehouse import (
    output_path,
    publish,
    read_table,
    read_tables,
    load_stored_model,
)
from factloom.query_requests import answer_requests, count_requested_terms
from factloom.schema import ATTRIBUTE, ENTITY
from factloom.transforms.mappings import build_dimension_table


def query_star_join(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all records joined to their entity and attribute names."""
    return flatten_value(load_stored_model(spark, warehouse).query())


def query_all_entities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all entities with their descriptions. `all` takes precedence over filters in the same call."""
    return load_stored_model(spark, warehouse).query(
        all="entity", entity="Ulmavik Drenn Mills"
    )


def query_all_attributes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all attributes with their descriptions, including unused attributes."""
    return load_stored_model(spark, warehouse).query(all="attribute")


def query_all_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the value of every record, without its timestamp, entity or attribute."""
    return flatten_value(load_stored_model(spark, warehouse).query(all="record"))


def query_by_entity_name(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the full history of the entity with the most records, selected by name."""
    return flatten_value(
        load_stored_model(spark, warehouse).query(entity="Zorvane Quillet Grid")
    )


def query_by_entity_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the records for a list of entities. Duplicate names do not produce duplicate rows."""
    names = ["Ulmavik Drenn Mills", "Péllorin Vasq Freight", "Ulmavik Drenn Mills"]
    return flatten_value(load_stored_model(spark, warehouse).query(entity=names))


def query_by_attribute_name(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the revenue records for all entities and timestamps."""
    return flatten_value(load_stored_model(spark, warehouse).query(attribute="revenue"))


def query_by_attribute_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all records for a list of attributes with different value kinds."""
    names = ["tags", "logo", "listed", "rating", "serial_no", "note", "tags"]
    return flatten_value(load_stored_model(spark, warehouse).query(attribute=names))


def query_by_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one entity's power draw records, filtering by UUID to skip the name lookup."""
    entity_id = UUID("2f8b04d7-c9a3-4e51-b6f0-18a7d35e92cb")
    power_draw_id = UUID("cad9bc35-8fc3-4606-8577-7981b13103b8")
    return flatten_value(
        load_stored_model(spark, warehouse).query(
            entity=entity_id, attribute=power_draw_id
        )
    )


def query_date_range(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all records in a date range, across mixed datetime precisions."""
    return flatten_value(
        load_stored_model(spark, warehouse).query(
            after_date="2023", before_date="2024-03-15"
        )
    )


def query_combined(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the records that match combined entity, attribute and date filters."""
    result = load_stored_model(spark, warehouse).query(
        entity=["Zorvane Quillet Grid", "Ulmavik Drenn Mills"],
        attribute=["revenue", "status", "power_draw", "door_open"],
        after_date="2021",
        before_date="2024-07",
    )
    return flatten_value(result)


def describe_entity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all records for one entity, selected by an uppercase UUID in braces."""
    return flatten_value(
        load_stored_model(spark, warehouse).describe_entity(
            "{7C1E5A90-3B6D-4F28-9A41-D0E2B7C4F615}"
        )
    )


def describe_attribute(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all status records with their entities, selecting the attribute by a UUID in URN format."""
    status_urn = "urn:uuid:73E284E2B352418189FE5F2E6080AD0E"
    return flatten_value(
        load_stored_model(spark, warehouse).describe_attribute(status_urn)
    )


def entities_with_attribute(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the entities that have at least one share price record."""
    return load_stored_model(spark, warehouse).entities_with("share_price")


def lookup_entity_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resolve each requested entity name to its ID, and count the requests that use it."""
    requests, entities = read_tables(
        spark, warehouse, "query_requests", "model_entities"
    )
    resolved_terms = resolve_terms(
        count_requested_terms(requests, ENTITY), entities, ENTITY
    )
    return resolved_terms.selectExpr("term", "uuid AS entity_uuid", "n_requests")


def lookup_attribute_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resolve each requested attribute name to its ID, using the first match if there are several."""
    requests, attributes = read_tables(
        spark, warehouse, "query_requests", "model_attributes"
    )
    resolved_terms = resolve_terms(
        count_requested_terms(requests, ATTRIBUTE), attributes, ATTRIBUTE
    )
    return resolved_terms.selectExpr(
        "term", "uuid AS attribute_uuid", "n_matches", "n_requests"
    )


def lookup_numeric_entities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resolve the requested entity terms against the sites, which have numeric names."""
    requests, sites = read_tables(spark, warehouse, "query_requests", "source_sites")
    resolved_terms = resolve_terms(
        count_requested_terms(requests, ENTITY),
        build_dimension_table(sites, ENTITY, F.col("site_no")),
        ENTITY,
    )
    return resolved_terms.selectExpr("term", "name AS as_number", "uuid AS entity_uuid")


def answer_query_requests(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Run all query requests as a batch, and write the results and the rejected requests."""
    results, rejected_requests = answer_requests(
        load_stored_model(spark, warehouse),
        read_table(spark, warehouse, "query_requests"),
    )
    return flatten_value(
        publish(
            spark, output, "answers", answers=results, refused=rejected_requests
        ).read("answers")
    )


def save_and_reopen_model(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Save the stored model to a directory, reload it, and return its records."""
    model_dir = output_path(spark, output, "model")
    load_stored_model(spark, warehouse).save(model_dir)
    model = Model.open(spark, model_dir)
    records_with_names = with_dimension_name(
        with_dimension_name(model.record, model.entity, ENTITY),
        model.attribute,
        ATTRIBUTE,
    )
    columns = (
        "record_pos",
        "datetime",
        ENTITY.uuid,
        ENTITY.name,
        ATTRIBUTE.uuid,
        ATTRIBUTE.name,
        "record_value",
    )
    return flatten_value(records_with_names.select(*columns))
