"""The warehouse's source types and their registered transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.plans.warehouse import read_tables
from factloom.schema import Tables
from factloom.sources.source import Source
from factloom.streaming.readings import READINGS
from factloom.transforms.mappings import LongMapping, WideMapping
from factloom.transforms.registry import register_transformation

FILINGS = WideMapping(
    entity="name",
    datetime="period",
    values=("revenue", "staff", "status", "listed", "tags", "logo"),
    description="description",
    position="row_pos",
)
FILED_FILINGS = WideMapping(
    "name",
    "period",
    values=("revenue", "staff", "status", "listed"),
    position="file_id",
)
ORDERS = WideMapping("customer", "day", description="segment", position="position")


def site_tables(sites: DataFrame) -> Tables:
    """Unpivot each site's area, coordinates and gauge readings, using the site number as the entity name."""
    field_paths = {"area": "area", "lat": "place.lat", "lon": "place.lon"}
    field_structs = [
        F.expr(f"struct('{name}' AS name, double({path}) AS reading)")
        for name, path in field_paths.items()
    ]
    measures = F.concat(F.array(*field_structs), F.coalesce("gauges", F.array()))
    return LongMapping("site_no", "name", "surveyed_on", "reading")(
        sites.select("*", F.inline(measures))
    )


register_transformation("filings", FILINGS)
register_transformation("filed_filings", FILED_FILINGS)
register_transformation("orders", ORDERS)
register_transformation("readings", READINGS)
register_transformation("sites", site_tables)


def load_all_sources(spark: SparkSession, warehouse: str) -> list[Source]:
    """Load the filings, readings and sites sources, in order of precedence for names and descriptions."""
    wide_df, long_df, sites_df = read_tables(
        spark, warehouse, "source_wide", "source_long", "source_sites"
    )
    return [
        Source("filings", wide_df),
        Source("readings", long_df),
        Source("sites", sites_df),
    ]
