"""Choose the role of every column of tables whose layout is unknown, in the same jobs for all of them.

The values decide. The time is the column that best reads as times, and the entity the one that best tells apart the
rows of one time. If rows still share entity and time, and one more column of recurring labels tells them apart, the
table is long and that column names the attribute. Headers, and names that a model knows already, only add weight.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factloom.functions.datetimes import (
    normalize_iso_datetime,
    is_well_formed,
    parse_year,
)
from factloom.model import Model
from factloom.operators.groups import join_aggregate, with_membership_flag
from factloom.storage import frees_scratch, stage

# Words in a header that speak for a role.
TIME_KEYWORDS = (
    "date",
    "datetime",
    "day",
    "month",
    "period",
    "time",
    "timestamp",
    "year",
)
ENTITY_KEYWORDS = (
    "code",
    "company",
    "customer",
    "entity",
    "firm",
    "id",
    "key",
    "name",
    "site",
    "symbol",
    "ticker",
)
ATTRIBUTE_KEYWORDS = (
    "attribute",
    "field",
    "indicator",
    "measure",
    "metric",
    "property",
    "variable",
)

_COLUMN_KEY = ["file_id", "column_name"]
_ROW_KEY = ["file_id", "row_label"]
# Several words that start like a name and do not end like a sentence.
_PROPER_NAME_PATTERN = r"\A[\p{Lu}\p{Lo}]\S*+ .*(?<![.!?])\z"
# Four-digit numbers that spread more widely than this read as quantities, unless the header calls them times.
_YEAR_SPREAD = 300
_PRESENT_YEAR = 2000


@frees_scratch
def choose_roles(cells: DataFrame, known: Model | None = None) -> DataFrame:
    """One row per file and column with its `role`: `time`, `entity`, `attribute`, `value` or `annotation`.

    `cells` are the rows of `deliveries.read_cells`. A file gets no time column if none consists mostly of times, and
    no entity column if none consists mostly of text or integers. A long file has one value column; its other columns,
    such as units and remarks, are annotations. So are row numbers.
    """
    columns = stage(_assign_role(_profile_columns(cells, known), "time", _time_score()))
    columns = stage(
        _assign_role(_with_key_cardinality(columns, cells), "entity", _entity_score())
    )
    columns = _assign_role(
        _with_key_cardinality(columns, cells), "attribute", _attribute_score()
    )

    is_long = F.coalesce(
        F.bool_or(F.col("role") == "attribute").over(_file_window()), F.lit(False)
    )
    columns = _assign_role(
        columns.withColumn("is_long", is_long),
        "value",
        F.when(F.col("is_long"), _value_score()),
    )
    rest = F.when(F.col("is_long") | F.col("numbers_rows"), "annotation").otherwise(
        "value"
    )
    role = F.coalesce("role", rest).alias("role")
    return stage(
        columns.select(
            *_COLUMN_KEY, "column_no", role, "n_values", "has_floats", "is_long"
        )
    )


def _profile_columns(cells: DataFrame, known: Model | None) -> DataFrame:
    text, kind = F.col("text"), F.col("kind")
    if known:
        cells = with_membership_flag(
            cells,
            known.entity.selectExpr("string(entity_name) AS text"),
            ["text"],
            "is_entity",
        )
        cells = cells.withColumn("attribute_name", F.lower(text))
        cells = with_membership_flag(
            cells, known.attribute, ["attribute_name"], "is_attribute"
        )
    else:
        cells = cells.withColumns(
            dict.fromkeys(["is_entity", "is_attribute"], F.lit(False))
        )

    integer = F.when(kind == "int", text.try_cast("bigint"))
    shares = {
        "times": is_well_formed(normalize_iso_datetime(text)),
        "years": parse_year(text).isNotNull(),
        "texts": kind == "str",
        "integers": kind == "int",
        "capitalised": text.rlike(r"\A\p{Lu}"),
        "proper_names": text.rlike(_PROPER_NAME_PATTERN),
        "known_entities": F.col("is_entity"),
        "known_attributes": F.col("is_attribute"),
    }
    profiles = cells.groupBy(_COLUMN_KEY).agg(
        F.min("column_no").alias("column_no"),
        F.count("*").alias("n_values"),
        F.count_distinct(F.xxhash64(text)).alias("n_distinct"),
        *(
            (F.count_if(condition) / F.count("*")).alias(name)
            for name, condition in shares.items()
        ),
        F.avg(parse_year(text)).alias("mean_year"),
        F.stddev_pop(parse_year(text)).alias("year_spread"),
        F.when(F.min(integer).between(0, 1), F.max(integer)).alias("counts_to"),
        F.bool_or(kind == "float").alias("has_floats"),
    )
    counts_up = F.expr(
        "integers = 1 AND n_distinct >= greatest(8, 0.9 * n_values, 0.9 * counts_to)"
    )
    return profiles.withColumns(
        {
            "filled": F.col("n_values") / F.max("n_values").over(_file_window()),
            "numbers_rows": F.isnotnull("counts_to") & counts_up,
            "role": F.lit(None).cast("string"),
        }
    )


def _with_key_cardinality(columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Among the rows that a column fills, how many distinct keys the roles so far give, without and with the column."""
    hashed = cells.select(
        *_ROW_KEY, "column_name", F.xxhash64("column_name", "text").alias("hash")
    )
    in_key = hashed.join(columns.filter(F.isnotnull("role")), _COLUMN_KEY, "left_semi")
    keyed = hashed.join(
        in_key.groupBy(_ROW_KEY).agg(F.bit_xor("hash").alias("key")), _ROW_KEY, "left"
    )
    by_key = keyed.groupBy(*_COLUMN_KEY, "key").agg(F.count_distinct("hash").alias("n"))
    power = by_key.groupBy(_COLUMN_KEY).agg(
        F.count("*").alias("n_keys"), F.sum("n").alias("n_longer_keys")
    )
    return join_aggregate(columns.drop("n_keys", "n_longer_keys"), power, _COLUMN_KEY)


def _time_score() -> Column:
    header = _header_keyword_score(TIME_KEYWORDS)
    reads_as_quantity = (
        (F.col("years") == F.col("times"))
        & (F.col("year_spread") > _YEAR_SPREAD)
        & (header == 0)
    )
    remoteness = F.zeroifnull(
        F.col("years") * F.abs(F.col("mean_year") - _PRESENT_YEAR) / _PRESENT_YEAR
    )
    is_constant = (F.col("n_distinct") == 1).cast("int")
    score = F.col("times") * F.col("filled") + header - remoteness - is_constant / 4
    return F.when((F.col("times") >= 0.5) & ~reads_as_quantity, score)


def _entity_score() -> Column:
    """Names fill nearly every row, are text rather than numbers, differ within one time and come again in another."""
    likeness = F.col("filled") * (F.col("texts") + 0.8 * F.col("integers"))
    tells_apart = F.col("n_longer_keys") / F.col("n_values")
    recurs = F.least(F.lit(1), 3 * (1 - F.col("n_distinct") / F.col("n_values")))
    looks = F.col("proper_names") + F.col("capitalised") / 5
    varied = F.when(F.col("n_distinct") > 1, recurs / 2 + looks).otherwise(0)
    speaks_for = _header_keyword_score(ENTITY_KEYWORDS) + F.col("known_entities") * (
        1 + F.col("texts")
    )
    speaks_against = (
        _header_keyword_score(ATTRIBUTE_KEYWORDS)
        + F.col("known_attributes")
        + F.col("numbers_rows").cast("int")
    )
    score = (
        likeness * (0.5 + tells_apart + varied)
        + speaks_for
        - 2 * speaks_against
        - F.col("times") * F.col("texts")
    )
    return F.when(F.col("texts") + F.col("integers") > 0.5, score)


def _attribute_score() -> Column:
    """Attribute names recur, and complete a key that entity and time alone leave ambiguous."""
    completes_key = F.expr(
        "n_keys <= 0.75 * n_longer_keys AND n_longer_keys >= 0.8 * n_values"
    )
    by_data = completes_key & F.expr("2 * n_distinct <= n_values")
    n_free = F.count_if(F.isnull("role")).over(_file_window())
    by_name = (F.col("known_attributes") > 0.5) | (
        (n_free == 2) & (_header_keyword_score(ATTRIBUTE_KEYWORDS) > 0)
    )
    score = F.expr(
        "(n_longer_keys - n_distinct) / n_values + known_attributes"
    ) + _header_keyword_score(ATTRIBUTE_KEYWORDS)
    return F.when((by_data | by_name) & (F.col("texts") > 0.5) & (n_free > 1), score)


def _value_score() -> Column:
    """The values of a long table vary most, and are not only text, times or row numbers."""
    return F.expr(
        "n_distinct * (1.1 - texts) * (1.1 - times + years) * if(numbers_rows, 0.01, 1)"
    )


def _assign_role(columns: DataFrame, role: str, score: Column) -> DataFrame:
    """Give `role` to the free column of each file that has the highest score, unless all scores are null."""
    ranking = _file_window().orderBy(
        F.desc_nulls_last("score"), "column_no", "column_name"
    )
    wins = F.isnotnull("score") & (F.row_number().over(ranking) == 1)
    scored = columns.withColumn("score", F.when(F.isnull("role"), score))
    return scored.withColumn("role", F.when(wins, role).otherwise(F.col("role"))).drop(
        "score"
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id")


def _header_keyword_score(words: tuple[str, ...]) -> Column:
    has_word = F.lower("column_name").rlike(rf"(?<![a-z])({'|'.join(words)})(?![a-z])")
    return has_word.cast("int")
