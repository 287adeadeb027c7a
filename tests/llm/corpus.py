"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": "ka ki ku tor vik sun gar hel mund sk".split(),
    "south": "la lo mi bel ción ra do ña que zo".split(),
    "east": "ша ко ви дра ну ст ель жи мо ря".split(),
    "west": "wy gw dd ff ae oe th rh ych ph".split(),
}
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "doc_key row kept chunks units hash hashes words lines host fingerprint component score draw total lot count"
    " length start ids kind value found spans limit licence template passage story path outline parsed _salt _bundle"
    " _place a.b"
).split()


def prose(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate deterministic multi-line text from synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(make_df(spark, CORPUS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


LONG_TEXT = prose(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "north", "a"),
    (3, " \t\r\n\x0b\x0c ", "north", None),
    (4, "one", None, "a"),
    (5, "École K İ ß 😀 \x00 two words here\x85", "south", "a"),
    (6, LONG_TEXT, "north", "a"),
    (7, "x" * 70_000, "north", "b"),
    (8, prose(1, 40), "north", "b"),
    (8, prose(1, 40), "north", "b"),
    (8, prose(2, 40), "north", "b"),
    (None, prose(1, 40), "north", "b"),
    (None, prose(3, 40, "south"), "south", None),
    (-(2**63), "12 345 !?", "south", "b"),
]
