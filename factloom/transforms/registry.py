"""A registry of transformations, so that a source only needs to specify a transformation key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from factloom.schema import Tables
from factloom.transforms.unmapped import infer_mapping

Transformation = Callable[[DataFrame], Sequence[DataFrame]]

# The built-in `auto` transformation infers the column roles of a wide or long table.
_TRANSFORMATIONS: dict[str, Transformation] = {
    "auto": lambda source: infer_mapping(source)(source)
}


def register_transformation(key: str, transformation: Transformation) -> None:
    """Register `transformation` for sources with this key, replacing any existing registration.

    It takes the source's DataFrame and returns an entity, an attribute and a record DataFrame with the columns of
    `schema.REQUIRED_COLUMNS`. `WideMapping` and `LongMapping` cover the usual layouts.
    """
    if not callable(transformation):
        raise TypeError(
            f"A transformation must be callable, not {type(transformation).__name__}"
        )
    _TRANSFORMATIONS[key] = transformation


def get_transformation(key: str) -> Callable[[DataFrame], Tables]:
    """Return the transformation registered under `key`, wrapped to check that it returns three DataFrames."""
    if key not in _TRANSFORMATIONS:
        raise ValueError(
            f"No transformation is registered under {key!r}; known keys: {sorted(_TRANSFORMATIONS)}"
        )
    transformation = _TRANSFORMATIONS[key]

    def apply_and_validate(source: DataFrame) -> Tables:
        tables = transformation(source)
        if not (
            isinstance(tables, Sequence)
            and len(tables) == 3
            and all(isinstance(t, DataFrame) for t in tables)
        ):
            raise TypeError(
                f"The transformation {key!r} must return an entity, an attribute and a record DataFrame"
            )
        return Tables(*tables)

    return apply_and_validate
