"""Integrate tables, files and feeds into one validated entity-attribute-record model on Apache Spark."""

import sys

from pyspark import cloudpickle

from factloom.errors import UnknownNameError, ValidationError
from factloom.functions.values import flatten_value
from factloom.model import Model
from factloom.quality.validation import inspect_tables, validate
from factloom.schema import Tables
from factloom.session import build_session
from factloom.sources.source import Source
from factloom.transforms.build import transform
from factloom.transforms.mappings import LongMapping, WideMapping
from factloom.transforms.registry import register_transformation

__all__ = [
    "LongMapping",
    "Model",
    "Source",
    "Tables",
    "UnknownNameError",
    "ValidationError",
    "WideMapping",
    "build_session",
    "flatten_value",
    "inspect_tables",
    "register_transformation",
    "transform",
    "validate",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
