"""The configured transform chain of a load job.

Always clean (defaults) and standardise column names; then, when configured and in
this order, cast types, filter, add features and aggregate. The configuration uses
the standardised column names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerline.operators.aggregate import aggregate_data
from ledgerline.operators.clean import cast_types, clean_data, standardize_columns
from ledgerline.operators.features import create_features
from ledgerline.operators.filters import filter_data

KNOWN_KEYS = {"type_mapping", "filters", "features", "aggregation", "cleaning", "naming_convention"}


def validate_config(config: Mapping | None) -> dict:
    config = dict(config or {})
    unknown = set(config) - KNOWN_KEYS
    if unknown:
        raise ValueError(f"unknown transformation settings: {sorted(unknown)}")
    agg = config.get("aggregation")
    if agg is not None and not ({"group_by", "aggregations"} <= set(agg)):
        raise ValueError("aggregation needs group_by and aggregations")
    return config


def transform_data(df: DataFrame, transformation_config: Mapping | None = None) -> DataFrame:
    config = validate_config(transformation_config)
    df = clean_data(df, **config.get("cleaning", {}))
    df = standardize_columns(df, config.get("naming_convention", "snake_case"))
    if config.get("type_mapping"):
        df = cast_types(df, config["type_mapping"])
    if config.get("filters"):
        df = filter_data(df, config["filters"])
    if config.get("features"):
        df = create_features(df, config["features"])
    if config.get("aggregation"):
        df = aggregate_data(df, config["aggregation"]["group_by"], config["aggregation"]["aggregations"])
    return df
