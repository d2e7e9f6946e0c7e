"""Registry of built-in jobs, keyed by name."""

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from headrace.jobs import (
    catalog,
    chat,
    clinical,
    collaboration,
    crm,
    imaging,
    incremental,
    plant,
    product,
    reading,
    records,
    surveys,
    web,
)
from headrace.sources.reader import parse_comma_list, iso_time

_GENERAL_MODULES = (reading, incremental, records)
_SOURCE_MODULES = (
    crm,
    collaboration,
    chat,
    product,
    surveys,
    catalog,
    imaging,
    clinical,
    plant,
    web,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_GENERAL_MODULES, *_SOURCE_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def stores_tables(job: Callable[..., DataFrame]) -> bool:
    return "warehouse_dir" in inspect.signature(job).parameters


def parse_settings(
    job: Callable[..., DataFrame], raw_settings: Mapping[str, str]
) -> dict[str, object]:
    """Parse a job's keyword arguments from strings: ISO times, seconds, comma lists, or JSON numbers and mappings."""
    parameters = inspect.signature(job).parameters.values()
    accepted = {
        parameter.name: parameter
        for parameter in parameters
        if parameter.kind == parameter.KEYWORD_ONLY
    }
    required = [
        name
        for name, parameter in accepted.items()
        if parameter.default is parameter.empty
    ]
    if not set(required) <= set(raw_settings) <= set(accepted):
        raise ValueError(
            f"{job.__name__} needs the settings {required} and accepts {list(accepted)}"
        )
    return {
        name: _parse_setting(text, accepted[name].annotation)
        for name, text in raw_settings.items()
    }


def _parse_setting(value: object, target_type: type) -> object:
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return _parse_setting(
            value, [arg for arg in type_args if arg is not NoneType][-1]
        )
    if target_type in (str, datetime, date):
        return {str: str, datetime: iso_time, date: date.fromisoformat}[target_type](
            value
        )
    if isinstance(value, str):
        value = parse_comma_list(value) if origin is Sequence else json.loads(value)
    if origin is Mapping:
        return {
            name: _parse_setting(item, type_args[1]) for name, item in value.items()
        }
    if is_dataclass(target_type):
        return target_type(
            **{
                name: _parse_setting(item, get_type_hints(target_type)[name])
                for name, item in value.items()
            }
        )
    return timedelta(seconds=value) if target_type is timedelta else value
