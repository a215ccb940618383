"""Parse job parameters from strings, using the type hints of the job's keyword arguments."""

import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


class ParameterError(ValueError):
    """Raised when a job or parameter is unknown, or a value is malformed or out of range."""


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ParameterError(message)


def read_whole_number(value: int | str) -> int:
    """Parse an integer with optional dots as thousands separators: ``150.000`` is 150000."""
    text = str(value).strip()
    if not re.fullmatch(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)", text):
        raise ParameterError(f"{value!r} is not a whole number")
    return int(text.replace(".", ""))


def read_decimal(value: Decimal | str) -> Decimal:
    """Parse a number with a decimal point or comma: ``947,35`` is 947.35."""
    text = str(value).strip()
    if not re.fullmatch(r"-?[0-9]+([.,][0-9]+)?", text):
        raise ParameterError(f"{value!r} is not a number")
    return Decimal(text.replace(",", "."))


def read_date(value: date | str) -> date:
    """Parse an ISO date such as ``2025-07-15``."""
    try:
        return date.fromisoformat(str(value).strip())
    except ValueError:
        raise ParameterError(f"{value!r} is not a date like 2025-07-15") from None


def read_flag(value: bool | str) -> bool:
    text = str(value).strip().lower()
    if text not in ("true", "false"):
        raise ParameterError(f"{value!r} is neither true nor false")
    return text == "true"


_PARSERS = {
    bool: read_flag,
    date: read_date,
    Decimal: read_decimal,
    int: read_whole_number,
    str: str,
}


def accepts_parameter(job: Callable, name: str) -> bool:
    return name in inspect.signature(job).parameters


def get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters, excluding ``run_date`` and ``output_dir``."""
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and name not in ("run_date", "output_dir")
    ]


def parse_job_arguments(
    jobs: Sequence[Callable],
    values: Mapping[str, object],
    run_date: date | str,
    output_dir: str,
) -> dict[Callable, dict[str, object]]:
    """Build each job's keyword arguments, passing each value to every job that accepts it.

    Raises ``ParameterError`` if a value cannot be parsed, or if no job accepts it.
    """
    known_names = {
        parameter.name for job in jobs for parameter in get_job_parameters(job)
    }
    if unknown_names := sorted(set(values) - known_names):
        raise ParameterError(
            f"unknown parameters {unknown_names}; choose from {sorted(known_names)}"
        )
    shared_kwargs = {"run_date": read_date(run_date), "output_dir": output_dir}

    def build_kwargs(job: Callable) -> dict[str, object]:
        provided = [
            parameter
            for parameter in get_job_parameters(job)
            if parameter.name in values
        ]
        kwargs = {
            parameter.name: _parse_value(parameter, values[parameter.name])
            for parameter in provided
        }
        return kwargs | {
            name: value
            for name, value in shared_kwargs.items()
            if accepts_parameter(job, name)
        }

    return {job: build_kwargs(job) for job in jobs}


def _parse_value(parameter: inspect.Parameter, value: object) -> object:
    """Parse a value as the parameter's first annotated type. Empty optional values become None."""
    types = get_args(parameter.annotation) or (parameter.annotation,)
    if NoneType in types and value in (None, ""):
        return None
    try:
        return _PARSERS[types[0]](value)
    except ParameterError as error:
        raise ParameterError(f"{parameter.name}: {error}") from None
