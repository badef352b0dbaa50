"""The model's six hyperparameters, their defaults and their search grids."""

import math
from collections.abc import Mapping

# Listed in tuning order. genre_lambda is tuned only to check whether regularizing genres would help; the
# model itself always uses the unregularized genre mean.
DEFAULT_PARAMETERS = {
    "item_lambda": 2.5,
    "user_lambda": 5.0,
    "genre_lambda": 0.0,
    "user_genre_lambda": 8.0,
    "time_window": 1920,
    "loess_span": 0.1,
}

# Bucket widths in seconds, from 15 seconds to one day, spaced geometrically by a factor of about sqrt(2).
TIME_WINDOWS = (
    15,
    21,
    30,
    42,
    60,
    85,
    120,
    170,
    240,
    339,
    480,
    679,
    960,
    1358,
    1920,
    2715,
    3840,
    5431,
    7680,
    10861,
    15360,
    21722,
    30720,
    43445,
    61140,
    86400,
)
LAMBDAS = tuple(step / 4 for step in range(41))
WIDE_LAMBDAS = tuple(step / 2 for step in range(41))
SPANS = tuple(step / 10 for step in range(1, 11))

GRIDS = {
    "item_lambda": LAMBDAS,
    "user_lambda": LAMBDAS,
    "genre_lambda": LAMBDAS,
    "user_genre_lambda": WIDE_LAMBDAS,
    "time_window": TIME_WINDOWS,
    "loess_span": SPANS,
}


def validate_parameters(values: Mapping[str, float]) -> dict[str, float]:
    """Return a validated copy of any subset of the parameters. Raises ``ValueError`` for an invalid name or value."""
    return {name: _validate_value(name, value) for name, value in values.items()}


def _validate_value(name: str, value: float) -> float:
    if name not in DEFAULT_PARAMETERS:
        raise ValueError(
            f"unknown parameter {name!r}; the parameters are {', '.join(DEFAULT_PARAMETERS)}"
        )
    if name == "time_window":
        if not (value >= 1 and float(value).is_integer()):
            raise ValueError(
                f"time_window must be a whole, positive number of seconds, not {value}"
            )
        return int(value)
    if name == "loess_span" and not 0 < value <= 1:
        raise ValueError(f"loess_span must be above 0 and at most 1, not {value}")
    if not 0 <= value < math.inf:
        raise ValueError(f"{name} must be finite and not negative, not {value}")
    return float(value)
