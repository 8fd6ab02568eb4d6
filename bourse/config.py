"""Screen parameters and their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ScreenParams:
    """Parameters of one screen-and-rank request.

    The defaults are the standard screen: the year up to 2020-04-01 between
    London midnights, volatility below 4, P/E strictly between 0 and 25, the
    return over the last 5 observations, and the best 5 assets.
    """

    end_date: dt.date = dt.date(2020, 4, 1)
    volatility_ceiling: float = 4.0
    pe_threshold: float = 25.0
    return_periods: int = 5
    top_k: int = 5
    lookback_days: int = 365
    tz: str = "Europe/London"


DEFAULT_PARAMS = ScreenParams()

# Rows per chunk when a ticker's series is split across tasks; see
# bourse.operators.series.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
