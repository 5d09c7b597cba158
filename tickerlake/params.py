"""Parameters of the indicator set and the screens.

Output column names follow the parameters (``sma_20``, ``rsi_14`` ...), so a
different window gives a differently named column rather than a silently
mislabelled one.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IndicatorParams:
    """Windows are counted in bars, not calendar days."""

    sma_windows: tuple[int, ...] = (20, 50, 200)
    ema_spans: tuple[int, ...] = (12, 26, 50, 200)
    ema_lookback_mult: int = 10
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    rsi_period: int = 14
    bollinger_window: int = 20
    bollinger_k: float = 2.0
    stoch_k: int = 14
    stoch_d: int = 3
    atr_period: int = 14
    roc_windows: tuple[int, ...] = (20, 60, 120)
    hilo_window: int = 252
    cross_fast: int = 50
    cross_slow: int = 200
    trend_sma: int = 200


@dataclass(frozen=True)
class ScreenParams:
    """Defaults of the strong-trend screen."""

    months: int = 6
    pct: float = 80
    min_slope: float = 15
    min_price: float = 5
    min_vol: float = 100_000
    stocks_only: bool = True
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 0:
            raise ValueError("limit must not be negative")
        if self.months <= 0:
            raise ValueError("months must be positive")

    @property
    def min_bars(self) -> int:
        """Bars a symbol needs inside the window: 90% of ~21 trading days a month."""
        return int(self.months * 21 * 0.9)


# Backfill and refresh periods per interval.
BACKFILL_PERIOD = {"daily": "10y", "hourly": "1y"}
REFRESH_PERIOD = "5d"

# Chart range default: three years ending at the latest stored bar.
CHART_DAYS = 3 * 365
