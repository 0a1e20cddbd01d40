"""Demand model constants and forecast settings."""

from dataclasses import dataclass
from statistics import NormalDist

from depotmart.errors import SettingError

REGRESSORS = ("is_libur", "is_buka", "is_weekend", "lag_1")
REGRESSOR_SCALE = 10.0
YEAR_DAYS = 365.25
YEARLY_ORDER = 10
YEARLY_TERMS = 2 * YEARLY_ORDER

# Maximum number of evenly spaced trend changepoints, and the fraction of training weeks they span.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8


@dataclass(frozen=True)
class ForecastSettings:
    """User-configurable forecast parameters.

    ``changepoint_scale`` and ``seasonality_scale`` are prior scales: larger values allow a more
    flexible trend and stronger yearly seasonality. ``closed_days`` is the number of days without
    sales assumed for a future week; ``None`` uses each series' historical average instead.
    """

    changepoint_scale: float = 0.01
    seasonality_scale: float = 5.0
    horizon: int = 8
    closed_days: int | None = 0
    interval_width: float = 0.8
    train_fraction: float = 0.8

    def __post_init__(self):
        if min(self.changepoint_scale, self.seasonality_scale, self.horizon) <= 0:
            raise SettingError("the prior scales and the horizon must be positive")
        if not (0 < self.interval_width < 1 and 0 < self.train_fraction < 1):
            raise SettingError(
                "interval_width and train_fraction must lie between 0 and 1"
            )
        if self.closed_days not in (None, *range(8)):
            raise SettingError("closed_days must be None or 0 to 7")

    @property
    def interval_sigmas(self) -> float:
        """Half-width of the prediction interval in standard deviations, e.g. 1.28155 for 80%."""
        return round(NormalDist().inv_cdf((1 + self.interval_width) / 2), 5)


DEFAULTS = ForecastSettings()

# Customers do not buy every day, so future weeks use each customer's average closed days.
CUSTOMER_DEFAULTS = ForecastSettings(closed_days=None)
