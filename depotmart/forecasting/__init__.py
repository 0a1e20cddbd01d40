"""Per-series trend and seasonality models: fitting, scoring, backtesting and planning."""
