"""Market-signal analytics on Spark: from raw price bars to indicators, forecasts and trade reports."""

__version__ = "0.1.0"
