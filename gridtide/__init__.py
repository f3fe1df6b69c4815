"""Electricity-market time series on Spark: loading, quality checks and negative-price analysis."""

from gridtide.market import DEFAULT_MARKET, Market, Period
from gridtide.session import build_session

__all__ = ["DEFAULT_MARKET", "Market", "Period", "build_session"]
