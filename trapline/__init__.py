"""Spark-native analytics for greyhound race betting markets.

Turns landed exchange data (market catalogues and price snapshots) and the
logs of a betting system into per-runner features, win probabilities, a bet
ledger, settlements and performance reports.  Everything is expressed as
DataFrame plans over whole tables or streams; nothing is collected to the
driver.
"""

from trapline.config import StrategyConfig, DEFAULT_CONFIG
from trapline.session import build_session, shared_dir

__all__ = ["StrategyConfig", "DEFAULT_CONFIG", "build_session", "shared_dir"]
