"""Strategy and pipeline settings in one frozen object.

Defaults are the published settings of the betting system whose data this
library analyses: decide one minute before the start, check results 45 minutes
after it, mid-range and longshot odds bands with their probability cut-offs
and flat stakes.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StrategyConfig:
    # Label written on every prediction and race row.
    system: str = "gb_track_specialist"
    # Decision time: this many minutes before the advertised start.
    target_minutes: int = 1
    # Results are looked for this many minutes after the start.
    result_wait_minutes: int = 45
    # Scan interval of the continuous run, in minutes.
    scan_interval_minutes: int = 15
    # Mid-range band: 5 <= odds <= 10 with calibrated probability >= 0.35.
    midrange_min_odds: float = 5.0
    midrange_max_odds: float = 10.0
    midrange_min_prob: float = 0.35
    midrange_stake: float = 10.0
    # Longshot band: 10 < odds <= 20; >= 0.30 is "high", >= 0.25 "medium".
    longshot_max_odds: float = 20.0
    longshot_high_prob: float = 0.30
    longshot_min_prob: float = 0.25
    longshot_stake: float = 5.0
    # Grades the strategy prefers; they change the label, never the stake.
    preferred_grades: tuple = ("HC", "A6", "A7", "D3", "A3", "A5", "A1", "A9")
    # Probability cut-offs swept by the threshold reports: 0.20 to 0.50.
    thresholds: tuple = (0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50)
    # Minimum rows for a segment report to show a segment.
    min_segment_rows: int = 20
    # Countries an upcoming-race scan keeps by default.
    countries: tuple = field(default=("GB",))


DEFAULT_CONFIG = StrategyConfig()
