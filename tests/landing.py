"""Build small landed folders from race specs, in the feed's table layout.

All races, runners, venues, sessions and bets here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from trapline.sources import schemas

UTC = dt.timezone.utc
SESSION = "20240115_180000"
RACING_TYPE = "4339"


@dataclass
class Runner:
    selection_id: int
    name: str
    trap: object = None          # cloth number text, or None for no metadata
    odds: float | None = None    # best back price at decision time
    prob: float | None = None    # logged calibrated probability
    raw: float | None = None     # logged base probability
    status: str = "ACTIVE"
    stall: object = None


@dataclass
class Race:
    market_id: str
    venue: str
    market_name: str
    start: dt.datetime
    runners: list
    event_name: str | None = None
    country: str = "GB"
    winner: int | None = None    # selection id; None leaves the race unsettled
    market_type: str = "WIN"
    event_type: str = RACING_TYPE
    extra_book: list = field(default_factory=list)


def _catalogue_row(r: Race):
    runners = []
    for x in r.runners:
        md = {}
        if x.trap is not None:
            md["CLOTH_NUMBER"] = str(x.trap)
        if x.stall is not None:
            md["STALL_DRAW"] = str(x.stall)
        runners.append((x.selection_id, x.name, md or None))
    return (r.market_id, r.market_name, r.start.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
            (r.event_name or f"{r.venue} {r.start.day}th", r.venue, r.country), runners,
            r.event_type, r.market_type, r.start - dt.timedelta(minutes=10))


def _book_rows(r: Race):
    open_runners = [(x.selection_id, x.status,
                     ([(float(x.odds), 10.0)] if x.odds is not None else [],))
                    for x in r.runners]
    rows = [(r.market_id, r.start - dt.timedelta(minutes=5), "OPEN", False, open_runners,
             r.start - dt.timedelta(minutes=5) + dt.timedelta(seconds=1))]
    if r.winner is not None:
        closed = [(x.selection_id, "WINNER" if x.selection_id == r.winner else "LOSER", ([],))
                  for x in r.runners]
        rows.append((r.market_id, r.start + dt.timedelta(minutes=5), "CLOSED", False, closed,
                     r.start + dt.timedelta(minutes=5, seconds=1)))
    return rows + list(r.extra_book)


def _f(v):
    return None if v is None else float(v)


def write_landing(spark, folder: str, races: list, bets: list = ()) -> str:
    """Write the seven landed tables for ``races`` (and logged ``bets``:
    tuples of bet_id, market_id, selection_id, odds, stake, status, placed)."""
    def write(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode(
            "overwrite").parquet(f"{folder}/{name}.parquet")

    write("event_types", [("1", "Soccer", 1), (RACING_TYPE, "Greyhound Racing", 2),
                          ("4340", "Greyhound Antepost", 3)])
    write("tracks", [("GBR_ROM", "Romford", "GBR", 0.2, 0.85, 0.35),
                     ("GBR_SWI", "Swindon", "GBR", 0.3, 0.6, 0.4)])
    write("run_sessions", [(SESSION, dt.datetime(2024, 1, 15, 18, 0, tzinfo=UTC), True, 15, 1,
                            "gb_track_specialist", "1.0.0", "3.11", "test")])
    write("market_catalogue", [_catalogue_row(r) for r in races])
    write("market_book", [row for r in races for row in _book_rows(r)])
    preds = []
    for r in races:
        for x in r.runners:
            if x.prob is not None or x.raw is not None:
                preds.append((f"predictions_{SESSION}_20240115_230000.json", r.market_id,
                              x.selection_id, _f(x.prob), _f(x.raw),
                              (r.start - dt.timedelta(minutes=1)).strftime("%Y-%m-%dT%H:%M:%S.%f"),
                              "gb_track_specialist", SESSION))
    write("prediction_log", preds)
    write("bet_log", [(f"bets_{SESSION}_20240115_230000.json", b[0], b[1], b[2], "dog", _f(b[3]), _f(b[4]),
                       b[5], b[6], "gb_track_specialist", "TRACK_SPECIALIST", 0.4, SESSION)
                      for b in bets])
    return folder


def sample_races():
    """The three sample races of the betting system's own smoke checks: GB,
    Monday 2024-01-15, traps and selection ids numbered from 1."""
    t1930 = dt.datetime(2024, 1, 15, 19, 30, tzinfo=UTC)
    t2000 = dt.datetime(2024, 1, 15, 20, 0, tzinfo=UTC)

    def field_of(odds, probs=None):
        probs = probs or [0.1] * len(odds)
        return [Runner(i + 1, f"Dog {i + 1}", i + 1, o, p, p)
                for i, (o, p) in enumerate(zip(odds, probs))]
    return [
        Race("TEST_12345", "Romford", "A6 400m", t1930, field_of([3.5, 5, 8, 12, 15, 20])),
        Race("TEST_MID_001", "Romford", "A6 400m", t1930,
             field_of([2.5, 7.5, 15], [0.2, 0.38, 0.1]), winner=2),
        Race("TEST_LONG_001", "Swindon", "D3 450m", t2000,
             field_of([3, 5, 12], [0.2, 0.1, 0.28]), winner=1),
    ]
