"""DuckDB statements that state what the jobs return, as an independent check.

Each constant is one SQL statement over the landed tables registered as views
under their own names (``market_catalogue``, ``market_book``,
``prediction_log``, ``bet_log``, ``event_types``, ``tracks``,
``run_sessions``).  They are written from the job definitions with DuckDB's
own functions, and the tests compare every job with its statement.  Shared
steps are common table expressions, concatenated into each statement.
"""

from trapline.functions.parsing import GRADE_PATTERNS

ISO_INSTANT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
ISO_LOCAL = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
# Scan time the discovery statements use, as in the jobs' default.
AS_OF = "TIMESTAMPTZ '2025-11-14 12:00:00+00'"


def _grade_case(col: str) -> str:
    parts = []
    for pattern, label in GRADE_PATTERNS:
        rx = "(?i)" + pattern
        if "{1}" in label:
            pre = label.replace("{1}", "")
            val = f"'{pre}' || regexp_extract({col}, '{rx}', 1)"
        else:
            val = f"'{label}'"
        parts.append(f"WHEN regexp_matches({col}, '{rx}') THEN {val}")
    return "CASE " + " ".join(parts) + " END"


CATALOGUE_CTES = f"""
cat AS (
  SELECT marketId AS market_id, seen_time, marketName AS market_name,
         event.name AS event_name, event.venue AS venue, event.countryCode AS country_code,
         marketStartTime AS start_text,
         CASE WHEN regexp_full_match(marketStartTime, '{ISO_INSTANT}')
              THEN try_cast(marketStartTime AS TIMESTAMPTZ) END AS race_time,
         CAST(len(runners) AS INTEGER) AS num_runners, eventTypeId AS event_type_id,
         marketType AS market_type, runners
  FROM market_catalogue),
latest AS (
  SELECT * FROM cat
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY seen_time DESC) = 1),
bk AS (
  SELECT marketId AS market_id, snapshot_time, status AS market_status, landed_time, inplay
  FROM market_book),
last_status AS (
  SELECT market_id, arg_max(market_status, snapshot_time) AS status FROM bk GROUP BY market_id),
header AS (
  SELECT l.market_id, coalesce(l.market_name, '') AS market_name, l.event_name,
         coalesce(l.venue, 'Unknown') AS venue, coalesce(l.country_code, 'GB') AS country_code,
         l.race_time, l.num_runners, coalesce(s.status, 'UNKNOWN') AS status,
         l.seen_time AS fetch_time
  FROM latest l LEFT JOIN last_status s USING (market_id)),
facts AS (
  SELECT h.*,
         coalesce(try_cast(nullif(regexp_extract(market_name, '(\\d+)m', 1), '') AS INTEGER), 450)
           AS distance,
         coalesce({_grade_case('market_name')}, {_grade_case('event_name')}, 'Unknown')
           AS race_grade,
         CAST(timezone('UTC', race_time) AS DATE) AS race_date,
         CAST(hour(timezone('UTC', race_time)) AS INTEGER) AS race_hour,
         CAST(isodow(timezone('UTC', race_time)) - 1 AS INTEGER) AS race_day_of_week,
         isodow(timezone('UTC', race_time)) >= 6 AS is_weekend
  FROM header h),
cat_runners AS (
  SELECT market_id, r.selectionId AS selection_id, CAST(pos AS INTEGER) AS runner_pos,
         r.runnerName AS rn,
         CASE WHEN r.metadata['CLOTH_NUMBER'] IS NOT NULL AND r.metadata['CLOTH_NUMBER'] <> ''
              THEN r.metadata['CLOTH_NUMBER'] ELSE r.metadata['STALL_DRAW'] END AS t
  FROM (SELECT market_id, unnest(runners) AS r, generate_subscripts(runners, 1) AS pos
        FROM latest)),
runners AS (
  SELECT market_id, selection_id, runner_pos,
         CASE WHEN t IS NOT NULL THEN
                CASE WHEN regexp_full_match(t, '\\s*\\d+\\s*')
                     THEN nullif(try_cast(trim(t) AS INTEGER), 0) END
              WHEN regexp_full_match(rn, '(\\d+)\\.\\s*(.+)')
              THEN nullif(try_cast(regexp_extract(rn, '^(\\d+)\\.\\s*(.+)$', 1) AS INTEGER), 0)
         END AS trap,
         CASE WHEN t IS NULL AND regexp_full_match(rn, '(\\d+)\\.\\s*(.+)')
              THEN regexp_extract(rn, '^(\\d+)\\.\\s*(.+)$', 2) ELSE rn END AS runner_name
  FROM cat_runners)"""

PRICE_CTES = CATALOGUE_CTES + """,
decision_time AS (
  SELECT h.market_id, h.race_time,
         coalesce(max(b.snapshot_time) FILTER (WHERE b.snapshot_time <= h.race_time - INTERVAL 1 MINUTE),
                  min(b.snapshot_time) FILTER (WHERE b.snapshot_time < h.race_time)) AS snapshot_time
  FROM header h JOIN bk b USING (market_id)
  WHERE h.race_time IS NOT NULL
  GROUP BY h.market_id, h.race_time),
decision AS (
  SELECT d.market_id, d.race_time, d.snapshot_time, any_value(b.market_status) AS market_status
  FROM decision_time d JOIN bk b USING (market_id, snapshot_time)
  GROUP BY d.market_id, d.race_time, d.snapshot_time),
book_entries AS (
  SELECT marketId AS market_id, snapshot_time, unnest(runners) AS r,
         generate_subscripts(runners, 1) AS book_pos
  FROM market_book),
decision_entries AS (
  SELECT e.market_id, e.r.selectionId AS selection_id, e.book_pos, e.r.status AS runner_status,
         e.r.ex.availableToBack[1].price AS odds
  FROM book_entries e JOIN decision d USING (market_id, snapshot_time)
  QUALIFY row_number() OVER (PARTITION BY e.market_id, e.r.selectionId ORDER BY e.book_pos) = 1),
prices AS (
  SELECT r.market_id, r.selection_id, r.runner_pos, r.runner_name, r.trap,
         e.runner_status, e.odds
  FROM runners r JOIN decision_entries e USING (market_id, selection_id)),
first_closed AS (
  SELECT marketId AS market_id, snapshot_time AS result_time, runners AS book_runners
  FROM market_book WHERE status = 'CLOSED'
  QUALIFY row_number() OVER (PARTITION BY marketId ORDER BY snapshot_time) = 1),
winners AS (
  SELECT f.market_id, w.selectionId AS winner_selection_id, r.runner_name AS winner_name,
         p.odds AS winner_odds, f.result_time
  FROM (SELECT market_id, result_time,
               list_filter(book_runners, lambda x: x.status = 'WINNER')[1] AS w
        FROM first_closed) f
  LEFT JOIN runners r ON r.market_id = f.market_id AND r.selection_id = f.w.selectionId
  LEFT JOIN prices p ON p.market_id = f.market_id AND p.selection_id = f.w.selectionId
  WHERE f.w IS NOT NULL)"""

PREDS_CTE = f"""
preds AS (
  SELECT market_id, selection_id, session_id,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability,
         CASE WHEN isnan(win_probability_raw) THEN NULL ELSE win_probability_raw END
           AS win_probability_raw,
         CASE WHEN regexp_full_match(prediction_time, '{ISO_LOCAL}')
              THEN try_cast(prediction_time || 'Z' AS TIMESTAMPTZ) END AS prediction_time,
         dump_name
  FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY market_id, selection_id ORDER BY dump_name DESC) = 1)"""

PREDICTION_CTES = PRICE_CTES + ",\n" + PREDS_CTE + """,
attached AS (
  SELECT p.*, q.win_probability AS calibrated_prob, q.win_probability_raw AS base_prob,
         q.prediction_time
  FROM prices p LEFT JOIN preds q USING (market_id, selection_id)),
records AS (
  SELECT a.market_id, a.selection_id, a.runner_name, a.trap, a.odds,
         a.calibrated_prob AS win_probability, a.base_prob AS win_probability_raw,
         f.venue, f.race_time, f.distance, f.race_grade,
         CAST((SELECT count(*) FROM prices p2 WHERE p2.market_id = a.market_id) AS INTEGER)
           AS num_runners,
         'gb_track_specialist' AS system, a.prediction_time
  FROM attached a JOIN facts f USING (market_id)
  WHERE a.calibrated_prob IS NOT NULL OR a.base_prob IS NOT NULL),
picks AS (
  SELECT a.market_id, a.selection_id, a.runner_pos, a.calibrated_prob, a.odds, f.race_grade
  FROM attached a JOIN facts f USING (market_id)
  WHERE a.calibrated_prob IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.market_id
                             ORDER BY a.calibrated_prob DESC, a.runner_pos) = 1),
classified AS (
  SELECT market_id, selection_id, odds, calibrated_prob, race_grade,
         CASE WHEN odds IS NULL THEN 'NO_BET_NO_PRICE'
              WHEN odds >= 5 AND odds <= 10 THEN
                CASE WHEN calibrated_prob >= 0.35
                          AND race_grade IN ('HC', 'A6', 'A7', 'D3', 'A3', 'A5', 'A1', 'A9')
                     THEN 'MIDRANGE_PREFERRED'
                     WHEN calibrated_prob >= 0.35 THEN 'MIDRANGE_STANDARD'
                     ELSE 'NO_BET_PROB_TOO_LOW' END
              WHEN odds > 10 AND odds <= 20 THEN
                CASE WHEN calibrated_prob >= 0.30 THEN 'LONGSHOT_HIGH'
                     WHEN calibrated_prob >= 0.25 THEN 'LONGSHOT_MEDIUM'
                     ELSE 'NO_BET_PROB_TOO_LOW' END
              WHEN odds < 5 THEN 'NO_BET_ODDS_TOO_LOW'
              ELSE 'NO_BET_ODDS_TOO_HIGH' END AS outcome
  FROM picks),
opps AS (
  SELECT c.market_id, c.selection_id, r.runner_name, r.trap, c.odds AS runner_odds,
         c.calibrated_prob AS win_probability,
         c.calibrated_prob * c.odds - 1 AS expected_value,
         CASE WHEN c.outcome LIKE 'MIDRANGE%' THEN 'MIDRANGE' ELSE 'LONGSHOT' END AS strategy,
         c.outcome AS strategy_subtype,
         CASE WHEN c.outcome LIKE 'MIDRANGE%' THEN 10.0 ELSE 5.0 END AS stake_recommendation,
         f.venue, f.race_time, f.distance, f.race_grade, f.country_code
  FROM classified c
  LEFT JOIN runners r USING (market_id, selection_id)
  JOIN facts f USING (market_id)
  WHERE c.outcome LIKE 'MIDRANGE%' OR c.outcome LIKE 'LONGSHOT%'),
race_session AS (
  SELECT market_id, max(session_id) AS session_id FROM preds GROUP BY market_id),
ledger AS (
  SELECT 'SIM_' || substr(sha256(coalesce(s.session_id, '') || '|' || o.market_id), 1, 24)
           AS bet_id,
         o.market_id, o.selection_id, o.runner_name,
         CAST(round(o.runner_odds, 2) AS DECIMAL(10,2)) AS runner_odds, o.trap,
         CAST(o.stake_recommendation AS DECIMAL(10,2)) AS stake, 'SIMULATED' AS status,
         o.strategy, o.strategy_subtype,
         CAST(round(o.win_probability, 6) AS DECIMAL(10,6)) AS win_probability,
         CAST(round(o.expected_value, 4) AS DECIMAL(10,4)) AS expected_value,
         o.venue, o.race_time, o.race_grade, o.distance, s.session_id,
         o.race_time - INTERVAL 1 MINUTE AS placed_time, true AS dry_run
  FROM opps o LEFT JOIN race_session s USING (market_id)),
settled_bets AS (
  SELECT l.market_id, l.bet_id, l.selection_id, l.stake, l.runner_odds,
         CASE WHEN w.winner_selection_id IS NOT NULL
              THEN l.selection_id = w.winner_selection_id END AS won,
         CAST(CASE WHEN w.winner_selection_id IS NULL THEN NULL
                   WHEN l.selection_id = w.winner_selection_id THEN l.stake * l.runner_odds
                   ELSE 0 END AS DECIMAL(10,2)) AS returns,
         CAST(CASE WHEN w.winner_selection_id IS NULL THEN NULL
                   WHEN l.selection_id = w.winner_selection_id
                   THEN l.stake * l.runner_odds - l.stake
                   ELSE -l.stake END AS DECIMAL(10,2)) AS profit,
         w.winner_selection_id, w.result_time AS result_checked_time,
         l.strategy_subtype, l.venue, l.race_grade, l.session_id, l.placed_time,
         l.win_probability
  FROM ledger l LEFT JOIN winners w USING (market_id)),
settled_predictions AS (
  SELECT r.market_id, r.selection_id,
         CASE WHEN w.winner_selection_id IS NOT NULL
              THEN r.selection_id = w.winner_selection_id END AS won,
         w.winner_selection_id AS actual_winner_selection_id,
         w.winner_name AS actual_winner_name,
         CAST(round(w.winner_odds, 2) AS DECIMAL(10,2)) AS actual_winner_odds,
         w.result_time AS result_checked_time
  FROM records r LEFT JOIN winners w USING (market_id)),
grid AS (
  SELECT r.market_id, r.selection_id, r.venue, r.race_grade, r.distance,
         fs.field_size, r.odds AS runner_odds, r.win_probability AS calibrated_prob,
         fs.runner_odds_rank, sp.won, b.stake, b.strategy_subtype, b.profit
  FROM records r
  JOIN (SELECT market_id, selection_id,
               CAST(count(*) OVER (PARTITION BY market_id) AS INTEGER) AS field_size,
               CASE WHEN odds IS NOT NULL THEN CAST(rank() OVER (PARTITION BY market_id
                    ORDER BY odds ASC NULLS LAST) AS INTEGER) END AS runner_odds_rank
        FROM prices) fs USING (market_id, selection_id)
  LEFT JOIN settled_predictions sp USING (market_id, selection_id)
  LEFT JOIN settled_bets b USING (market_id, selection_id))"""

BET_LOG_CTES = f"""
last_dump AS (SELECT session_id, max(dump_name) AS dump_name FROM bet_log GROUP BY session_id),
logged_bets AS (
  SELECT b.session_id, b.dump_name, b.bet_id, b.market_id, b.selection_id,
         CASE WHEN isnan(b.runner_odds) THEN NULL ELSE b.runner_odds END AS runner_odds,
         b.stake, b.status,
         CASE WHEN regexp_full_match(b.placed_time, '{ISO_LOCAL}')
              THEN try_cast(b.placed_time || 'Z' AS TIMESTAMPTZ) END AS placed_time,
         CASE WHEN isnan(b.win_probability) THEN NULL ELSE b.win_probability END
           AS win_probability
  FROM bet_log b JOIN last_dump d USING (session_id, dump_name))"""

READ_CATALOGUE = f"""WITH {CATALOGUE_CTES}
SELECT DISTINCT ON (market_id, seen_time) market_id, seen_time, market_name, event_name, venue,
       country_code, start_text, race_time, num_runners, event_type_id, market_type
FROM cat"""

READ_MARKET_BOOK = """
SELECT market_id, snapshot_time, selection_id, landed_time, market_status, inplay,
       CAST(book_pos AS INTEGER) AS book_pos, runner_status, best_back, ladder_depth
FROM (
  SELECT marketId AS market_id, snapshot_time, landed_time, status AS market_status, inplay,
         r.selectionId AS selection_id, pos AS book_pos, r.status AS runner_status,
         r.ex.availableToBack[1].price AS best_back,
         CAST(coalesce(len(r.ex.availableToBack), 0) AS INTEGER) AS ladder_depth
  FROM (SELECT *, unnest(runners) AS r, generate_subscripts(runners, 1) AS pos FROM market_book))
QUALIFY row_number() OVER (PARTITION BY market_id, snapshot_time, selection_id
                           ORDER BY book_pos) = 1"""

PRICE_STORE_LOAD = f"""
WITH snapshots AS (SELECT DISTINCT ON (marketId, snapshot_time) * FROM market_book ORDER BY landed_time),
entries AS ({READ_MARKET_BOOK})
SELECT CAST(s.snapshot_time AS DATE) AS snapshot_date, count(*) AS snapshots, count(DISTINCT marketId) AS markets,
       count(*) FILTER (landed_time > s.snapshot_time + INTERVAL 2 MINUTE) AS late_snapshots,
       CAST(coalesce(sum(r.runner_rows), 0) AS BIGINT) AS runner_rows,
       CAST(coalesce(sum(r.priced_rows), 0) AS BIGINT) AS priced_rows
FROM snapshots s LEFT JOIN (
  SELECT market_id, snapshot_time, count(*) AS runner_rows, count(best_back) AS priced_rows
  FROM entries GROUP BY ALL) r ON r.market_id = marketId AND r.snapshot_time = s.snapshot_time
GROUP BY 1"""

RACE_HEADER = f"WITH {CATALOGUE_CTES}\nSELECT * FROM header"

EXTRACT_DISTANCE = f"WITH {CATALOGUE_CTES}\nSELECT market_id, market_name, distance FROM facts"

CLASSIFY_GRADE = f"WITH {CATALOGUE_CTES}\nSELECT market_id, race_grade FROM facts"

RESOLVE_TRAP = (f"WITH {CATALOGUE_CTES}\n"
                "SELECT market_id, selection_id, runner_pos, trap, runner_name FROM runners")

RACE_CALENDAR = (f"WITH {CATALOGUE_CTES}\nSELECT market_id, race_time, race_date, race_hour, "
                 "race_day_of_week, is_weekend FROM facts")

FLATTEN_RUNNERS = f"""WITH {CATALOGUE_CTES}
SELECT r.market_id, r.runner_pos, r.selection_id, r.runner_name, r.trap, h.venue, h.race_time,
       h.num_runners, 'gb_track_specialist' AS system
FROM runners r JOIN header h USING (market_id)"""

_RACING_TYPE = """(SELECT type_id FROM event_types WHERE type_name LIKE '%Greyhound%'
                   ORDER BY list_pos LIMIT 1)"""

SPORT_MARKETS = f"""WITH {CATALOGUE_CTES}
SELECT market_id, event_type_id FROM latest WHERE event_type_id = {_RACING_TYPE}"""

TRACK_LOOKUP = f"""WITH {CATALOGUE_CTES}
SELECT h.market_id, h.venue, t.track_id, t.runup_index, t.first_bend_tightness_index,
       t.width_first_bend_index
FROM header h LEFT JOIN tracks t ON t.track_name = replace(h.venue, ' ', '')"""

UPCOMING_RACES = f"""WITH {CATALOGUE_CTES}
SELECT h.market_id, h.market_name, h.venue, h.country_code, h.race_time, h.num_runners
FROM header h JOIN latest l USING (market_id)
WHERE l.event_type_id = {_RACING_TYPE} AND l.market_type = 'WIN' AND h.country_code IN ('GB')
  AND h.race_time BETWEEN {AS_OF} AND {AS_OF} + INTERVAL 24 HOUR"""

DISCOVER_RACES = f"""WITH seen AS (
  SELECT * FROM market_catalogue WHERE seen_time <= {AS_OF}),
l AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY marketId ORDER BY seen_time DESC) = 1)
SELECT marketId AS market_id, coalesce(marketName, '') AS market_name,
       coalesce(event.venue, 'Unknown') AS venue, coalesce(event.countryCode, 'GB') AS country_code,
       CASE WHEN regexp_full_match(marketStartTime, '{ISO_INSTANT}')
            THEN try_cast(marketStartTime AS TIMESTAMPTZ) END AS race_time,
       CAST(len(runners) AS INTEGER) AS num_runners
FROM l
WHERE eventTypeId = {_RACING_TYPE} AND marketType = 'WIN'
  AND coalesce(event.countryCode, 'GB') = 'GB'
  AND race_time BETWEEN {AS_OF} AND {AS_OF} + INTERVAL 15 MINUTE"""

INGEST_PREDICTION_LOGS = f"""WITH {PREDS_CTE}
SELECT market_id, selection_id, session_id, win_probability, win_probability_raw,
       prediction_time, dump_name FROM preds"""

FIRST_WRITE_PREDICTIONS = f"""
SELECT market_id, selection_id, session_id,
       CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability,
       CASE WHEN isnan(win_probability_raw) THEN NULL ELSE win_probability_raw END
         AS win_probability_raw,
       CASE WHEN regexp_full_match(prediction_time, '{ISO_LOCAL}')
            THEN try_cast(prediction_time || 'Z' AS TIMESTAMPTZ) END AS prediction_time,
       dump_name
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY market_id, selection_id ORDER BY dump_name) = 1"""

INGEST_BET_LOGS = f"WITH {BET_LOG_CTES}\nSELECT * FROM logged_bets"

DECISION_SNAPSHOT = f"WITH {PRICE_CTES}\nSELECT * FROM decision"

RUNNER_PRICES = f"WITH {PRICE_CTES}\nSELECT * FROM prices"

RACE_WINNERS = f"WITH {PRICE_CTES}\nSELECT * FROM winners"

ATTACH_PREDICTIONS = (f"WITH {PREDICTION_CTES}\nSELECT market_id, selection_id, odds, "
                      "calibrated_prob, base_prob, prediction_time FROM attached")

PREDICTION_RECORDS = f"WITH {PREDICTION_CTES}\nSELECT * FROM records"

TOP_PICK = f"WITH {PREDICTION_CTES}\nSELECT * FROM picks"

CLASSIFY_PICK = f"WITH {PREDICTION_CTES}\nSELECT * FROM classified"

OPPORTUNITIES = f"WITH {PREDICTION_CTES}\nSELECT * FROM opps"

BET_LEDGER = f"WITH {PREDICTION_CTES}\nSELECT * FROM ledger"

RACE_DECISIONS = f"""WITH {PREDICTION_CTES}
SELECT s.market_id, CAST(count(o.market_id) AS INTEGER) AS opportunities_identified,
       CASE WHEN count(o.market_id) >= 1 THEN 'BET_PLACED' ELSE 'NO_BET' END AS decision
FROM (SELECT DISTINCT market_id FROM attached WHERE calibrated_prob IS NOT NULL) s
LEFT JOIN opps o USING (market_id)
GROUP BY s.market_id"""

SETTLE_RACES = f"""WITH {PREDICTION_CTES}
SELECT f.market_id, f.venue, f.race_time, f.race_grade, f.distance, f.num_runners, f.status,
       w.winner_selection_id, w.winner_name,
       CAST(round(w.winner_odds, 2) AS DECIMAL(10,2)) AS winner_odds,
       w.result_time AS result_checked_time
FROM facts f LEFT JOIN winners w USING (market_id)"""

SETTLE_PREDICTIONS = f"WITH {PREDICTION_CTES}\nSELECT * FROM settled_predictions"

SETTLE_BETS = f"""WITH {PREDICTION_CTES}
SELECT market_id, bet_id, selection_id, stake, runner_odds, won, returns, profit,
       winner_selection_id, result_checked_time, strategy_subtype, venue, race_grade, session_id
FROM settled_bets"""

SETTLE_LOGGED_BETS = f"""WITH {PRICE_CTES}, {BET_LOG_CTES}
SELECT b.bet_id, b.session_id, b.market_id, b.selection_id, b.stake, b.runner_odds, b.status,
       CASE WHEN w.winner_selection_id IS NOT NULL
            THEN b.selection_id = w.winner_selection_id END AS won,
       CASE WHEN w.winner_selection_id IS NULL THEN NULL
            WHEN b.selection_id = w.winner_selection_id THEN b.stake * b.runner_odds
            ELSE 0 END AS returns,
       CASE WHEN w.winner_selection_id IS NULL THEN NULL
            WHEN b.selection_id = w.winner_selection_id THEN b.stake * b.runner_odds - b.stake
            ELSE -b.stake END AS profit
FROM logged_bets b LEFT JOIN winners w USING (market_id)
WHERE b.status IS DISTINCT FROM 'ERROR'"""

FEATURES_CTE = PREDICTION_CTES + """,
fbase AS (
  SELECT p.market_id, p.selection_id, p.odds, p.trap,
         CAST(count(*) OVER w AS INTEGER) AS field_size,
         min(p.odds) OVER w AS favorite_bsp, avg(p.odds) OVER w AS mean_bsp,
         stddev_samp(p.odds) OVER w AS bsp_std, max(p.odds) OVER w AS max_bsp,
         list_sort(list_filter(list(p.odds) OVER w, lambda x: x IS NOT NULL)) AS sorted_odds,
         CAST(count(*) FILTER (WHERE p.odds <= 4) OVER w AS INTEGER) AS num_competitive
  FROM prices p WINDOW w AS (PARTITION BY p.market_id)),
fx AS (
  SELECT *,
         CASE WHEN odds IS NULL THEN NULL ELSE CAST(1 + (
              SELECT count(*) FROM prices q
              WHERE q.market_id = fbase.market_id AND q.odds < fbase.odds) AS INTEGER) END
           AS runner_odds_rank,
         CASE WHEN field_size = 1 THEN favorite_bsp ELSE sorted_odds[2] END
           AS second_favorite_bsp
  FROM fbase)"""

FIELD_STATS = (f"WITH {FEATURES_CTE}\nSELECT market_id, selection_id, field_size, favorite_bsp, "
               "mean_bsp, bsp_std FROM fx")

ODDS_TRANSFORMS = f"""WITH {FEATURES_CTE}
SELECT market_id, selection_id, odds AS runner_odds,
       CASE WHEN odds > 0 THEN 1.0 / odds END AS runner_implied_prob,
       CASE WHEN odds IS NOT NULL THEN ln(greatest(odds, 1.01)) END AS runner_log_odds
FROM fx"""

ODDS_RANK = f"WITH {FEATURES_CTE}\nSELECT market_id, selection_id, runner_odds_rank FROM fx"

ODDS_DIFFERENTIALS = f"""WITH {FEATURES_CTE}
SELECT market_id, selection_id,
       odds - favorite_bsp AS odds_vs_favorite_diff,
       CASE WHEN favorite_bsp > 0 THEN odds / favorite_bsp END AS odds_vs_favorite_ratio,
       odds - mean_bsp AS odds_vs_mean_diff,
       CASE WHEN mean_bsp > 0 THEN odds / mean_bsp END AS odds_vs_mean_ratio
FROM fx"""

SECOND_FAVORITE = f"""WITH {FEATURES_CTE}
SELECT market_id, selection_id, second_favorite_bsp,
       odds - second_favorite_bsp AS odds_vs_second_diff,
       CASE WHEN second_favorite_bsp > 0 THEN odds / second_favorite_bsp END
         AS odds_vs_second_ratio
FROM fx"""

MARKET_STRUCTURE = f"""WITH {FEATURES_CTE}
SELECT market_id, selection_id, bsp_std AS odds_std, max_bsp - favorite_bsp AS odds_range,
       CASE WHEN bsp_std > 0 THEN mean_bsp / bsp_std END AS market_compression,
       CASE WHEN mean_bsp > 0 THEN favorite_bsp / mean_bsp END AS favorite_dominance,
       CASE WHEN mean_bsp > 0 THEN bsp_std / mean_bsp END AS odds_cv
FROM fx"""

COMPETITIVE_FLAGS = f"""WITH {FEATURES_CTE}
SELECT market_id, selection_id, num_competitive,
       CASE WHEN odds > 10 THEN 1 ELSE 0 END AS longshot,
       CASE WHEN runner_odds_rank = 1 AND odds > 2.5 THEN 1 ELSE 0 END AS weak_favorite,
       CASE WHEN runner_odds_rank = 1 AND odds < 1.8 THEN 1 ELSE 0 END AS dominant_favorite,
       CASE WHEN num_competitive >= 4 THEN 1 ELSE 0 END AS competitive_field
FROM fx"""

BOX_FEATURES = f"""WITH {FEATURES_CTE}
SELECT market_id, selection_id,
       CASE trap WHEN 1 THEN 1.0 WHEN 2 THEN 0.95 WHEN 3 THEN 0.9 WHEN 4 THEN 0.85
                 WHEN 5 THEN 0.8 WHEN 6 THEN 0.75 ELSE 0.7 END AS box_position_score,
       CASE WHEN trap <= 2 THEN 1 ELSE 0 END AS box_inside,
       CASE WHEN trap BETWEEN 3 AND 4 THEN 1 ELSE 0 END AS box_middle,
       CASE WHEN trap >= 5 THEN 1 ELSE 0 END AS box_outside
FROM fx"""

RACE_CONTEXT = f"""WITH {PRICE_CTES}
SELECT d.market_id, upper(substr(f.venue, 1, 4)) AS venue_abbr, f.race_grade AS race_category,
       f.distance, f.race_hour, CAST(f.is_weekend AS INTEGER) AS is_weekend
FROM decision d JOIN facts f USING (market_id)"""

PREDICTIONS_WITH_RESULTS = f"""WITH {PREDICTION_CTES}
SELECT r.market_id, r.selection_id, r.venue, r.race_grade, r.win_probability, r.odds, s.won,
       s.actual_winner_name, s.actual_winner_odds, coalesce(s.won, false) AS would_have_won
FROM records r LEFT JOIN settled_predictions s USING (market_id, selection_id)"""

GRID_SEARCH_DATA = f"WITH {PREDICTION_CTES}\nSELECT * FROM grid"

BETTING_PERFORMANCE = f"""WITH {PREDICTION_CTES}
SELECT session_id, strategy_subtype, venue, race_grade, count(*) AS num_bets,
       CAST(sum(stake) AS DECIMAL(10,2)) AS total_staked,
       count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS losses,
       round(100.0 * count(*) FILTER (WHERE won) / count(*), 2) AS win_rate_pct,
       CAST(sum(profit) AS DECIMAL(10,2)) AS total_profit,
       CASE WHEN sum(stake) <> 0
            THEN round(100.0 * CAST(sum(profit) AS DOUBLE) / CAST(sum(stake) AS DOUBLE), 2)
       END AS roi_pct
FROM settled_bets WHERE won IS NOT NULL
GROUP BY session_id, strategy_subtype, venue, race_grade"""

SESSION_STATS = f"""WITH {PREDICTION_CTES},
p AS (SELECT q.session_id, count(DISTINCT r.market_id) AS races, count(*) AS preds
      FROM records r JOIN preds q USING (market_id, selection_id) GROUP BY q.session_id),
b AS (SELECT session_id, count(*) AS bets, count(*) FILTER (WHERE won) AS won_n,
             count(*) FILTER (WHERE NOT won) AS lost_n, sum(stake) AS staked,
             sum(profit) FILTER (WHERE won IS NOT NULL) AS profit,
             sum(stake) FILTER (WHERE won IS NOT NULL) AS settled_stake
      FROM settled_bets GROUP BY session_id)
SELECT s.session_id, CAST(coalesce(p.races, 0) AS INTEGER) AS total_races_processed,
       CAST(coalesce(p.preds, 0) AS INTEGER) AS total_predictions_made,
       CAST(coalesce(b.bets, 0) AS INTEGER) AS total_bets_placed,
       CAST(coalesce(b.won_n, 0) AS INTEGER) AS bets_won,
       CAST(coalesce(b.lost_n, 0) AS INTEGER) AS bets_lost,
       CAST(coalesce(b.staked, 0) AS DECIMAL(10,2)) AS total_staked,
       CAST(coalesce(b.profit, 0) AS DECIMAL(10,2)) AS total_profit,
       CASE WHEN b.settled_stake > 0 THEN
         CAST(round(100 * coalesce(b.profit, 0) / b.settled_stake, 2) AS DECIMAL(10,2)) END
         AS roi_percent
FROM (SELECT DISTINCT session_id FROM run_sessions) s
LEFT JOIN p USING (session_id) LEFT JOIN b USING (session_id)"""

LEDGER_SUMMARY = f"""WITH {PREDICTION_CTES},
dec AS (SELECT DISTINCT market_id FROM attached WHERE calibrated_prob IS NOT NULL)
SELECT (SELECT count(*) FROM dec) AS races, count(*) AS bets,
       count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS losses,
       count(*) FILTER (WHERE won IS NULL) AS pending,
       CAST(coalesce(sum(stake), 0) AS DECIMAL(10,2)) AS total_stake,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(10,2)) AS settled_profit
FROM settled_bets"""

LOGGED_SETTLED = f"""{PRICE_CTES}, {BET_LOG_CTES},
logged_settled AS (
  SELECT b.bet_id, b.session_id, b.market_id, b.selection_id, b.stake, b.runner_odds, b.status,
         b.placed_time,
         CASE WHEN w.winner_selection_id IS NOT NULL
              THEN b.selection_id = w.winner_selection_id END AS won,
         CASE WHEN w.winner_selection_id IS NULL THEN NULL
              WHEN b.selection_id = w.winner_selection_id
              THEN b.stake * b.runner_odds - b.stake ELSE -b.stake END AS profit
  FROM logged_bets b LEFT JOIN winners w USING (market_id)
  WHERE b.status IS DISTINCT FROM 'ERROR')"""

OVERALL_ROI = f"""WITH {LOGGED_SETTLED}
SELECT count(*) AS bets, count(*) FILTER (WHERE won) AS wins,
       CASE WHEN count(*) <> 0 THEN 100.0 * count(*) FILTER (WHERE won) / count(*) END
         AS win_rate_pct,
       CAST(sum(stake) AS DOUBLE) AS total_stake, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CASE WHEN sum(stake) <> 0 THEN 100.0 * sum(profit) / sum(stake) END AS roi_pct
FROM logged_settled"""

TABLE_COUNTS = f"""WITH {PREDICTION_CTES}
SELECT 'predictions' AS table_name, (SELECT count(*) FROM records) AS row_count
UNION ALL SELECT 'bets', (SELECT count(*) FROM ledger)
UNION ALL SELECT 'races', (SELECT count(*) FROM facts)"""

VENUE_GRADE_WIN_RATE = f"""WITH {PREDICTION_CTES}
SELECT venue, race_grade, count(*) AS sample_size,
       avg(CASE WHEN won THEN 1.0 ELSE 0.0 END) AS win_rate, avg(runner_odds) AS avg_odds
FROM grid WHERE calibrated_prob >= 0.30
GROUP BY venue, race_grade HAVING count(*) >= 20"""

ODDS_BAND_PROFIT = f"""WITH {PREDICTION_CTES}
SELECT venue, race_grade,
       CASE WHEN runner_odds >= 5 AND runner_odds <= 10 THEN 'MID_RANGE'
            WHEN runner_odds > 10 AND runner_odds <= 20 THEN 'LONGSHOT' END AS odds_band,
       count(*) AS bets, avg(CASE WHEN won THEN 1.0 ELSE 0.0 END) AS win_rate,
       CAST(sum(profit) AS DOUBLE) AS total_profit
FROM grid WHERE stake IS NOT NULL
GROUP BY ALL HAVING count(*) >= 20"""

VENUE_GRADE_PROFIT = f"""WITH {PREDICTION_CTES}
SELECT venue, race_grade, count(*) AS bets,
       avg(CASE WHEN won THEN 1.0 ELSE 0.0 END) AS win_rate,
       CAST(sum(profit) AS DOUBLE) AS total_profit
FROM grid WHERE stake IS NOT NULL
GROUP BY venue, race_grade HAVING count(*) >= 20"""

VENUE_PERFORMANCE = f"""WITH {PREDICTION_CTES}
SELECT venue, count(*) AS bets, count(*) FILTER (WHERE won) AS wins,
       100.0 * count(*) FILTER (WHERE won) / count(*) AS win_rate_pct,
       CAST(sum(stake) AS DOUBLE) AS total_staked, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CASE WHEN sum(stake) <> 0 THEN 100.0 * CAST(sum(profit) AS DOUBLE) / CAST(sum(stake) AS DOUBLE) END
         AS roi_pct
FROM settled_bets WHERE won IS NOT NULL GROUP BY venue"""

_CUTOFFS = "(VALUES (0.20), (0.25), (0.30), (0.35), (0.40), (0.45), (0.50)) t(threshold)"

THRESHOLD_SWEEP = f"""WITH {PREDICTION_CTES},
cut AS (SELECT CAST(threshold AS DOUBLE) AS threshold,
               CAST(threshold AS DECIMAL(10,6)) AS d FROM {_CUTOFFS})
SELECT c.threshold, count(b.bet_id) AS bets, count(*) FILTER (WHERE b.won) AS wins,
       CAST(sum(b.stake) AS DOUBLE) AS total_staked, CAST(sum(b.profit) AS DOUBLE) AS total_profit,
       CASE WHEN sum(b.stake) <> 0 THEN 100.0 * CAST(sum(b.profit) AS DOUBLE) / CAST(sum(b.stake) AS DOUBLE) END
         AS roi_pct
FROM cut c LEFT JOIN settled_bets b ON b.won IS NOT NULL AND b.win_probability >= c.d
GROUP BY c.threshold"""

BEST_THRESHOLD = f"""WITH {PREDICTION_CTES},
cut AS (SELECT CAST(threshold AS DOUBLE) AS threshold,
               CAST(threshold AS DECIMAL(10,6)) AS d FROM {_CUTOFFS}),
seg AS (
  SELECT b.venue, b.race_grade, c.threshold, count(*) AS bets,
         100.0 * CAST(sum(b.profit) AS DOUBLE) / CAST(sum(b.stake) AS DOUBLE) AS roi_pct
  FROM settled_bets b JOIN cut c ON b.win_probability >= c.d
  WHERE b.won IS NOT NULL
  GROUP BY b.venue, b.race_grade, c.threshold
  HAVING count(*) >= 5)
SELECT venue, race_grade, threshold, bets, roi_pct FROM seg
QUALIFY row_number() OVER (PARTITION BY venue, race_grade
                           ORDER BY roi_pct DESC NULLS LAST, threshold) = 1"""

CALIBRATION_TABLE = f"""WITH {PREDICTION_CTES},
rows AS (SELECT r.win_probability AS p, s.won
         FROM records r JOIN settled_predictions s USING (market_id, selection_id)
         WHERE r.win_probability IS NOT NULL AND s.won IS NOT NULL),
binned AS (SELECT CAST(least(floor(p * 10) + 1, 10) AS INTEGER) AS bin, p, won FROM rows)
SELECT bin, (bin - 1) / 10.0 AS bin_low, bin / 10.0 AS bin_high, count(*) AS runners,
       avg(p) AS mean_predicted, avg(CASE WHEN won THEN 1.0 ELSE 0.0 END) AS observed_win_rate
FROM binned GROUP BY bin"""

BANKROLL_FLAGS = f"""WITH {LOGGED_SETTLED},
run AS (
  SELECT bet_id, session_id, placed_time, stake, coalesce(profit, 0) AS pr,
         sum(coalesce(profit, 0)) OVER w AS cum, count(*) OVER w AS n
  FROM logged_settled
  WINDOW w AS (PARTITION BY session_id ORDER BY placed_time NULLS FIRST, bet_id NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT bet_id, session_id, placed_time, stake, 1000 + cum AS bankroll,
       stake > 0.05 * (1000 + cum - pr) AS stake_over_5pct,
       1000 + cum < 800 AS drawdown_20pct,
       n >= 50 AND cum < 0 AS negative_after_50
FROM run"""

RECENT_PREDICTIONS = f"""WITH {PREDICTION_CTES}
SELECT market_id, selection_id, prediction_time, win_probability FROM records
ORDER BY prediction_time DESC NULLS LAST, market_id DESC, selection_id DESC LIMIT 10"""

MISSED_OPPORTUNITIES = f"""WITH {PREDICTION_CTES}
SELECT market_id, selection_id, runner_odds AS odds, calibrated_prob, won,
       CASE WHEN won THEN runner_odds - 1 ELSE -1.0 END AS flat_return
FROM grid
WHERE won IS NOT NULL AND runner_odds IS NOT NULL AND calibrated_prob >= 0
  AND market_id NOT IN (SELECT market_id FROM ledger)"""

UPSERT_RACES = f"""WITH {CATALOGUE_CTES},
f AS (SELECT market_id, market_name, venue, race_time,
             min(seen_time) OVER (PARTITION BY market_id) AS created_at,
             max(seen_time) OVER (PARTITION BY market_id) AS updated_at
      FROM cat
      QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY seen_time) = 1)
SELECT f.market_id, coalesce(f.market_name, '') AS market_name,
       coalesce(f.venue, 'Unknown') AS venue, f.race_time,
       coalesce((SELECT arg_max(b.market_status, b.snapshot_time) FROM bk b
                 WHERE b.market_id = f.market_id AND b.snapshot_time <= f.updated_at),
                'UNKNOWN') AS status,
       f.created_at, f.updated_at
FROM f"""

CONFORM_PREDICTIONS = f"""WITH {PREDICTION_CTES}
SELECT r.market_id, r.selection_id, r.trap, r.trap AS runner_box,
       CAST(round(r.odds, 2) AS DECIMAL(10,2)) AS runner_odds,
       CAST(round(r.win_probability, 6) AS DECIMAL(10,6)) AS win_probability,
       CAST(round(r.win_probability_raw, 6) AS DECIMAL(10,6)) AS win_probability_raw,
       CAST(round(r.win_probability_raw, 6) AS DECIMAL(10,6)) AS base_prob,
       CAST(round(r.win_probability, 6) AS DECIMAL(10,6)) AS calibrated_prob,
       f.race_date, f.race_hour, f.race_day_of_week, f.is_weekend, r.venue, r.race_grade,
       q.session_id
FROM records r JOIN facts f USING (market_id) LEFT JOIN preds q USING (market_id, selection_id)"""

CONSTRAINT_VIOLATIONS = f"""WITH {PREDICTION_CTES}, {BET_LOG_CTES},
dup AS (SELECT bet_id FROM logged_bets WHERE bet_id IS NOT NULL GROUP BY bet_id
        HAVING count(*) > 1)
SELECT 'predictions' AS source, market_id, selection_id, CAST(NULL AS VARCHAR) AS bet_id,
       'trap_range' AS rule
FROM records WHERE trap IS NOT NULL AND (trap < 1 OR trap > 8)
UNION ALL
SELECT 'predictions', market_id, selection_id, NULL, 'probability_range' FROM records
WHERE (win_probability IS NOT NULL AND (round(win_probability, 6) < 0 OR round(win_probability, 6) > 1))
   OR (win_probability_raw IS NOT NULL
       AND (round(win_probability_raw, 6) < 0 OR round(win_probability_raw, 6) > 1))
UNION ALL
SELECT 'predictions', market_id, selection_id, NULL, 'race_time_missing' FROM records
WHERE race_time IS NULL
UNION ALL
SELECT 'bets', market_id, selection_id, bet_id, 'market_missing' FROM logged_bets
WHERE market_id IS NULL
UNION ALL
SELECT 'bets', market_id, selection_id, bet_id, 'unknown_race' FROM logged_bets
WHERE market_id IS NOT NULL AND market_id NOT IN (SELECT market_id FROM header)
UNION ALL
SELECT 'bets', market_id, selection_id, bet_id, 'duplicate_bet_id' FROM logged_bets
WHERE bet_id IN (SELECT bet_id FROM dup)"""

CASCADE_DELETE = f"""WITH {PREDICTION_CTES}
SELECT bet_id, market_id FROM ledger WHERE market_id NOT IN ('1.219000001')"""

CLOSE_SESSIONS = SESSION_STATS.replace(
    "SELECT s.session_id, CAST(coalesce(p.races",
    "SELECT s.session_id, s.started_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ended_at, "
    "s.dry_run, s.scan_interval_minutes, s.target_minutes_before_race, "
    "CAST(coalesce(p.races").replace(
    "FROM (SELECT DISTINCT session_id FROM run_sessions) s",
    "FROM (SELECT DISTINCT ON (session_id) * FROM run_sessions) s")

_GB_WIN = f"""(SELECT l.market_id FROM latest l JOIN header h USING (market_id)
   WHERE l.event_type_id = {_RACING_TYPE} AND l.market_type = 'WIN' AND h.country_code = 'GB')"""

ONE_SHOT_BETTING_RUN = f"""WITH {PREDICTION_CTES}
SELECT bet_id, market_id, selection_id, strategy_subtype, stake, runner_odds, won, profit
FROM settled_bets WHERE market_id IN {_GB_WIN}"""

# Check time the settlement statement uses, as in the job's default.
SETTLE_AS_OF = "(SELECT max(landed_time) FROM market_book)"

RESULT_SETTLEMENT_JOB = f"""WITH {PREDICTION_CTES},
closed_asof AS (
  SELECT marketId AS market_id, snapshot_time AS result_time, runners AS book_runners
  FROM market_book WHERE status = 'CLOSED' AND snapshot_time <= {SETTLE_AS_OF}
  QUALIFY row_number() OVER (PARTITION BY marketId ORDER BY snapshot_time) = 1),
known AS (
  SELECT c.market_id, list_filter(c.book_runners, lambda x: x.status = 'WINNER')[1].selectionId
           AS winner_selection_id
  FROM closed_asof c JOIN facts f USING (market_id)
  WHERE f.race_time <= {SETTLE_AS_OF} - INTERVAL 45 MINUTE)
SELECT l.market_id, l.bet_id,
       CASE WHEN k.winner_selection_id IS NOT NULL
            THEN l.selection_id = k.winner_selection_id END AS won,
       CAST(CASE WHEN k.winner_selection_id IS NULL THEN NULL
                 WHEN l.selection_id = k.winner_selection_id THEN l.stake * l.runner_odds
                 ELSE 0 END AS DECIMAL(10,2)) AS returns,
       CAST(CASE WHEN k.winner_selection_id IS NULL THEN NULL
                 WHEN l.selection_id = k.winner_selection_id
                 THEN l.stake * l.runner_odds - l.stake ELSE -l.stake END AS DECIMAL(10,2))
         AS profit
FROM ledger l LEFT JOIN known k USING (market_id)"""

EXPORT_LOGS = f"""WITH {PREDICTION_CTES},
counts AS (
  SELECT 'races_json' AS log, (SELECT count(*) FROM facts) AS rows
  UNION ALL SELECT 'runners_json', (SELECT count(*) FROM runners r JOIN header h USING (market_id))
  UNION ALL SELECT 'predictions_json', (SELECT count(*) FROM records)
  UNION ALL SELECT 'bets_json', (SELECT count(*) FROM settled_bets)
  UNION ALL SELECT 'predictions_csv', (SELECT count(*) FROM records)
  UNION ALL SELECT 'bets_csv', (SELECT count(*) FROM settled_bets))
SELECT log, rows FROM counts WHERE rows > 0"""

APPROX_DISTINCT_RUNNERS = f"""WITH {CATALOGUE_CTES}
SELECT h.venue, f.race_date, count(DISTINCT r.selection_id) AS distinct_runners
FROM runners r JOIN header h USING (market_id) JOIN facts f USING (market_id)
GROUP BY h.venue, f.race_date"""

STREAM_NEW_RACES = """
SELECT marketId AS market_id, min(seen_time) AS first_seen FROM market_catalogue GROUP BY marketId"""

# Decision from the snapshots landed by the cut-off plus two minutes; a market
# with none of those is decided on its earliest snapshot before the start.
_LANDED_DECISION = """decision_time AS (
  SELECT h.market_id, h.race_time,
         coalesce(max(b.snapshot_time) FILTER (WHERE b.landed_time <= h.race_time + INTERVAL 1 MINUTE
                                                 AND b.snapshot_time <= h.race_time - INTERVAL 1 MINUTE),
                  min(b.snapshot_time) FILTER (WHERE b.landed_time <= h.race_time + INTERVAL 1 MINUTE),
                  min(b.snapshot_time)) AS snapshot_time
  FROM header h JOIN bk b USING (market_id)
  WHERE h.race_time IS NOT NULL AND b.snapshot_time < h.race_time
  GROUP BY h.market_id, h.race_time),"""

_DECISION_START = PRICE_CTES.index("decision_time AS (")
_DECISION_END = PRICE_CTES.index("decision AS (")
LANDED_PREDICTION_CTES = (PREDICTION_CTES[:_DECISION_START] + _LANDED_DECISION + "\n"
                          + PREDICTION_CTES[_DECISION_END:])

STREAM_DECISIONS = f"WITH {LANDED_PREDICTION_CTES}\nSELECT market_id, snapshot_time FROM decision"

CONTINUOUS_BETTING_STREAM = f"""WITH {LANDED_PREDICTION_CTES}
SELECT bet_id, market_id, selection_id, strategy_subtype, stake, runner_odds, won, profit
FROM settled_bets WHERE market_id IN {_GB_WIN}"""

STREAM_SETTLEMENT = f"""WITH {PREDICTION_CTES}
SELECT b.market_id, b.bet_id,
       CASE WHEN w.result_time <= l.race_time + INTERVAL 45 MINUTE THEN b.won END AS won,
       CASE WHEN w.result_time <= l.race_time + INTERVAL 45 MINUTE THEN b.profit END AS profit
FROM settled_bets b JOIN ledger l USING (bet_id) LEFT JOIN winners w ON w.market_id = b.market_id"""

STREAM_RUNNING_PNL = f"""WITH {PREDICTION_CTES},
win AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', placed_time)) AS ws, count(*) AS bets,
         CAST(sum(stake) AS DECIMAL(10,2)) AS stake,
         CAST(coalesce(sum(profit), 0) AS DECIMAL(10,2)) AS settled_profit
  FROM settled_bets GROUP BY ws)
SELECT timezone('UTC', ws) AS window_start, bets, stake, settled_profit,
       CAST(sum(settled_profit) OVER (ORDER BY ws ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(10,2)) AS cumulative_profit
FROM win"""

BOX_BIAS_BY_TRACK = f"""WITH {PRICE_CTES},
r AS (SELECT h.venue, p.trap, p.odds, p.selection_id = w.winner_selection_id AS won
      FROM prices p JOIN winners w USING (market_id) JOIN header h USING (market_id)
      WHERE p.trap IS NOT NULL),
a AS (SELECT venue, trap, count(*) AS runners, count(*) FILTER (WHERE won) AS wins,
             count(odds) AS priced,
             sum(CASE WHEN odds IS NULL THEN NULL WHEN won THEN odds - 1 ELSE -1.0 END) AS flat
      FROM r GROUP BY venue, trap)
SELECT a.venue, t.track_id, t.runup_index, t.first_bend_tightness_index,
       t.width_first_bend_index, a.trap, a.runners, a.wins, a.wins / a.runners AS win_rate,
       CASE WHEN a.priced <> 0 THEN 100.0 * a.flat / a.priced END AS flat_roi_pct
FROM a LEFT JOIN tracks t ON t.track_name = replace(a.venue, ' ', '')"""

PRICE_DRIFT = f"""WITH {PRICE_CTES},
opening_time AS (
  SELECT h.market_id, min(b.snapshot_time) AS snapshot_time
  FROM header h JOIN bk b USING (market_id)
  WHERE h.race_time IS NOT NULL AND b.snapshot_time < h.race_time
  GROUP BY h.market_id),
opening_entries AS (
  SELECT e.market_id, e.r.selectionId AS selection_id, e.r.ex.availableToBack[1].price AS opening_odds
  FROM book_entries e JOIN opening_time o USING (market_id, snapshot_time)
  QUALIFY row_number() OVER (PARTITION BY e.market_id, e.r.selectionId ORDER BY e.book_pos) = 1),
moves AS (
  SELECT p.odds, p.odds / o.opening_odds - 1 AS change, p.selection_id = w.winner_selection_id AS won
  FROM prices p JOIN opening_entries o USING (market_id, selection_id)
  JOIN winners w USING (market_id)
  WHERE p.odds IS NOT NULL AND o.opening_odds > 0)
SELECT CASE WHEN change <= -0.1 THEN 'steamer' WHEN change >= 0.1 THEN 'drifter' ELSE 'stable' END
         AS movement,
       count(*) AS runners, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS win_rate, avg(change * 100) AS mean_change_pct,
       100.0 * sum(CASE WHEN won THEN odds - 1 ELSE -1.0 END) / count(*) AS flat_roi_pct
FROM moves GROUP BY ALL"""

# Each week is compared with every pick of the venue that had a result before it.
WALK_FORWARD_BACKTEST = f"""WITH {PREDICTION_CTES},
p AS (
  SELECT h.venue, timezone('UTC', w.result_time) AS known, k.calibrated_prob AS prob,
         date_trunc('week', timezone('UTC', h.race_time)) AS week, k.selection_id = w.winner_selection_id AS won,
         CASE WHEN k.selection_id = w.winner_selection_id THEN CAST(round(k.odds, 2) AS DECIMAL(18,2)) - 1
              ELSE -1 END AS profit
  FROM picks k JOIN winners w USING (market_id) JOIN header h USING (market_id) WHERE k.odds IS NOT NULL),
weeks AS (SELECT DISTINCT week, venue FROM p),
tried AS (
  SELECT k.week, k.venue, c.cutoff, count(*) AS n, 100.0 * sum(t.profit) / count(*) AS roi
  FROM weeks k JOIN p t ON t.venue = k.venue AND t.known < k.week
  JOIN (SELECT unnest([0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]) AS cutoff) c ON t.prob >= c.cutoff
  GROUP BY ALL HAVING count(*) >= 20),
best AS (SELECT * FROM tried QUALIFY row_number() OVER (PARTITION BY week, venue ORDER BY round(roi, 9) DESC, cutoff) = 1)
SELECT CAST(k.week AS DATE) AS week_start, k.venue, CAST(b.cutoff AS DOUBLE) AS threshold, b.n AS train_bets,
       b.roi AS train_roi_pct, count(*) FILTER (p.prob >= b.cutoff) AS bets,
       count(*) FILTER (p.prob >= b.cutoff AND p.won) AS wins,
       coalesce(sum(p.profit) FILTER (p.prob >= b.cutoff), 0) AS profit,
       100.0 * sum(p.profit) FILTER (p.prob >= b.cutoff) / count(*) FILTER (p.prob >= b.cutoff) AS roi_pct
FROM weeks k JOIN p USING (week, venue) LEFT JOIN best b ON b.week = k.week AND b.venue = k.venue
GROUP BY ALL"""

DOG_FORM = f"""WITH {PRICE_CTES},
field AS (
  SELECT p.*, l.race_time, w.result_time, coalesce(p.selection_id = w.winner_selection_id, false) AS won
  FROM prices p JOIN latest l USING (market_id) LEFT JOIN winners w USING (market_id)
  WHERE l.market_type = 'WIN' AND l.event_type_id = {_RACING_TYPE})
SELECT f.market_id, f.selection_id, count(e.market_id) AS prior_runs, count(*) FILTER (e.won) AS prior_wins,
       avg(e.odds) AS mean_prior_odds, max(e.race_time) AS last_race_time
FROM field f LEFT JOIN field e ON e.selection_id = f.selection_id AND e.market_id <> f.market_id
  AND e.result_time <= f.race_time - INTERVAL 1 MINUTE AND e.runner_status IS DISTINCT FROM 'REMOVED'
GROUP BY ALL"""

SESSION_TIMELINE = f"""WITH {CATALOGUE_CTES}, {BET_LOG_CTES},
s AS (SELECT DISTINCT ON (session_id) session_id, started_at,
             CASE WHEN scan_interval_minutes >= 1 THEN scan_interval_minutes ELSE 15 END AS m FROM run_sessions),
scans AS (
  SELECT DISTINCT c.market_id, c.seen_time FROM cat c JOIN latest l USING (market_id) JOIN header h USING (market_id)
  WHERE l.market_type = 'WIN' AND l.event_type_id = {_RACING_TYPE} AND h.country_code = 'GB'),
first_write AS ({FIRST_WRITE_PREDICTIONS}),
seen AS (
  SELECT 'scanned' AS what, market_id, seen_time AS t,
         (SELECT arg_max(session_id, (started_at, session_id)) FROM s WHERE started_at <= seen_time) AS session_id FROM scans
  UNION ALL
  SELECT 'decided', market_id, min(prediction_time), session_id FROM first_write GROUP BY market_id, session_id
  UNION ALL
  SELECT 'bet', market_id, min(placed_time), session_id FROM logged_bets
  WHERE status <> 'ERROR' AND market_id IS NOT NULL GROUP BY market_id, session_id)
SELECT session_id, started_at + to_minutes(CAST(m * greatest(0, floor(epoch_us(t - started_at) / 60e6 / m)) AS BIGINT))
         AS interval_start,
       count(DISTINCT market_id) FILTER (what = 'scanned') AS races_scanned,
       count(DISTINCT market_id) FILTER (what = 'decided') AS races_decided,
       count(DISTINCT market_id) FILTER (what = 'bet') AS races_bet
FROM seen JOIN s USING (session_id) GROUP BY ALL"""

STORED_PREDICTIONS = f"""
SELECT c.*, r.runner_name, r.race_time, r.distance, r.system, r.prediction_time, h.country_code,
       upper(left(h.venue, 4)) AS venue_abbr, c.race_grade AS race_category,
       s.* EXCLUDE (market_id, selection_id), ot.runner_implied_prob, ot.runner_log_odds, fs.* EXCLUDE (market_id, selection_id),
       rk.runner_odds_rank, od.* EXCLUDE (market_id, selection_id), sf.* EXCLUDE (market_id, selection_id),
       ms.* EXCLUDE (market_id, selection_id), cf.* EXCLUDE (market_id, selection_id), bx.* EXCLUDE (market_id, selection_id)
FROM ({CONFORM_PREDICTIONS}) c JOIN ({PREDICTION_RECORDS}) r USING (market_id, selection_id)
JOIN ({RACE_HEADER}) h ON h.market_id = c.market_id JOIN ({SETTLE_PREDICTIONS}) s USING (market_id, selection_id)
JOIN ({ODDS_TRANSFORMS}) ot USING (market_id, selection_id) JOIN ({FIELD_STATS}) fs USING (market_id, selection_id)
JOIN ({ODDS_RANK}) rk USING (market_id, selection_id) JOIN ({ODDS_DIFFERENTIALS}) od USING (market_id, selection_id)
JOIN ({SECOND_FAVORITE}) sf USING (market_id, selection_id) JOIN ({MARKET_STRUCTURE}) ms USING (market_id, selection_id)
JOIN ({COMPETITIVE_FLAGS}) cf USING (market_id, selection_id) JOIN ({BOX_FEATURES}) bx USING (market_id, selection_id)"""

PROFIT_BY_CONDITIONS = f"""
WITH p AS (
  SELECT s.*, b.stake, b.profit FROM ({STORED_PREDICTIONS}) s
  LEFT JOIN ({SETTLE_BETS}) b ON b.market_id = s.market_id AND b.selection_id = s.selection_id
  WHERE s.won IS NOT NULL AND s.runner_odds IS NOT NULL),
c AS (
  SELECT 'race_hour' AS condition, CAST(race_hour AS VARCHAR) AS value, * FROM p UNION ALL
  SELECT 'race_day_of_week', CAST(race_day_of_week AS VARCHAR), * FROM p UNION ALL
  SELECT 'trap', CAST(trap AS VARCHAR), * FROM p UNION ALL
  SELECT 'competitive_field', CAST(CAST(competitive_field AS BOOLEAN) AS VARCHAR), * FROM p UNION ALL
  SELECT 'market_compression', CAST(CAST(floor(2 * (market_compression + 1e-9)) / 2 AS DECIMAL(18,1)) AS VARCHAR), * FROM p)
SELECT condition, value, count(*) AS runners, count(*) FILTER (won) AS wins, 100.0 * count(*) FILTER (won) / count(*) AS win_rate_pct,
       sum(CASE WHEN won THEN runner_odds - 1 ELSE -1 END) AS flat_profit,
       100.0 * sum(CASE WHEN won THEN runner_odds - 1 ELSE -1 END) / count(*) AS flat_roi_pct,
       count(stake) AS bets, coalesce(sum(stake), 0) AS staked, coalesce(sum(profit), 0) AS bet_profit
FROM c GROUP BY ALL"""

FORECAST_SCORECARD = f"""WITH {PREDICTION_CTES},
total AS (SELECT market_id, sum(1 / odds) AS s FROM prices WHERE odds > 0 GROUP BY market_id),
judged AS (
  SELECT date_trunc('week', timezone('UTC', r.race_time)) AS week, r.selection_id = w.winner_selection_id AS won,
         unnest([{{'f': 'base', 'p': r.win_probability_raw}}, {{'f': 'calibrated', 'p': r.win_probability}},
                 {{'f': 'market', 'p': 1 / r.odds / t.s}}]) AS x
  FROM records r JOIN winners w USING (market_id) JOIN total t USING (market_id)
  WHERE r.odds > 0 AND r.win_probability IS NOT NULL AND r.win_probability_raw IS NOT NULL)
SELECT CAST(week AS DATE) AS week_start, x.f AS forecaster, count(*) AS runners, avg(x.p) AS mean_predicted,
       avg(CAST(won AS INTEGER)) AS observed_win_rate, avg((x.p - CAST(won AS INTEGER)) ** 2) AS brier_score,
       avg(-ln(CASE WHEN won THEN least(greatest(x.p, 1e-6), 1 - 1e-6)
                    ELSE 1 - least(greatest(x.p, 1e-6), 1 - 1e-6) END)) AS log_loss
FROM judged GROUP BY ALL"""

BET_AUDIT = f"""
SELECT coalesce(l.market_id, r.market_id) AS market_id, l.bet_id, coalesce(l.session_id, r.session_id) AS session_id,
       CASE WHEN l.status IS NULL THEN 'NOT_PLACED' WHEN r.bet_id IS NULL THEN 'NOT_RULED'
            WHEN l.selection_id = r.selection_id THEN 'SAME_RUNNER' ELSE 'OTHER_RUNNER' END AS finding,
       c.outcome AS rule_outcome, l.selection_id AS logged_selection_id, r.selection_id AS ruled_selection_id,
       l.runner_odds AS logged_odds, CAST(r.runner_odds AS DOUBLE) AS ruled_odds, l.stake AS logged_stake,
       CAST(r.stake AS DOUBLE) AS ruled_stake, l.profit AS logged_profit, CAST(r.profit AS DOUBLE) AS ruled_profit
FROM ({SETTLE_LOGGED_BETS}) l FULL JOIN ({SETTLE_BETS}) r ON l.market_id = r.market_id
LEFT JOIN ({CLASSIFY_PICK}) c ON c.market_id = coalesce(l.market_id, r.market_id)"""

COLLECTION_COVERAGE = f"""WITH {PREDICTION_CTES},
r AS (
  SELECT f.race_date, f.venue, f.market_id IN (SELECT market_id FROM winners) AS settled,
         f.market_id IN (SELECT market_id FROM prices WHERE odds IS NOT NULL) AS priced,
         f.market_id IN (SELECT market_id FROM attached)
           AND f.market_id NOT IN (SELECT market_id FROM attached WHERE calibrated_prob IS NULL) AS scored
  FROM facts f WHERE f.market_id IN {_GB_WIN})
SELECT race_date, venue, count(*) AS races, count(*) FILTER (priced) AS priced_races, count(*) FILTER (scored) AS scored_races,
       count(*) FILTER (settled) AS settled_races, count(*) FILTER (priced AND scored AND settled) AS usable_races
FROM r GROUP BY ALL"""
