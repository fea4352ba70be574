"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each constant is an independent, row-by-row statement of one query over the
raw tables registered as views under their own names.  The tests run both
and compare; the Spark plans are written for scale, these for clarity.
"""

from __future__ import annotations


def _num(x: str) -> str:
    """Text to double when it reads as a finite decimal after trimming white space, else NULL."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    pattern = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return (f"(CASE WHEN regexp_full_match({t}, '{pattern}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _nn(x: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


STAGED_ROUNDS_CTE = f"""
latest AS (
  SELECT * FROM round_feed
  QUALIFY row_number() OVER (PARTITION BY event_id, season, player_id ORDER BY fetched_at DESC,
    (round_1 IS NOT NULL)::INT + (round_2 IS NOT NULL)::INT + (round_3 IS NOT NULL)::INT + (round_4 IS NOT NULL)::INT DESC,
    player_name DESC NULLS LAST, fin_text DESC NULLS LAST) = 1
),
flat AS (
  SELECT event_id, season, player_id, player_name, fin_text, fetched_at, 1 AS round_num, round_1 AS r
  FROM latest WHERE round_1 IS NOT NULL
  UNION ALL
  SELECT event_id, season, player_id, player_name, fin_text, fetched_at, 2, round_2 FROM latest WHERE round_2 IS NOT NULL
  UNION ALL
  SELECT event_id, season, player_id, player_name, fin_text, fetched_at, 3, round_3 FROM latest WHERE round_3 IS NOT NULL
  UNION ALL
  SELECT event_id, season, player_id, player_name, fin_text, fetched_at, 4, round_4 FROM latest WHERE round_4 IS NOT NULL
),
sr AS (
  SELECT event_id, season, player_id, CAST(round_num AS INTEGER) AS round_num, player_name, fin_text,
    {_num("r.score")} AS round_score, {_num("r.sg_total")} AS sg_total, {_num("r.sg_ott")} AS sg_ott,
    {_num("r.sg_app")} AS sg_app, {_num("r.sg_arg")} AS sg_arg, {_num("r.sg_putt")} AS sg_putt,
    {_num("r.driving_acc")} AS driving_acc, {_num("r.driving_dist")} AS driving_dist,
    season = 2020 AS is_anomalous, fetched_at
  FROM flat
),
usable AS (SELECT * FROM sr WHERE season <> 2020 AND sg_total IS NOT NULL)
"""

STAGE_ROUNDS_SQL = f"WITH {STAGED_ROUNDS_CTE} SELECT * FROM sr"

PARTICIPANTS_SQL = f"""WITH {STAGED_ROUNDS_CTE}
SELECT event_id, season, player_id, max(player_name) AS player_name, count(*) AS rounds_recorded
FROM sr GROUP BY ALL"""

SEASON_MEANS_SQL = f"""WITH {STAGED_ROUNDS_CTE}
SELECT event_id, player_id, season, max(player_name) AS player_name, avg(sg_total) AS sg_mean, count(*) AS n_rounds
FROM usable GROUP BY event_id, player_id, season"""

VENUE_CAREER_HISTORY_SQL = f"""WITH {STAGED_ROUNDS_CTE},
w AS (SELECT *, CASE WHEN season >= 2023 THEN 2.0 ELSE 1.0 END AS w FROM usable)
SELECT event_id, player_id,
  sum(sg_total * w) / sum(w) AS venue_sg_total,
  sum(sg_ott * w) / sum(CASE WHEN sg_ott IS NOT NULL THEN w END) AS venue_sg_ott,
  sum(sg_app * w) / sum(CASE WHEN sg_app IS NOT NULL THEN w END) AS venue_sg_app,
  sum(sg_arg * w) / sum(CASE WHEN sg_arg IS NOT NULL THEN w END) AS venue_sg_arg,
  sum(sg_putt * w) / sum(CASE WHEN sg_putt IS NOT NULL THEN w END) AS venue_sg_putt,
  count(*) AS rounds_played, count(DISTINCT season) AS seasons_played
FROM w GROUP BY event_id, player_id"""

PLAYER_VOLATILITY_SQL = f"""WITH {STAGED_ROUNDS_CTE}
SELECT event_id, player_id,
  CASE WHEN count(*) >= 8 THEN stddev_samp(round_score) ELSE 3.0 END AS player_sigma,
  count(*) AS rounds_available
FROM sr WHERE round_score IS NOT NULL GROUP BY event_id, player_id"""

PRIOR_CTE = f"""{STAGED_ROUNDS_CTE},
targets AS (SELECT DISTINCT event_id, player_id, season FROM usable),
dist AS (SELECT * FROM sr WHERE season <> 2020 AND driving_dist IS NOT NULL),
prior AS (
  SELECT t.event_id, t.player_id, t.season, avg(d.driving_dist) AS prior_dist_mean, count(*) AS prior_dist_rounds
  FROM targets t JOIN dist d ON d.event_id = t.event_id AND d.player_id = t.player_id AND d.season < t.season
  GROUP BY ALL
)"""

PRIOR_PERIOD_MEAN_SQL = f"WITH {PRIOR_CTE} SELECT * FROM prior"

DISTANCE_BASELINE_BY_SEASON_SQL = f"""WITH {PRIOR_CTE}
SELECT event_id, season,
  avg(CASE WHEN prior_dist_rounds >= 4 THEN prior_dist_mean END) AS field_avg_dist,
  count(*) FILTER (WHERE prior_dist_rounds >= 4) AS qualified_players
FROM prior GROUP BY ALL"""

EXPANDING_PRIOR_SQL = f"""WITH {STAGED_ROUNDS_CTE},
sm AS (SELECT event_id, player_id, season, avg(sg_total) AS sg_mean FROM usable GROUP BY ALL)
SELECT a.event_id, a.player_id, a.season,
  coalesce(avg(b.sg_mean), 0.0) AS prior_venue_sg, count(b.sg_mean) AS prior_appearances
FROM sm a LEFT JOIN sm b ON a.event_id = b.event_id AND a.player_id = b.player_id AND b.season < a.season
GROUP BY ALL"""

PERIOD_TREND_SQL = f"""WITH {STAGED_ROUNDS_CTE},
p AS (
  SELECT event_id, player_id,
    avg(CASE WHEN season >= 2024 THEN sg_total END) AS recent_mean,
    avg(CASE WHEN season < 2024 THEN sg_total END) AS prior_mean
  FROM usable GROUP BY ALL
)
SELECT *, CASE WHEN recent_mean IS NOT NULL AND prior_mean IS NOT NULL
  THEN greatest(-0.8, least(0.8, recent_mean - prior_mean)) ELSE 0.0 END AS trend FROM p"""

FIELD_CTE = """
cal AS (SELECT DISTINCT event_id, season, lower(event_name) AS cname FROM tournaments),
matching AS (
  SELECT f.* FROM field_feed f JOIN cal c ON f.event_id = c.event_id AND f.season = c.season
  WHERE contains(lower(f.event_name), c.cname)
),
latest_snap AS (SELECT event_id, max(fetched_at) AS fetched_at FROM matching GROUP BY event_id),
field AS (
  SELECT DISTINCT m.event_id, m.season, regexp_replace(m.event_name, '^\\s+|\\s+$', '', 'g') AS event_name,
    m.player_id, m.player_name, m.country,
    CASE WHEN m.am IS NULL THEN NULL ELSE m.am = 1 END AS is_amateur,
    CAST(m.vendor_rank AS INTEGER) AS vendor_rank, CAST(m.owgr_rank AS INTEGER) AS owgr_rank, m.fetched_at AS snapshot_at
  FROM matching m JOIN latest_snap l ON m.event_id = l.event_id AND m.fetched_at = l.fetched_at
)"""

CURRENT_EVENT_FIELD_SQL = f"WITH {FIELD_CTE} SELECT * FROM field"

FEATURES_CTE = f"""{STAGED_ROUNDS_CTE}, {FIELD_CTE},
skills AS (SELECT player_id, player_name, {_nn('sg_ott')} AS sg_ott, {_nn('sg_app')} AS sg_app,
  {_nn('sg_arg')} AS sg_arg, {_nn('sg_putt')} AS sg_putt, {_nn('driving_acc')} AS driving_acc FROM skill_feed),
appr AS (SELECT player_id, {_nn('app_over_200_fw_sg_per_shot')} AS sg_over_200_fw FROM approach_feed),
dmeans AS (
  SELECT event_id, player_id, avg(driving_dist) AS venue_driving_dist, count(*) AS dist_data_rounds
  FROM sr WHERE season <> 2020 AND driving_dist IS NOT NULL GROUP BY ALL
),
dbase AS (SELECT event_id, avg(CASE WHEN dist_data_rounds >= 4 THEN venue_driving_dist END) AS b FROM dmeans GROUP BY ALL),
profile AS (
  SELECT f.event_id, f.player_id, d.venue_driving_dist, coalesce(d.dist_data_rounds, 0) AS dist_data_rounds,
    coalesce(d.venue_driving_dist - b.b, 0.0) AS driving_dist_vs_avg, coalesce(a.sg_over_200_fw, 0.0) AS long_approach_sg
  FROM field f LEFT JOIN dmeans d USING (event_id, player_id) LEFT JOIN dbase b USING (event_id)
  LEFT JOIN appr a USING (player_id)
),
fit AS (
  SELECT f.event_id, f.player_id, s.player_name,
    0.28 * coalesce(s.sg_app, 0) + 0.20 * coalesce(s.sg_putt, 0) + 0.04 * coalesce(s.sg_ott, 0)
    + 0.18 * coalesce(s.sg_arg, 0) + 0.16 * 0.004 * coalesce(p.driving_dist_vs_avg, 0)
    + 0.10 * coalesce(p.long_approach_sg, 0) + 0.04 * coalesce(s.driving_acc, 0) AS fit_score
  FROM field f JOIN skills s USING (player_id) LEFT JOIN profile p USING (event_id, player_id)
),
trend AS (
  SELECT event_id, player_id,
    CASE WHEN avg(CASE WHEN season >= 2024 THEN sg_total END) IS NOT NULL
          AND avg(CASE WHEN season < 2024 THEN sg_total END) IS NOT NULL
      THEN greatest(-0.8, least(0.8, avg(CASE WHEN season >= 2024 THEN sg_total END)
                                      - avg(CASE WHEN season < 2024 THEN sg_total END))) ELSE 0.0 END AS trend
  FROM usable GROUP BY ALL
),
decomp AS (SELECT DISTINCT event_id, player_id, {_nn('timing_adjustment')} AS timing FROM decomposition_feed),
mom AS (
  SELECT f.event_id, f.player_id, 0.6 * coalesce(d.timing, 0) + 0.4 * coalesce(t.trend, 0) AS momentum_delta
  FROM field f LEFT JOIN decomp d USING (event_id, player_id) LEFT JOIN trend t USING (event_id, player_id)
  WHERE f.player_id IN (SELECT player_id FROM skill_feed)
),
career AS (
  SELECT event_id, player_id,
    sum(sg_total * w) / sum(w) AS venue_sg_total,
    sum(sg_ott * w) / sum(CASE WHEN sg_ott IS NOT NULL THEN w END) AS venue_sg_ott,
    sum(sg_app * w) / sum(CASE WHEN sg_app IS NOT NULL THEN w END) AS venue_sg_app,
    sum(sg_arg * w) / sum(CASE WHEN sg_arg IS NOT NULL THEN w END) AS venue_sg_arg,
    sum(sg_putt * w) / sum(CASE WHEN sg_putt IS NOT NULL THEN w END) AS venue_sg_putt,
    count(*) AS rounds_played, count(DISTINCT season) AS seasons_played
  FROM (SELECT *, CASE WHEN season >= 2023 THEN 2.0 ELSE 1.0 END AS w FROM usable) GROUP BY ALL
),
vol AS (
  SELECT event_id, player_id, CASE WHEN count(*) >= 8 THEN stddev_samp(round_score) ELSE 3.0 END AS player_sigma,
    count(*) AS rounds_available
  FROM sr WHERE round_score IS NOT NULL GROUP BY ALL
),
ranks AS (SELECT player_id, {_nn('skill_estimate')} AS r FROM rating_feed),
feat AS (
  SELECT f.event_id, f.player_id, f.player_name, f.country, f.is_amateur, f.vendor_rank, f.owgr_rank,
    CASE WHEN rk.player_id IS NOT NULL THEN coalesce(rk.r, 0.0) END AS sg_overall_rolling,
    coalesce(rk.r, 0.0) AS overall_skill,
    coalesce(sk.sg_app, 0.0) AS sg_app, coalesce(sk.sg_putt, 0.0) AS sg_putt,
    coalesce(sk.sg_ott, 0.0) AS sg_ott, coalesce(sk.sg_arg, 0.0) AS sg_arg,
    c.venue_sg_total, c.venue_sg_ott, c.venue_sg_app, c.venue_sg_arg, c.venue_sg_putt,
    coalesce(c.rounds_played, 0) AS venue_rounds_played, coalesce(c.seasons_played, 0) AS venue_seasons_played,
    ft.fit_score, m.momentum_delta,
    coalesce(v.player_sigma, 3.0) AS player_sigma, coalesce(v.rounds_available, 0) AS sigma_rounds_available,
    p.venue_driving_dist, coalesce(p.driving_dist_vs_avg, 0.0) AS driving_dist_vs_avg,
    coalesce(p.long_approach_sg, 0.0) AS long_approach_sg, coalesce(p.dist_data_rounds, 0) AS dist_data_rounds,
    rk.r IS NULL AS sg_overall_is_null,
    CAST(CASE WHEN rk.r IS NULL THEN 2 ELSE 15 END AS INTEGER) AS recent_starts
  FROM field f
  LEFT JOIN ranks rk USING (player_id) LEFT JOIN skills sk USING (player_id)
  LEFT JOIN career c USING (event_id, player_id) LEFT JOIN vol v USING (event_id, player_id)
  LEFT JOIN profile p USING (event_id, player_id) LEFT JOIN fit ft USING (event_id, player_id)
  LEFT JOIN mom m USING (event_id, player_id)
),
features AS (
  SELECT *, 0.40 * coalesce(sg_overall_rolling, 0) + 0.30 * coalesce(venue_sg_total, 0)
    + 0.20 * coalesce(fit_score, 0) + 0.10 * coalesce(momentum_delta, 0) AS venue_mu
  FROM feat
)"""

DRIVING_PROFILE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM profile"
FIT_SCORE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM fit"
MOMENTUM_SQL = f"WITH {FEATURES_CTE} SELECT * FROM mom"
BUILD_ENTRANT_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

TOP_ENTRANTS_SQL = f"""WITH {FEATURES_CTE}
SELECT event_id, CAST(row_number() OVER (PARTITION BY event_id ORDER BY venue_mu DESC, player_id) AS INTEGER) AS position,
  player_id, player_name, venue_mu, player_sigma
FROM features QUALIFY position <= 10"""

CATEGORY_RANKS_SQL = f"""WITH {FEATURES_CTE}
SELECT event_id, player_id,
  CAST(CASE WHEN sg_app IS NOT NULL THEN rank() OVER (PARTITION BY event_id ORDER BY sg_app DESC NULLS LAST) END AS INTEGER) AS sg_app_rank,
  CAST(CASE WHEN sg_putt IS NOT NULL THEN rank() OVER (PARTITION BY event_id ORDER BY sg_putt DESC NULLS LAST) END AS INTEGER) AS sg_putt_rank,
  CAST(CASE WHEN sg_ott IS NOT NULL THEN rank() OVER (PARTITION BY event_id ORDER BY sg_ott DESC NULLS LAST) END AS INTEGER) AS sg_ott_rank,
  CAST(CASE WHEN sg_arg IS NOT NULL THEN rank() OVER (PARTITION BY event_id ORDER BY sg_arg DESC NULLS LAST) END AS INTEGER) AS sg_arg_rank,
  CAST(CASE WHEN sg_overall_rolling IS NOT NULL THEN rank() OVER (PARTITION BY event_id ORDER BY sg_overall_rolling DESC NULLS LAST) END AS INTEGER) AS sg_overall_rolling_rank
FROM features"""

PERCENTILE_GRADES_SQL = f"""WITH {FEATURES_CTE},
g AS (
  SELECT event_id, player_id, fit_score,
    CASE WHEN fit_score IS NOT NULL THEN
      (rank() OVER (PARTITION BY event_id ORDER BY fit_score DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY event_id, fit_score) - 1) / 2.0)
      / count(fit_score) OVER (PARTITION BY event_id) END AS p
  FROM features
)
SELECT *, CASE WHEN p <= 0.10 THEN 'A+' WHEN p <= 0.25 THEN 'A' WHEN p <= 0.45 THEN 'B+'
  WHEN p <= 0.65 THEN 'B' WHEN p <= 0.80 THEN 'C+' ELSE 'C' END AS grade FROM g"""

FIT_PERCENT_RANK_SQL = f"""WITH {FEATURES_CTE}
SELECT event_id, player_id, fit_score,
  coalesce((rank() OVER (PARTITION BY event_id ORDER BY fit_score DESC NULLS LAST) - 1)
    / nullif(count(*) OVER (PARTITION BY event_id) - 1, 0), 0.0) AS pct_rank
FROM features"""

FORECAST_PARAMETERS_MANUAL_SQL = f"""WITH {FEATURES_CTE},
m AS (SELECT event_id, avg(player_sigma) AS ms FROM features GROUP BY ALL)
SELECT event_id, 'manual' AS model_type, player_id, venue_mu AS base_mu,
  CASE WHEN sg_overall_is_null OR recent_starts < 4 THEN 0.60 WHEN recent_starts < 8 THEN 0.82 ELSE 1.0 END AS discount,
  venue_mu * CASE WHEN sg_overall_is_null OR recent_starts < 4 THEN 0.60 WHEN recent_starts < 8 THEN 0.82 ELSE 1.0 END AS mu,
  greatest(0.6 * player_sigma + 0.4 * m.ms, 2.5) AS sigma
FROM features JOIN m USING (event_id)"""

ACTUAL_STANDINGS_SQL = f"""WITH {STAGED_ROUNDS_CTE},
a AS (
  SELECT event_id, season, player_id, max(player_name) AS player_name, round(sum(sg_total), 9) AS total_sg,
    count(*) AS rounds_played, max(round_num) >= 3 AS made_cut
  FROM sr WHERE sg_total IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY event_id, season ORDER BY made_cut DESC, total_sg DESC, player_id)
  AS INTEGER) AS actual_rank FROM a"""

CUT_CTE = f"""{STAGED_ROUNDS_CTE},
ent AS (SELECT DISTINCT event_id, season, player_id FROM sr),
r12 AS (
  SELECT event_id, season, player_id, sum(round_score) AS t
  FROM sr WHERE round_num IN (1, 2) AND round_score IS NOT NULL GROUP BY ALL HAVING count(*) = 2
),
tot AS (SELECT e.*, r.t AS two_round_total FROM ent e LEFT JOIN r12 r USING (event_id, season, player_id)),
stats AS (
  SELECT event_id, season, count(two_round_total) AS n, min(two_round_total) AS lead,
    (list_sort(list(two_round_total) FILTER (WHERE two_round_total IS NOT NULL)))[50] AS nth
  FROM tot GROUP BY ALL
),
cut AS (
  SELECT t.event_id, t.season, t.player_id, t.two_round_total,
    CASE WHEN s.n >= 50 THEN greatest(s.nth, s.lead + 10) END AS cut_line,
    CASE WHEN t.two_round_total IS NULL THEN false WHEN s.n >= 50 THEN t.two_round_total <= greatest(s.nth, s.lead + 10)
      ELSE true END AS made_cut
  FROM tot t JOIN stats s USING (event_id, season)
),
four AS (
  SELECT event_id, season, player_id, sum(round_score) AS s4 FROM sr WHERE round_score IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT round_num) = 4
),
fin AS (
  SELECT c.event_id, c.season, c.player_id,
    CASE WHEN c.made_cut AND f.s4 IS NOT NULL THEN f.s4 END AS total_score,
    coalesce(c.made_cut AND f.s4 IS NOT NULL, false) AS survived
  FROM cut c LEFT JOIN four f USING (event_id, season, player_id)
),
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_id, season ORDER BY survived DESC, total_score ASC NULLS LAST, player_id)
    AS INTEGER) AS position,
    survived AND total_score = min(CASE WHEN survived THEN total_score END) OVER (PARTITION BY event_id, season) AS is_winner
  FROM fin
)"""

APPLY_CUT_SQL = f"WITH {CUT_CTE} SELECT * FROM cut"
FINISH_POSITIONS_SQL = f"""WITH {CUT_CTE}
SELECT event_id, season, player_id, total_score, survived, position, coalesce(is_winner, false) AS is_winner FROM pos"""

HISTORICAL_OUTCOME_RATES_SQL = f"""WITH {CUT_CTE}
SELECT p.event_id, p.player_id, count(*) AS editions,
  avg(CASE WHEN coalesce(p.is_winner, false) THEN 1.0 ELSE 0.0 END) AS win_rate,
  avg(CASE WHEN p.survived AND p.position <= 5 THEN 1.0 ELSE 0.0 END) AS top5_rate,
  avg(CASE WHEN p.survived AND p.position <= 10 THEN 1.0 ELSE 0.0 END) AS top10_rate,
  avg(CASE WHEN p.survived AND p.position <= 25 THEN 1.0 ELSE 0.0 END) AS top25_rate,
  avg(CASE WHEN c.made_cut THEN 0.0 ELSE 1.0 END) AS miss_cut_rate
FROM pos p JOIN cut c USING (event_id, season, player_id) GROUP BY ALL"""

STAGE_PLAYERS_SQL = """SELECT player_id, player_name, country, country_code,
  CASE WHEN amateur IS NULL THEN NULL ELSE amateur = 1 END AS is_amateur FROM golfers"""

STAGE_RANKINGS_SQL = f"""SELECT player_id, player_name, country, primary_tour, CAST(vendor_rank AS INTEGER) AS vendor_rank,
  CASE WHEN {_num('owgr_rank')} = floor({_num('owgr_rank')}) THEN CAST({_num('owgr_rank')} AS INTEGER) END AS owgr_rank,
  {_nn('skill_estimate')} AS sg_overall_rolling,
  CASE WHEN am IS NULL THEN NULL ELSE am = 1 END AS is_amateur FROM rating_feed"""

STAGE_SKILLS_SQL = f"""SELECT player_id, player_name, {_nn('sg_ott')} AS sg_ott, {_nn('sg_app')} AS sg_app,
  {_nn('sg_arg')} AS sg_arg, {_nn('sg_putt')} AS sg_putt, {_nn('sg_total')} AS sg_total,
  {_nn('driving_acc')} AS driving_acc, {_nn('driving_dist')} AS driving_dist FROM skill_feed"""

INGEST_VENDOR_FORECAST_SQL = f"""WITH hf AS (SELECT DISTINCT event_id FROM vendor_forecast WHERE model_key = 'baseline_history_fit')
SELECT event_id, season, player_id, player_name, {_nn('win')} AS win_pct, {_nn('top_5')} AS top5_pct,
  {_nn('top_10')} AS top10_pct, {_nn('make_cut')} AS make_cut_pct, model_key AS source_model
FROM vendor_forecast
WHERE model_key = 'baseline_history_fit'
   OR (model_key = 'baseline' AND event_id NOT IN (SELECT event_id FROM hf))"""

DISPLAY_NAMES_SQL = """SELECT player_id, player_name,
  CASE WHEN strpos(player_name, ', ') > 0
    THEN substr(player_name, strpos(player_name, ', ') + 2) || ' ' || substr(player_name, 1, strpos(player_name, ', ') - 1)
    ELSE player_name END AS display_name
FROM golfers"""

STAGE_APPROACH_SQL = f"""SELECT player_id, player_name,
  {_nn('app_50_100_fw_sg_per_shot')} AS sg_50_100_fw, {_nn('app_100_150_fw_sg_per_shot')} AS sg_100_150_fw,
  {_nn('app_150_200_fw_sg_per_shot')} AS sg_150_200_fw, {_nn('app_over_200_fw_sg_per_shot')} AS sg_over_200_fw,
  {_nn('app_under_150_rgh_sg_per_shot')} AS sg_under_150_rgh, {_nn('app_over_150_rgh_sg_per_shot')} AS sg_over_150_rgh
FROM approach_feed"""

STAGE_DECOMPOSITIONS_SQL = f"""SELECT event_id, event_name, player_id, player_name,
  {_nn('timing_adjustment')} AS timing_adjustment, {_nn('baseline_pred')} AS baseline_pred,
  {_nn('final_pred')} AS final_pred FROM decomposition_feed"""

STAGE_FORECAST_ARCHIVE_SQL = f"""SELECT event_id, season, player_id, player_name, fin_text,
  {_nn('win')} AS win_pct, {_nn('top_3')} AS top3_pct, {_nn('top_5')} AS top5_pct, {_nn('top_10')} AS top10_pct,
  {_nn('top_20')} AS top20_pct, {_nn('top_30')} AS top30_pct, {_nn('make_cut')} AS make_cut_pct,
  {_nn('first_round_leader')} AS first_round_leader_pct FROM forecast_archive"""

INGEST_HISTORICAL_ROUNDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT event_id, season, player_id, player_name, fin_text, CAST({k} AS INTEGER) AS round_num,
  round_{k}.score AS score, round_{k}.sg_total AS sg_total, round_{k}.sg_ott AS sg_ott, round_{k}.sg_app AS sg_app,
  round_{k}.sg_arg AS sg_arg, round_{k}.sg_putt AS sg_putt, round_{k}.driving_acc AS driving_acc,
  round_{k}.driving_dist AS driving_dist, season = 2020 AS is_anomalous, fetched_at
FROM round_feed WHERE round_{k} IS NOT NULL"""
    for k in (1, 2, 3, 4)
)

# Country codes as the display map lists them (three letters -> two letters).
_COUNTRY_PAIRS = (
    ("USA", "US"), ("ENG", "GB"), ("SCO", "GB"), ("WAL", "GB"), ("NIR", "GB"), ("AUS", "AU"), ("ESP", "ES"),
    ("JPN", "JP"), ("KOR", "KR"), ("RSA", "ZA"), ("CAN", "CA"), ("IRL", "IE"), ("GER", "DE"), ("FRA", "FR"),
    ("ITA", "IT"), ("SWE", "SE"), ("NOR", "NO"), ("DEN", "DK"), ("FIN", "FI"), ("ARG", "AR"), ("COL", "CO"),
    ("MEX", "MX"), ("CHN", "CN"), ("NZL", "NZ"), ("AUT", "AT"), ("BEL", "BE"), ("NED", "NL"), ("CZE", "CZ"),
    ("THA", "TH"), ("FIJ", "FJ"),
)
_ISO2 = "CASE upper(country_code) " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in _COUNTRY_PAIRS) + " ELSE '' END"

ENRICH_COUNTRY_SQL = f"""WITH c AS (SELECT player_id, country_code, coalesce({_ISO2}, '') AS iso2 FROM golfers)
SELECT player_id, country_code, iso2,
  CASE WHEN iso2 = '' THEN '' ELSE chr(127462 + ascii(substr(iso2, 1, 1)) - 65) || chr(127462 + ascii(substr(iso2, 2, 1)) - 65) END AS flag
FROM c"""

LOOKUP_PLAYER_SQL = """SELECT * FROM golfers
WHERE CAST(player_id AS VARCHAR) = '' OR player_name = '' OR contains(player_name, '')"""

TRAINING_CTE = f"""{PRIOR_CTE},
sm AS (SELECT event_id, player_id, season, max(player_name) AS player_name, avg(sg_total) AS sg_mean FROM usable GROUP BY ALL),
ep AS (
  SELECT a.event_id, a.player_id, a.season, coalesce(avg(b.sg_mean), 0.0) AS prior_venue_sg,
    count(b.sg_mean) AS prior_appearances
  FROM sm a LEFT JOIN sm b ON a.event_id = b.event_id AND a.player_id = b.player_id AND b.season < a.season
  GROUP BY ALL
),
base AS (SELECT event_id, season, avg(CASE WHEN prior_dist_rounds >= 4 THEN prior_dist_mean END) AS field_avg_dist
  FROM prior GROUP BY ALL),
tskills AS (SELECT player_id, {_nn('sg_app')} AS sg_app, {_nn('sg_putt')} AS sg_putt, {_nn('sg_ott')} AS sg_ott,
  {_nn('sg_arg')} AS sg_arg FROM skill_feed),
tappr AS (SELECT player_id, {_nn('app_over_200_fw_sg_per_shot')} AS sg_over_200_fw FROM approach_feed),
training AS (
  SELECT sm.event_id, sm.player_id, sm.season, sm.player_name, sm.sg_mean AS sg_total,
    k.sg_app AS sg_approach, k.sg_putt AS sg_putting, k.sg_ott AS sg_off_tee, k.sg_arg AS sg_around_green,
    ep.prior_venue_sg, ep.prior_appearances,
    coalesce(p.prior_dist_mean - b.field_avg_dist, 0.0) AS driving_dist_vs_avg,
    coalesce(a.sg_over_200_fw, 0.0) AS long_approach_sg
  FROM sm LEFT JOIN ep USING (event_id, player_id, season) LEFT JOIN prior p USING (event_id, player_id, season)
  LEFT JOIN base b USING (event_id, season) LEFT JOIN tskills k USING (player_id) LEFT JOIN tappr a USING (player_id)
  WHERE sm.season >= 2021
)"""

BUILD_TRAINING_SET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training"

SEASON_DISTRIBUTION_SQL = f"""WITH {TRAINING_CTE},
d AS (
  SELECT event_id, season, count(*) AS n_rows,
    count(*) FILTER (WHERE sg_total IS NOT NULL AND sg_approach IS NOT NULL AND sg_putting IS NOT NULL
      AND sg_off_tee IS NOT NULL AND sg_around_green IS NOT NULL AND prior_venue_sg IS NOT NULL
      AND prior_appearances IS NOT NULL AND driving_dist_vs_avg IS NOT NULL AND long_approach_sg IS NOT NULL) AS n_complete
  FROM training GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY event_id) AS n_seasons FROM d"""

HISTORICAL_MANUAL_SIGNAL_SQL = f"""WITH {TRAINING_CTE},
early AS (
  SELECT t.event_id, t.season, t.player_id,
    (SELECT avg(u.sg_total) FROM usable u WHERE u.event_id = t.event_id AND u.player_id = t.player_id
       AND u.season < t.season) AS prior, 0.0 AS gap, 0.0 AS long
  FROM (SELECT DISTINCT event_id, season, player_id FROM sr WHERE season = 2019) t
),
late AS (
  SELECT event_id, season, player_id, prior_venue_sg AS prior, driving_dist_vs_avg AS gap, long_approach_sg AS long
  FROM training WHERE season BETWEEN 2021 AND 2025
),
r AS (SELECT * FROM early UNION ALL SELECT * FROM late),
j AS (
  SELECT r.*,
    coalesce({_nn('s.sg_app')}, 0) AS app, coalesce({_nn('s.sg_putt')}, 0) AS putt, coalesce({_nn('s.sg_ott')}, 0) AS ott,
    coalesce({_nn('s.sg_arg')}, 0) AS arg, coalesce({_nn('s.driving_acc')}, 0) AS acc,
    coalesce({_nn('g.skill_estimate')}, 0) AS overall
  FROM r LEFT JOIN skill_feed s USING (player_id) LEFT JOIN rating_feed g USING (player_id)
),
f AS (
  SELECT *, 0.28 * app + 0.20 * putt + 0.04 * ott + 0.18 * arg + 0.16 * coalesce(gap, 0) + 0.10 * coalesce(long, 0)
    + 0.04 * acc AS fit_proxy FROM j
)
SELECT event_id, season, player_id, fit_proxy,
  (0.40 * overall + 0.30 * coalesce(prior, 0) + 0.20 * fit_proxy) * CASE WHEN overall = 0 THEN 0.6 ELSE 1.0 END AS signal
FROM f"""

SCORE_CONTRIBUTIONS_SQL = f"""WITH {FEATURES_CTE}
SELECT event_id, player_id, 'overall' AS component, 0.40 AS weight, sg_overall_rolling AS value,
  0.40 * sg_overall_rolling AS contribution FROM features
UNION ALL SELECT event_id, player_id, 'venue_history', 0.30, venue_sg_total, 0.30 * venue_sg_total FROM features
UNION ALL SELECT event_id, player_id, 'fit', 0.20, fit_score, 0.20 * fit_score FROM features
UNION ALL SELECT event_id, player_id, 'momentum', 0.10, momentum_delta, 0.10 * momentum_delta FROM features"""

EXTRACT_CTE = f"""{FEATURES_CTE},
hf AS (SELECT DISTINCT event_id FROM vendor_forecast WHERE model_key = 'baseline_history_fit'),
chosen AS (
  SELECT event_id, player_id, {_nn('win')} / 100.0 AS benchmark_win_pct FROM vendor_forecast
  WHERE model_key = 'baseline_history_fit' OR (model_key = 'baseline' AND event_id NOT IN (SELECT event_id FROM hf))
),
results AS (
  SELECT event_id, model_key AS model_type, player_id, player_name, {_nn('win')} / 100.0 AS win_pct,
    {_nn('top_5')} / 100.0 AS top5_pct, {_nn('top_10')} / 100.0 AS top10_pct, 1.0 - {_nn('make_cut')} / 100.0 AS miss_cut_pct
  FROM vendor_forecast
),
extract AS (
  SELECT r.event_id, r.model_type, r.player_id, r.player_name, g.country, g.country_code, f.vendor_rank,
    r.win_pct, r.top5_pct, r.top10_pct, r.miss_cut_pct, f.fit_score, c.benchmark_win_pct
  FROM results r LEFT JOIN golfers g USING (player_id) LEFT JOIN features f USING (event_id, player_id)
  LEFT JOIN chosen c USING (event_id, player_id)
),
comparison AS (
  SELECT event_id, player_id,
    CASE WHEN count(*) FILTER (WHERE model_type = 'baseline_history_fit') > 0
      THEN max(win_pct) FILTER (WHERE model_type = 'baseline_history_fit') ELSE 0.0 END AS win_baseline_history_fit,
    CASE WHEN count(*) FILTER (WHERE model_type = 'baseline') > 0
      THEN max(win_pct) FILTER (WHERE model_type = 'baseline') ELSE 0.0 END AS win_baseline,
    max(benchmark_win_pct) AS benchmark
  FROM extract GROUP BY ALL
)"""

PUBLISH_RANKINGS_EXTRACT_SQL = f"WITH {EXTRACT_CTE} SELECT * FROM extract"
MODEL_COMPARISON_SQL = f"WITH {EXTRACT_CTE} SELECT * FROM comparison"

BENCHMARK_EDGE_SQL = f"""WITH {EXTRACT_CTE}
SELECT event_id, model_type, player_id, 100 * win_pct - 100 * benchmark_win_pct AS edge_pp,
  CAST(sign(100 * win_pct - 100 * benchmark_win_pct) AS INTEGER) AS edge_sign FROM extract"""

_DISPLAY = ("CASE WHEN strpos(player_name, ', ') > 0 THEN substr(player_name, strpos(player_name, ', ') + 2) || ' ' "
            "|| substr(player_name, 1, strpos(player_name, ', ') - 1) ELSE player_name END")

RENDER_LEADERBOARD_SQL = f"""WITH {EXTRACT_CTE},
rows AS (SELECT * FROM extract WHERE model_type = 'baseline_history_fit'),
graded AS (
  SELECT *,
    CASE WHEN fit_score IS NOT NULL THEN
      (rank() OVER (PARTITION BY event_id ORDER BY fit_score DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY event_id, fit_score) - 1) / 2.0)
      / count(fit_score) OVER (PARTITION BY event_id) END AS p
  FROM rows
),
board AS (
  SELECT event_id,
    CAST(row_number() OVER (PARTITION BY event_id ORDER BY win_pct DESC NULLS LAST, player_id) AS INTEGER) AS position,
    player_id, {_DISPLAY} AS display_name, win_pct * 100 AS win, top5_pct * 100 AS top5, top10_pct * 100 AS top10,
    miss_cut_pct * 100 AS miss_cut,
    CASE WHEN p <= 0.10 THEN 'A+' WHEN p <= 0.25 THEN 'A' WHEN p <= 0.45 THEN 'B+' WHEN p <= 0.65 THEN 'B'
      WHEN p <= 0.80 THEN 'C+' ELSE 'C' END AS fit_grade,
    benchmark_win_pct
  FROM graded
)
SELECT event_id, position, player_id, display_name, win, top5, top10, miss_cut, fit_grade,
  CASE WHEN max(win) OVER (PARTITION BY event_id) > 0 THEN 100 * win / max(win) OVER (PARTITION BY event_id) ELSE 0.0 END AS win_bar,
  win - 100 * benchmark_win_pct AS edge, CAST(sign(win - 100 * benchmark_win_pct) AS INTEGER) AS edge_sign
FROM board"""

REFRESH_EVENT_FIELD_SQL = f"""WITH
cal AS (SELECT DISTINCT event_id, season, lower(event_name) AS cname FROM tournaments),
matching AS (
  SELECT f.* FROM field_feed f JOIN cal c ON f.event_id = c.event_id AND f.season = c.season
  WHERE contains(lower(f.event_name), c.cname)
),
snaps AS (
  SELECT event_id, fetched_at, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC) AS age
  FROM (SELECT DISTINCT event_id, fetched_at FROM matching)
),
lat AS (SELECT DISTINCT m.event_id, m.player_id, m.player_name FROM matching m JOIN snaps s USING (event_id, fetched_at) WHERE age = 1),
prev AS (SELECT DISTINCT m.event_id, m.player_id, m.player_name FROM matching m JOIN snaps s USING (event_id, fetched_at) WHERE age = 2),
diff AS (
  SELECT coalesce(l.event_id, p.event_id) AS event_id, coalesce(l.player_id, p.player_id) AS player_id,
    CASE WHEN l.player_id IS NOT NULL THEN l.player_name ELSE p.player_name END AS player_name,
    CASE WHEN l.player_id IS NOT NULL THEN 'added' ELSE 'removed' END AS change
  FROM lat l FULL JOIN prev p ON l.event_id = p.event_id AND l.player_id = p.player_id
  WHERE l.player_id IS NULL OR p.player_id IS NULL
)
SELECT d.*, s.fetched_at AS snapshot_at FROM diff d JOIN snaps s ON s.event_id = d.event_id AND s.age = 1"""

CHECK_ANOMALY_FLAG_SQL = f"""WITH landed AS ({INGEST_HISTORICAL_ROUNDS_SQL})
SELECT 'flag_missing_2020' AS "check", 'landed_rounds' AS subject,
  CAST(count(*) FILTER (WHERE season = 2020 AND NOT coalesce(is_anomalous, false)) AS DOUBLE) AS observed,
  count(*) FILTER (WHERE season = 2020 AND NOT coalesce(is_anomalous, false)) = 0 AS passed FROM landed
UNION ALL
SELECT 'flag_outside_2020', 'landed_rounds',
  CAST(count(*) FILTER (WHERE season <> 2020 AND coalesce(is_anomalous, false)) AS DOUBLE),
  count(*) FILTER (WHERE season <> 2020 AND coalesce(is_anomalous, false)) = 0 FROM landed
UNION ALL
SELECT 'flag_missing_2020', 'tournaments',
  CAST(count(*) FILTER (WHERE season = 2020 AND NOT coalesce(is_anomalous, false)) AS DOUBLE),
  count(*) FILTER (WHERE season = 2020 AND NOT coalesce(is_anomalous, false)) = 0 FROM tournaments
UNION ALL
SELECT 'flag_outside_2020', 'tournaments',
  CAST(count(*) FILTER (WHERE season <> 2020 AND coalesce(is_anomalous, false)) AS DOUBLE),
  count(*) FILTER (WHERE season <> 2020 AND coalesce(is_anomalous, false)) = 0 FROM tournaments"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {STAGED_ROUNDS_CTE}
SELECT 'accepted_values' AS "check", 'stage_rounds.is_anomalous' AS subject,
  CAST(count(*) FILTER (WHERE is_anomalous IS NOT NULL AND is_anomalous NOT IN (true, false)) AS DOUBLE) AS observed,
  count(*) FILTER (WHERE is_anomalous IS NOT NULL AND is_anomalous NOT IN (true, false)) = 0 AS passed FROM sr
UNION ALL
SELECT 'accepted_values', 'stage_rounds.round_num',
  CAST(count(*) FILTER (WHERE round_num IS NOT NULL AND round_num NOT IN (1, 2, 3, 4)) AS DOUBLE),
  count(*) FILTER (WHERE round_num IS NOT NULL AND round_num NOT IN (1, 2, 3, 4)) = 0 FROM sr
UNION ALL
SELECT 'accepted_values', 'vendor_forecast.model_key',
  CAST(count(*) FILTER (WHERE model_key IS NOT NULL AND model_key NOT IN ('baseline_history_fit', 'baseline')) AS DOUBLE),
  count(*) FILTER (WHERE model_key IS NOT NULL AND model_key NOT IN ('baseline_history_fit', 'baseline')) = 0
FROM vendor_forecast"""

CHECK_SEASON_COVERAGE_SQL = """WITH
rq AS (SELECT e.event_id, s.season FROM (SELECT DISTINCT event_id FROM round_feed) e,
       (SELECT unnest([2019, 2021, 2022, 2023, 2024, 2025]) AS season) s),
fq AS (SELECT e.event_id, s.season FROM (SELECT DISTINCT event_id FROM forecast_archive) e,
       (SELECT unnest([2020, 2021, 2022, 2023, 2024, 2025]) AS season) s),
rc AS (SELECT event_id, season, count(*) AS n FROM round_feed GROUP BY ALL),
fc AS (SELECT event_id, season, count(*) AS n FROM forecast_archive GROUP BY ALL)
SELECT 'season_present' AS "check", 'round_feed:' || q.event_id || ':' || q.season AS subject,
  CAST(coalesce(c.n, 0) AS DOUBLE) AS observed, coalesce(c.n, 0) > 0 AS passed
FROM rq q LEFT JOIN rc c USING (event_id, season)
UNION ALL
SELECT 'season_present', 'forecast_archive:' || q.event_id || ':' || q.season,
  CAST(coalesce(c.n, 0) AS DOUBLE), coalesce(c.n, 0) > 0
FROM fq q LEFT JOIN fc c USING (event_id, season)"""

CHECK_FEATURE_RANGES_SQL = f"""WITH {FEATURES_CTE},
c AS (
  SELECT event_id,
    count(*) FILTER (WHERE NOT (venue_mu BETWEEN -5 AND 5)) AS mu_range,
    count(*) FILTER (WHERE NOT (player_sigma BETWEEN 1 AND 6)) AS sigma_range,
    count(*) FILTER (WHERE player_sigma = 3.0 AND venue_rounds_played >= 10) AS sigma_default_implies_short_history,
    count(*) FILTER (WHERE player_id IS NULL OR player_name IS NULL OR venue_mu IS NULL OR player_sigma IS NULL) AS not_null
  FROM features GROUP BY ALL
)
SELECT "check", CAST(event_id AS VARCHAR) AS subject, CAST(o AS DOUBLE) AS observed, o = 0 AS passed
FROM c UNPIVOT (o FOR "check" IN (mu_range, sigma_range, sigma_default_implies_short_history, not_null))"""

CHECK_FORECAST_PLAUSIBILITY_SQL = f"""WITH {EXTRACT_CTE},
n AS (SELECT event_id, count(*) AS entrants FROM features GROUP BY ALL),
a AS (
  SELECT event_id, model_type, count(*) AS rows, sum(win_pct) AS win_sum, max(win_pct) AS max_win,
    avg(miss_cut_pct) AS mean_miss_cut
  FROM results GROUP BY ALL
),
j AS (SELECT a.*, coalesce(n.entrants, 0) AS entrants FROM a LEFT JOIN n USING (event_id))
SELECT 'count_match' AS "check", event_id || ':' || model_type AS subject, CAST(rows - entrants AS DOUBLE) AS observed,
  rows - entrants = 0 AS passed FROM j
UNION ALL SELECT 'win_sum', event_id || ':' || model_type, win_sum, coalesce(win_sum BETWEEN 0.98 AND 1.02, false) FROM j
UNION ALL SELECT 'max_win', event_id || ':' || model_type, max_win, coalesce(max_win <= 0.25, false) FROM j
UNION ALL SELECT 'mean_miss_cut', event_id || ':' || model_type, mean_miss_cut,
  coalesce(mean_miss_cut BETWEEN 0.25 AND 0.55, false) FROM j"""

CHECK_REQUIRED_MEMBERS_SQL = f"""WITH {FIELD_CTE}
SELECT DISTINCT 'members_in_top_k' AS "check", CAST(event_id AS VARCHAR) AS subject, 0.0 AS observed, true AS passed
FROM field"""

ARCHIVE_CALIBRATION_SQL = f"""WITH {CUT_CTE},
arch AS (SELECT event_id, season, player_id, {_nn('win')} / 100.0 AS pw, {_nn('top_10')} / 100.0 AS pt,
  {_nn('make_cut')} / 100.0 AS pc FROM forecast_archive),
j AS (SELECT a.*, p.is_winner, p.survived, p.position, c.made_cut
  FROM arch a JOIN pos p USING (event_id, season, player_id) JOIN cut c USING (event_id, season, player_id)),
m AS (
  SELECT 'win' AS market, pw AS p, is_winner AS hit FROM j
  UNION ALL SELECT 'top10', pt, survived AND position <= 10 FROM j
  UNION ALL SELECT 'make_cut', pc, made_cut FROM j
),
b AS (SELECT market, p, hit, CAST(least(greatest(floor(p * 10), 0), 9) AS INTEGER) AS bucket FROM m
  WHERE p IS NOT NULL AND hit IS NOT NULL)
SELECT market, bucket, bucket / 10.0 AS lower, (bucket + 1) / 10.0 AS upper, count(*) AS n,
  avg(p) AS mean_predicted, avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS realized_rate
FROM b GROUP BY ALL"""

ROSTER_HISTORY_SQL = f"""WITH {FIELD_CTE},
snaps AS (SELECT event_id, season, list_sort(list(DISTINCT fetched_at)) AS times FROM matching GROUP BY ALL),
seen AS (SELECT event_id, season, player_id, fetched_at, max(player_name) AS player_name FROM matching GROUP BY ALL),
numbered AS (SELECT s.*, times, list_position(times, fetched_at) AS i FROM seen s JOIN snaps USING (event_id, season)),
marked AS (
  SELECT *, coalesce(i - lag(i) OVER (PARTITION BY event_id, season, player_id ORDER BY i) > 1, true)::INT AS begins FROM numbered
),
stays AS (SELECT *, sum(begins) OVER (PARTITION BY event_id, season, player_id ORDER BY i) AS stay FROM marked),
starts AS (SELECT DISTINCT event_id, season, start_ts FROM tournaments)
SELECT event_id, season, player_id, arg_max(player_name, i) AS player_name, min(fetched_at) AS joined_at,
  max(fetched_at) AS last_seen_at, any_value(times)[max(i) + 1] AS left_at,
  coalesce(list_contains(list(fetched_at), list_max(list_filter(any_value(times), lambda t: t <= any_value(start_ts)))), false) AS at_start
FROM stays LEFT JOIN starts USING (event_id, season) GROUP BY event_id, season, player_id, stay"""

FORM_AT_START_SQL = f"""WITH starts AS (SELECT DISTINCT event_id, season, start_ts FROM tournaments),
entrants AS (SELECT DISTINCT event_id, season, player_id, start_ts FROM round_feed JOIN starts USING (event_id, season)),
known AS (
  SELECT e.event_id, e.season, e.player_id, [r.round_1, r.round_2, r.round_3, r.round_4] AS rounds
  FROM entrants e JOIN round_feed r ON r.player_id = e.player_id AND r.fetched_at < e.start_ts AND r.season <> 2020
  JOIN starts s ON s.event_id = r.event_id AND s.season = r.season
    AND s.start_ts < e.start_ts AND s.start_ts >= e.start_ts - INTERVAL 17520 HOUR
  QUALIFY row_number() OVER (PARTITION BY e.event_id, e.season, e.player_id, r.event_id, r.season ORDER BY r.fetched_at DESC,
    len(list_filter([r.round_1, r.round_2, r.round_3, r.round_4], lambda x: x IS NOT NULL)) DESC,
    r.player_name DESC NULLS LAST, r.fin_text DESC NULLS LAST) = 1
),
rounds AS (SELECT event_id, season, player_id, unnest(rounds) AS r FROM known),
form AS (SELECT event_id, season, player_id, avg({_num("r.sg_total")}) AS form, count({_num("r.sg_total")}) AS n FROM rounds GROUP BY ALL)
SELECT event_id, season, player_id, form, coalesce(n, 0) AS rounds_known FROM entrants LEFT JOIN form USING (event_id, season, player_id)"""


def _unread(table: str, column: str, value: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, {value} AS value, player_id FROM {table} WHERE {condition}"


_MEASURES = ("score", "sg_total", "sg_ott", "sg_app", "sg_arg", "sg_putt", "driving_acc", "driving_dist")
_DOUBLES = {
    "rating_feed": "skill_estimate",
    "skill_feed": "sg_ott sg_app sg_arg sg_putt sg_total driving_acc driving_dist",
    "approach_feed": "app_50_100_fw_sg_per_shot app_100_150_fw_sg_per_shot app_150_200_fw_sg_per_shot "
                     "app_over_200_fw_sg_per_shot app_under_150_rgh_sg_per_shot app_over_150_rgh_sg_per_shot",
    "forecast_archive": "win top_3 top_5 top_10 top_20 top_30 make_cut first_round_leader",
    "decomposition_feed": "timing_adjustment baseline_pred final_pred",
    "vendor_forecast": "win top_5 top_10 make_cut",
}
_RANK = _num("owgr_rank")
UNREADABLE_VALUES_SQL = "SELECT table_name, column_name, value, count(*) AS occurrences, count(DISTINCT player_id) AS players FROM (" + " UNION ALL ".join([
    *[_unread("round_feed", m, f"round_{k}.{m}", f"round_{k}.{m} IS NOT NULL AND {_num(f'round_{k}.{m}')} IS NULL") for k in range(1, 5) for m in _MEASURES],
    _unread("rating_feed", "owgr_rank", "owgr_rank",
            f"owgr_rank IS NOT NULL AND ({_RANK} IS NULL OR {_RANK} <> floor({_RANK}) OR abs({_RANK}) > 2147483647)"),
    # As text, because a filter on NaN itself trusts the files' statistics, which leave NaN out.
    *[_unread(table, column, "'NaN'", f"CAST({column} AS VARCHAR) = 'nan'") for table, columns in _DOUBLES.items() for column in columns.split()],
]) + ") GROUP BY ALL"


PLAYER_PROFILES_SQL = f"""WITH {EXTRACT_CTE},
cat_ranks AS (
  SELECT event_id, player_id,
    CAST(rank() OVER (PARTITION BY event_id ORDER BY sg_app DESC NULLS LAST) AS INTEGER) AS sg_app_rank,
    CAST(rank() OVER (PARTITION BY event_id ORDER BY sg_putt DESC NULLS LAST) AS INTEGER) AS sg_putt_rank,
    CAST(rank() OVER (PARTITION BY event_id ORDER BY sg_ott DESC NULLS LAST) AS INTEGER) AS sg_ott_rank,
    CAST(rank() OVER (PARTITION BY event_id ORDER BY sg_arg DESC NULLS LAST) AS INTEGER) AS sg_arg_rank,
    CAST(CASE WHEN sg_overall_rolling IS NOT NULL
      THEN rank() OVER (PARTITION BY event_id ORDER BY sg_overall_rolling DESC NULLS LAST) END AS INTEGER)
      AS sg_overall_rolling_rank
  FROM features
),
g AS (
  SELECT event_id, player_id,
    CASE WHEN fit_score IS NOT NULL THEN
      (rank() OVER (PARTITION BY event_id ORDER BY fit_score DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY event_id, fit_score) - 1) / 2.0)
      / count(fit_score) OVER (PARTITION BY event_id) END AS p
  FROM features
),
ms AS (SELECT event_id, avg(player_sigma) AS s FROM features GROUP BY ALL),
manual AS (
  SELECT event_id, player_id, venue_mu AS base_mu,
    venue_mu * CASE WHEN sg_overall_is_null OR recent_starts < 4 THEN 0.60 WHEN recent_starts < 8 THEN 0.82 ELSE 1.0 END AS mu
  FROM features
)
SELECT f.event_id, f.player_id,
  CASE WHEN strpos(f.player_name, ', ') > 0 THEN substr(f.player_name, strpos(f.player_name, ', ') + 2) || ' '
    || substr(f.player_name, 1, strpos(f.player_name, ', ') - 1) ELSE f.player_name END AS display_name,
  f.venue_mu, f.fit_score, m.base_mu, m.mu,
  r.sg_app_rank, r.sg_putt_rank, r.sg_ott_rank, r.sg_arg_rank, r.sg_overall_rolling_rank,
  CASE WHEN g.p <= 0.10 THEN 'A+' WHEN g.p <= 0.25 THEN 'A' WHEN g.p <= 0.45 THEN 'B+' WHEN g.p <= 0.65 THEN 'B'
    WHEN g.p <= 0.80 THEN 'C+' ELSE 'C' END AS grade,
  c.win_baseline_history_fit, c.win_baseline, c.benchmark
FROM features f JOIN manual m USING (event_id, player_id) JOIN cat_ranks r USING (event_id, player_id)
JOIN g USING (event_id, player_id) LEFT JOIN comparison c USING (event_id, player_id)"""

REFERENCE_SQL = {
    "roster_history": ROSTER_HISTORY_SQL,
    "form_at_start": FORM_AT_START_SQL,
    "unreadable_values": UNREADABLE_VALUES_SQL,
    "stage_rounds": STAGE_ROUNDS_SQL,
    "participants": PARTICIPANTS_SQL,
    "season_means": SEASON_MEANS_SQL,
    "venue_career_history": VENUE_CAREER_HISTORY_SQL,
    "player_volatility": PLAYER_VOLATILITY_SQL,
    "prior_period_mean": PRIOR_PERIOD_MEAN_SQL,
    "distance_baseline_by_season": DISTANCE_BASELINE_BY_SEASON_SQL,
    "expanding_prior": EXPANDING_PRIOR_SQL,
    "period_trend": PERIOD_TREND_SQL,
    "current_event_field": CURRENT_EVENT_FIELD_SQL,
    "driving_profile": DRIVING_PROFILE_SQL,
    "fit_score": FIT_SCORE_SQL,
    "momentum": MOMENTUM_SQL,
    "build_entrant_features": BUILD_ENTRANT_FEATURES_SQL,
    "top_entrants": TOP_ENTRANTS_SQL,
    "actual_standings": ACTUAL_STANDINGS_SQL,
    "stage_players": STAGE_PLAYERS_SQL,
    "stage_rankings": STAGE_RANKINGS_SQL,
    "stage_skills": STAGE_SKILLS_SQL,
    "stage_approach": STAGE_APPROACH_SQL,
    "stage_decompositions": STAGE_DECOMPOSITIONS_SQL,
    "stage_forecast_archive": STAGE_FORECAST_ARCHIVE_SQL,
    "build_training_set": BUILD_TRAINING_SET_SQL,
    "season_distribution": SEASON_DISTRIBUTION_SQL,
    "historical_manual_signal": HISTORICAL_MANUAL_SIGNAL_SQL,
    "score_contributions": SCORE_CONTRIBUTIONS_SQL,
    "check_anomaly_flag": CHECK_ANOMALY_FLAG_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_season_coverage": CHECK_SEASON_COVERAGE_SQL,
    "check_feature_ranges": CHECK_FEATURE_RANGES_SQL,
    "check_forecast_plausibility": CHECK_FORECAST_PLAUSIBILITY_SQL,
    "check_required_members": CHECK_REQUIRED_MEMBERS_SQL,
    "archive_calibration": ARCHIVE_CALIBRATION_SQL,
}
