"""DuckDB reference queries that compute the match jobs' expected output from the input tables."""

from siftworks.functions.duckdb_sql import trim_sql

CLEAN_MATCHES = rf"""
WITH tidy AS (
    SELECT match_id, circuit, tournament,
        nullif({trim_sql("COLUMNS(* EXCLUDE (match_id, circuit, tournament))")}, '') AS "\0"
    FROM match_results
), numbers AS (
    SELECT match_id, try_cast(
        regexp_extract(COLUMNS('^(rank_.|pts_.|best_of)$'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE
    ) AS "\0"
    FROM tidy
)
SELECT match_id, circuit,
    row_number() OVER (PARTITION BY circuit ORDER BY tidy.match_date, tournament NULLS LAST, match_id) AS seq,
    try_cast(tidy.match_date AS DATE) AS match_date, player_1, player_2, series, court, surface,
    coalesce(winner = player_1, false)::INT AS target, coalesce(winner IN (player_1, player_2), false) AS decided,
    CASE WHEN n.rank_1 > 0 AND n.rank_2 > 0 THEN n.rank_2 - n.rank_1 END AS rank_diff,
    CASE WHEN n.pts_1 > 0 AND n.pts_2 > 0 THEN n.pts_1 - n.pts_2 END AS pts_diff,
    CASE
        WHEN round_name IN ('2nd Round', 'Round Robin') THEN 2
        WHEN round_name = '3rd Round' THEN 3
        WHEN round_name = '4th Round' THEN 4
        WHEN round_name IN ('Quarterfinals', 'Quarter Finals') THEN 5
        WHEN round_name = 'Semifinals' THEN 6
        WHEN round_name IN ('The Final', 'Final') THEN 7
        ELSE 1
    END AS round_order,
    CASE series WHEN 'Grand Slam' THEN 4 WHEN 'Masters 1000' THEN 3 WHEN 'ATP 500' THEN 2 ELSE 1 END
        AS series_importance,
    coalesce(try_cast(trunc(n.best_of) AS INT), 3) AS best_of
FROM tidy JOIN numbers n USING (match_id)
WHERE player_1 <> player_2 AND regexp_full_match(tidy.match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_cast(tidy.match_date AS DATE) >= DATE '0001-01-01'
"""

FORM_AND_STREAK = f"""
WITH matches AS ({CLEAN_MATCHES}), sides AS (
    SELECT match_id, circuit, seq, 1 AS side, player_1 AS player, CASE WHEN decided THEN target END AS won FROM matches
    UNION ALL SELECT match_id, circuit, seq, 2, player_2, CASE WHEN decided THEN 1 - target END FROM matches
), histories AS (
    SELECT match_id, side, list_reverse(coalesce(list(won) FILTER (won IS NOT NULL) OVER earlier, [])) AS latest_first
    FROM sides
    WINDOW earlier AS (PARTITION BY circuit, player ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
    SELECT match_id, side, coalesce(list_avg(latest_first[:5]), 0.5) AS last5,
        coalesce(list_position(latest_first, 0) - 1, len(latest_first))::INT AS streak
    FROM histories
)
SELECT match_id, a.last5 AS p1_last5, b.last5 AS p2_last5, a.streak AS p1_streak, b.streak AS p2_streak,
    a.last5 - b.last5 AS form_diff, a.streak - b.streak AS streak_diff
FROM (FROM records WHERE side = 1) a JOIN (FROM records WHERE side = 2) b USING (match_id)
"""

HEAD_TO_HEAD = f"""
WITH matches AS ({CLEAN_MATCHES}), results AS (
    SELECT circuit, seq, if(target = 1, player_1, player_2) AS winner, if(target = 1, player_2, player_1) AS loser
    FROM matches WHERE decided
), counted AS (
    SELECT match_id,
        (SELECT count(*)::INT FROM results r
            WHERE r.circuit = m.circuit AND r.seq < m.seq AND winner = player_1 AND loser = player_2) AS h2h_p1_wins,
        (SELECT count(*)::INT FROM results r
            WHERE r.circuit = m.circuit AND r.seq < m.seq AND winner = player_2 AND loser = player_1) AS h2h_p2_wins
    FROM matches m
)
SELECT *, h2h_p1_wins - h2h_p2_wins AS h2h_diff FROM counted
"""

RANK_RULE_METRICS = f"""
WITH scored AS (
    SELECT target, rank_diff,
        CASE WHEN year(match_date) <= 2021 THEN 'train' WHEN year(match_date) <= 2023 THEN 'validation' ELSE 'test' END
            AS split,
        CASE WHEN rank_diff > 0 THEN 0.65 WHEN rank_diff < 0 THEN 0.35 ELSE 0.5 END::DOUBLE AS prob
    FROM ({CLEAN_MATCHES}) WHERE rank_diff IS NOT NULL AND year(match_date) BETWEEN 2006 AND 2025
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY split ORDER BY prob) + (count(*) OVER (PARTITION BY split, prob) - 1) / 2
        AS mid_rank
    FROM scored
)
SELECT split, count(*) AS n, avg(((rank_diff > 0) = (target = 1))::INT) AS accuracy,
    (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc,
    avg(-ln(if(target = 1, prob, 1 - prob))) AS log_loss, avg((prob - target) ** 2) AS brier
FROM ranked GROUP BY split
"""

ODDS_METRICS = rf"""
WITH odds AS (
    SELECT match_id, try_cast(
        regexp_extract({trim_sql("COLUMNS('^odd_.$')")}, '^[+]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE
    ) AS "\0"
    FROM match_results
), scored AS (
    SELECT target, odd_2 / (odd_1 + odd_2) AS prob,
        CASE WHEN year(match_date) <= 2021 THEN 'train' WHEN year(match_date) <= 2023 THEN 'validation' ELSE 'test' END
            AS split
    FROM ({CLEAN_MATCHES}) JOIN odds USING (match_id)
    WHERE odd_1 > 1 AND odd_2 > 1 AND isfinite(odd_1 + odd_2) AND year(match_date) BETWEEN 2006 AND 2025
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY split ORDER BY prob) + (count(*) OVER (PARTITION BY split, prob) - 1) / 2
        AS mid_rank
    FROM scored
)
SELECT split, count(*) AS n, avg(((prob >= 0.5) = (target = 1))::INT) AS accuracy,
    (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc,
    avg(-ln(if(target = 1, prob, 1 - prob))) AS log_loss, avg((prob - target) ** 2) AS brier
FROM ranked GROUP BY split
"""
