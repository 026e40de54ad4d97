"""Tests for match cleaning, history features, Elo ratings and the stored feature table."""

import csv
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from siftworks.operators import history, ratings
from siftworks.plans.matches import baselines, duckdb_sql, features
from siftworks.sources.matches import read_matches
from siftworks.streaming.players import player_state_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    deliver,
    job_name,
    assign_ids,
    records,
    read_sample_rows,
    run_duckdb_query,
    read_table_rows,
)

K_FACTORS = defaultdict(
    lambda: 32,
    {"Grand Slam": 32 * 1.25, "Masters 1000": 32 * 1.15, "ATP 500": 32 * 1.05},
)
EDGE_CASE_MATCHES = assign_ids(
    "match_id",
    [
        *[{"winner": winner} for winner in "AAAAAAB??????AB"],
        {
            "player_1": "\xa0B",
            "player_2": "A\t",
            "winner": " B ",
            "tournament": "first, as nulls come last",
        },
        {"player_2": "never decided", "winner": None, "court": " ", "surface": "hard"},
        {
            "match_date": " 2024-02-29\n",
            "rank_1": "+1.",
            "rank_2": ".5",
            "pts_1": "1e3",
            "best_of": "5.9",
        },
        {"match_date": "2005-12-31", "rank_1": "0", "rank_2": "NaN", "best_of": "five"},
        *[
            {"match_date": day}
            for day in ("2023-02-29", "2020-1-1", "2020-01-01 10:00", "", None)
        ],
        *[{"player_2": name} for name in ("A ", "", None)],
        *[
            {"odd_1": odds, "odd_2": "2.5"}
            for odds in (" 2.5 ", "1", "-1", "1,5", "Infinity", None)
        ],
    ],
    circuit="odd",
    match_date="2010-05-05",
    player_1="A",
    player_2="B",
    winner="A",
    rank_1="3",
    rank_2="7",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("matches"),
        match_results=read_sample_rows("match_results") + EDGE_CASE_MATCHES,
    )


@pytest.fixture(scope="module")
def matches(data_dir):
    return run_duckdb_query(
        f"{duckdb_sql.CLEAN_MATCHES} ORDER BY circuit, seq", data_dir
    ).to_pylist()


@pytest.fixture(scope="module")
def ordered(spark, data_dir):
    return features.with_match_sequence(
        features.parse_matches(read_matches(spark, data_dir))
    )


@pytest.fixture(scope="module")
def stored_table(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    return output_dir, records(
        features.match_feature_table(spark, data_dir, output_dir)
    )


def get_player_keys(match):
    return (match["circuit"], match["player_1"]), (match["circuit"], match["player_2"])


def expected_score(rating, opponent_rating):
    return 1 / (1 + 10 ** ((opponent_rating - rating) / 400))


def reference_ratings(matches):
    elo, rows = defaultdict(lambda: 1500.0), []
    for match in matches:
        p1, p2 = get_player_keys(match)
        expected = expected_score(elo[p1], elo[p2])
        rows.append(
            {
                "match_id": match["match_id"],
                "elo_1": elo[p1],
                "elo_2": elo[p2],
                "expected_1": expected,
            }
        )
        delta = (
            match["decided"] * K_FACTORS[match["series"]] * (match["target"] - expected)
        )
        elo[p1], elo[p2] = elo[p1] + delta, elo[p2] - delta
    return rows, elo


def reference_monthly_rows(matches):
    elo, rows = defaultdict(lambda: 1500.0), []
    decided = [match for match in matches if match["decided"]]
    for (_, month), group in groupby(
        decided, lambda match: (match["circuit"], match["match_date"].replace(day=1))
    ):
        deltas_by_player = defaultdict(list)
        for match in group:
            p1, p2 = get_player_keys(match)
            deltas_by_player[p1].append(
                K_FACTORS[match["series"]]
                * (match["target"] - expected_score(elo[p1], elo[p2]))
            )
            deltas_by_player[p2].append(-deltas_by_player[p1][-1])
        for key, deltas in deltas_by_player.items():
            row = {
                "circuit": key[0],
                "player": key[1],
                "month_start": month,
                "n_matches": len(deltas),
            }
            rows.append(
                {
                    **row,
                    "rating_before": elo[key],
                    "rating_after": elo[key] + sum(deltas),
                }
            )
            elo[key] += sum(deltas)
    return rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.match_clean, duckdb_sql.CLEAN_MATCHES),
        (features.match_form_streak, duckdb_sql.FORM_AND_STREAK),
        (features.match_head_to_head, duckdb_sql.HEAD_TO_HEAD),
        (baselines.match_rank_baseline, duckdb_sql.RANK_RULE_METRICS),
        (baselines.match_odds_baseline, duckdb_sql.ODDS_METRICS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_history_features_carry_over_between_blocks(data_dir, ordered):
    assert_matches_sql(
        history.compute_form_and_streak(ordered, block_size=3),
        duckdb_sql.FORM_AND_STREAK,
        data_dir,
    )
    assert_matches_sql(
        history.compute_head_to_head(ordered, block_size=3),
        duckdb_sql.HEAD_TO_HEAD,
        data_dir,
    )


def test_ratings_match_reference_with_single_or_multiple_blocks(
    spark, data_dir, matches, ordered
):
    expected, _ = reference_ratings(matches)
    assert_same_rows(features.match_elo(spark, data_dir), expected)
    block_size = max(match["seq"] for match in matches) // 3 + 1
    assert_same_rows(
        ratings.compute_match_ratings(ordered, block_size=block_size).select(
            *expected[0]
        ),
        expected,
    )


def test_monthly_ratings_match_reference(spark, data_dir, matches):
    assert_same_rows(
        features.match_elo_monthly(spark, data_dir), reference_monthly_rows(matches)
    )


def test_monthly_ratings_handle_month_larger_than_block_size(spark, tmp_path):
    days = ["2020-01-01"] * 2 + ["2020-02-01"] * 20 + ["2020-03-01", "2020-04-01"]
    pairings = [
        {"match_date": day, "player_1": f"a{n % 4}", "player_2": f"b{n % 5}"}
        for n, day in enumerate(days)
    ]
    rows = assign_ids(
        "match_id",
        [{**pairing, "winner": pairing["player_1"]} for pairing in pairings],
        circuit="c",
    )
    data_dir = deliver(tmp_path, match_results=rows)
    expected = reference_monthly_rows(
        run_duckdb_query(
            f"{duckdb_sql.CLEAN_MATCHES} ORDER BY seq", data_dir
        ).to_pylist()
    )
    parsed_df = features.parse_matches(read_matches(spark, data_dir))
    assert_same_rows(ratings.compute_monthly_ratings(parsed_df, block_size=6), expected)


def test_feature_table_joins_history_features_from_2006_onward(
    data_dir, matches, stored_table
):
    histories = [
        run_duckdb_query(sql, data_dir).to_pylist()
        for sql in (duckdb_sql.FORM_AND_STREAK, duckdb_sql.HEAD_TO_HEAD)
    ]
    form, head_to_head, elo = (
        index_by_key(rows, "match_id")
        for rows in (*histories, reference_ratings(matches)[0])
    )
    actual, expected = stored_table[1], []
    for match in matches:
        row = (
            match
            | form[match["match_id"]]
            | head_to_head[match["match_id"]]
            | elo[match["match_id"]]
        )
        row["indicators"] = [
            f"{name.title()}_{row[name]}"
            for name in ("court", "surface", "series")
            if row[name]
        ]
        row |= {
            "match_year": row["match_date"].year,
            "elo_diff": row["elo_1"] - row["elo_2"],
        }
        if row["match_year"] >= 2006:
            expected.append({name: row[name] for name in actual[0]})
    assert_same_rows(actual, expected)


def test_feature_table_supports_monthly_ratings(spark, data_dir, matches, stored_table):
    monthly_rows = defaultdict(list)
    for row in reference_monthly_rows(matches):
        monthly_rows[row["circuit"], row["player"]].append(row)

    def get_rating(player, day):
        prior_ratings = [
            row["rating_after"]
            for row in monthly_rows[player]
            if row["month_start"] < day.replace(day=1)
        ]
        return prior_ratings[-1] if prior_ratings else 1500.0

    elo = {
        match["match_id"]: [
            get_rating(key, match["match_date"]) for key in get_player_keys(match)
        ]
        for match in matches
    }
    overrides = {
        match_id: {"elo_1": a, "elo_2": b, "elo_diff": a - b}
        for match_id, (a, b) in elo.items()
    }
    expected = [row | overrides[row["match_id"]] for row in stored_table[1]]
    assert_same_rows(
        features.match_feature_table(spark, data_dir, rating_period="month"), expected
    )


def test_feature_table_from_csv_is_replaced_on_rerun(spark, tmp_path):
    header = "Date,Tournament,Series,Court,Surface,Round,Player_1,Player_2,Winner,Rank_1,Rank_2,Pts_1,Pts_2".split(
        ","
    )

    def build_table(surfaces):
        with open(tmp_path / "matches.csv", "w", newline="") as file:
            rows = [
                [
                    "2010-01-01",
                    'The "Open", too',
                    "",
                    "",
                    s,
                    "Final",
                    "A",
                    "B",
                    "A",
                    1,
                    2,
                    9,
                    -1,
                ]
                for s in surfaces
            ]
            csv.writer(file).writerows([header, *rows])
        df = features.match_feature_table(
            spark, str(tmp_path / "matches.csv"), str(tmp_path / "table")
        )
        return [
            (row.p1_streak, row.best_of, row.pts_diff, row.indicators)
            for row in df.sort("match_id").collect()
        ]

    assert build_table(["Clay"]) == [(0, 3, None, ["Surface_Clay"])]
    assert build_table(["Hard", "hard"]) == [
        (0, 3, None, ["Surface_Hard"]),
        (1, 3, None, ["Surface_hard"]),
    ]
    stored = run_duckdb_query(
        f"FROM '{tmp_path}/table/commit-*1/features/*/*.parquet' ORDER BY match_id",
        str(tmp_path),
    )
    assert stored["Surface_Hard"].to_pylist() == [1, 0]


def test_player_stream_preserves_state_across_restarts(
    spark, data_dir, matches, tmp_path
):
    early_ids = {
        match["match_id"]
        for match in matches
        if match["seq"] <= 8 or match["match_date"].year < 2009
    }
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "state"
    for is_early in (True, False):
        rows = [
            row
            for row in read_table_rows(data_dir, "match_results")
            if (row["match_id"] in early_ids) == is_early
        ]
        player_state_stream(
            spark,
            deliver(feed_dir, match_results=rows[::-1] + rows[:9]),
            str(output_dir),
        )

    (pre_match_ratings, elo), results_by_player, last_date = (
        reference_ratings(matches),
        defaultdict(str),
        {},
    )
    for match in matches:
        for player, won in zip(
            get_player_keys(match), (match["target"], not match["target"])
        ):
            results_by_player[player] += "LW"[won] if match["decided"] else ""
            last_date[player] = match["match_date"]
    expected = [
        {
            "circuit": key[0],
            "player": key[1],
            "n_decided": len(results),
            "elo": elo[key],
            "last_date": last_date[key],
        }
        | {
            "last5": results[-5:].count("W") / len(results[-5:]) if results else 0.5,
            "streak": len(results.split("L")[-1]),
        }
        for key, results in results_by_player.items()
    ]
    deliver(
        feed_dir,
        match_results=[
            EDGE_CASE_MATCHES[0],
            EDGE_CASE_MATCHES[17],
            {**EDGE_CASE_MATCHES[0], "match_id": -1},
        ],
    )
    assert_same_rows(
        player_state_stream(spark, str(feed_dir), str(output_dir)), expected
    )
    assert spark.read.parquet(f"{output_dir}/store/commit-*/quarantine").count() == 3
    pre_match_df = spark.read.parquet(f"{output_dir}/store/commit-*/before_matches")
    assert_same_rows(pre_match_df.select(*pre_match_ratings[0]), pre_match_ratings)
    form = run_duckdb_query(duckdb_sql.FORM_AND_STREAK, data_dir)
    assert_same_rows(pre_match_df.select(form.column_names), form.to_pylist())
