"""Model tests using held-out data, brute-force reference results and synthetic patterns."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from crewtally import Sources
from crewtally.models import forecast, pace, predictions, segments, suspects
from crewtally.operators.worker_days import worker_day_bonus
from crewtally.queries import modelling
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_tuples
from tests.samples import at, aug, shift, ticket


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


@pytest.mark.parametrize(
    ("query", "min_area", "held_out"),
    [
        (
            modelling.sla_breach_model,
            0.70,
            """SELECT service_id, opened_at, (completed_at >= opened_at + INTERVAL 90 MINUTE)::INT
               FROM services WHERE opened_at BETWEEN '2025-08-16' AND completed_at""",
        ),
        (
            modelling.swap_likelihood_model,
            0.75,
            """SELECT service_id, opened_at, service_type, swap_done FROM services
               WHERE opened_at >= '2025-08-16' AND service_group = 1 AND status IN (3, 4, 5)
                 AND swap_done IN (0, 1)""",
        ),
        (
            modelling.attendance_risk_model,
            0.65,
            """SELECT worker_id, shift_date, max(if(
                   login_status IN ('Falta', 'Atrasado') OR logout_status = 'Antecipado', 1, 0))
               FROM shifts WHERE shift_date >= '2025-08-16' AND day_type = 'Trabalho'
                 AND worker_id IS NOT NULL GROUP BY ALL""",
        ),
    ],
    ids=["service level", "swaps", "attendance"],
)
def test_classifiers_meet_auc_and_calibration_thresholds_on_held_out_data(
    spark, sample_dir, query, min_area, held_out
):
    rows = query(spark, sample_dir).collect()
    with connect_duckdb(sample_dir) as connection:
        assert_same_rows(
            [row[:-1] for row in rows], connection.sql(held_out).fetchall()
        )
    labels, scores = (pd.Series([row[column] for row in rows]) for column in (-2, -1))
    assert scores.between(0, 1).all()
    assert area_under_roc(labels, scores) >= min_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_travel_time_model_beats_median_baseline_on_held_out_data(spark, sample_dir):
    scored = modelling.travel_time_model(spark, sample_dir).toArrow().to_pandas()
    with connect_duckdb(sample_dir) as connection:
        [(median,)] = connection.sql(
            "SELECT median(date_sub('minute', dispatched_at, arrived_at)) FROM services "
            "WHERE dispatched_at <= arrived_at AND arrived_at < '2025-08-16'"
        ).fetchall()
    assert (scored.predicted_min >= 0).all()
    mae = (scored.travel_min - scored.predicted_min).abs().mean()
    assert mae <= 0.9 * (scored.travel_min - median).abs().mean()


def test_saved_model_scores_unseen_and_null_values_without_data_leakage(
    spark, table, warehouse
):
    training = [
        ticket(n, day=1, service_type=n % 2, swap_done=n % 2) for n in range(200)
    ]
    inverted_holdout = [
        ticket(n, service_type=n % 2, swap_done=1 - n % 2) for n in range(900)
    ]
    predictions.backtest_swaps(
        table("services", *training, *inverted_holdout), aug(16), warehouse
    )

    new_tickets = [
        ticket(0, service_type=0),
        ticket(1, service_type=1),
        ticket(2, service_type=77),
    ]
    model = predictions.swap_model(spark, warehouse)
    scores = dict(
        collect_sorted_tuples(
            model.score(table("services", *new_tickets, {"service_id": 3}), "p"),
            "service_id",
            "p",
        )
    )
    assert scores[0] < 0.05 and scores[1] > 0.95
    assert scores[2] == scores[3] == pytest.approx(0.5)


def test_model_requires_training_but_accepts_empty_training_data(
    spark, table, warehouse
):
    services = table("services", ticket(1))
    with pytest.raises(FileNotFoundError):
        predictions.sla_breach_model(spark, warehouse).score(services, "p")
    scored = predictions.backtest_sla_breaches(services, aug(16), warehouse)
    assert collect_sorted_tuples(scored, "breach_probability") == [(0.5,)]


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, data_dir):
    services = Sources.in_folder(spark, data_dir / "sf0.1").services
    rows = modelling.branch_demand_forecast(spark, str(data_dir / "sf0.1")).collect()
    assert len(rows) == 7 * len({row.branch for row in rows})
    assert sum(abs(row.forecast_tickets - row.actual_tickets) for row in rows) < sum(
        abs(row.last_week_tickets - row.actual_tickets) for row in rows
    )
    history_only_forecast = forecast.forecast_branch_demand(
        services.where("opened_at < '2025-08-25'"), aug(25)
    )
    assert_same_rows(
        collect_sorted_tuples(history_only_forecast.drop("actual_tickets")),
        [(*r[:2], *r[3:]) for r in rows],
    )


def test_constant_weekly_pattern_is_forecast_exactly(table):
    mondays = [ticket(10 * day + n, day=day) for day in (4, 11, 18) for n in (0, 1, 1)]
    this_week = [
        ticket(1, day=26),
        ticket(2, day=26, branch="New"),
        ticket(None, day=26),
    ]
    forecast_df = forecast.forecast_branch_demand(
        table("services", *mondays, *this_week), aug(25)
    )
    assert_same_rows(
        forecast_df.collect(),
        [("North", aug(25), 0, 2, 2.0), ("North", aug(26), 1, 0, 0.0)]
        + [("North", aug(day), 0, 0, 0.0) for day in range(27, 32)],
    )


@pytest.mark.parametrize("type_count", [4, 1_100])
def test_pace_matches_dense_ridge_regression(table, many_partitions, type_count):
    rng = random.Random(2)
    visits = [(w, (w + rng.randrange(2)) % 4, rng.randrange(90)) for w in range(6)] * 9
    visits += [
        (rng.randrange(6), n % type_count, rng.randrange(30)) for n in range(1_500)
    ]
    base_time = at(20, "11:30:30")
    services = table(
        "services",
        *(
            ticket(
                1,
                worker_id=w,
                service_type=t,
                completed_at=base_time + timedelta(minutes=m),
            )
            for w, t, m in visits
        ),
        ticket(2, service_type=None),
        ticket(3, completed_at=at(20, "11:00")),
    )
    workers, types, minutes = np.array(visits).T
    design = np.hstack([np.eye(6)[workers], np.eye(type_count)[types]])
    y_centred = np.log1p(minutes) - np.log1p(minutes).mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(6 + type_count), design.T @ y_centred
    )
    expected = [
        (
            w,
            int((workers == w).sum()),
            np.exp(y_centred[workers == w].mean()),
            np.exp(effects[w]),
        )
        for w in range(6)
    ]
    actual = pace.worker_adjusted_pace(services)
    assert_same_rows(actual.collect(), expected)


def test_clusters_are_compact_and_workers_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    workers = modelling.worker_segments(spark, sample_dir).toArrow().to_pandas()
    features = workers.drop(columns=["worker_id", "segment"])
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(workers.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[workers.index, workers.segment].sum() <= (scaled.values**2).sum() / 2
    )
    assert (distances.argmin(axis=1) == workers.segment).mean() >= 0.95


def test_profiling_and_clustering_handle_a_single_worker(table):
    services = table(
        "services",
        ticket(1, vehicle="CARRO", swap_done=None),
        ticket(2, service_group=2, status=4),
        *[ticket(3, day=21, vehicle=None, swap_done=1)] * 2,
        ticket(4, status=1),
        ticket(5, worker_id=9),
    )
    profiles = segments.build_worker_profiles(
        services, table("excluded_workers", {"worker_id": 9})
    )
    assert collect_sorted_tuples(segments.worker_segments(profiles)) == [
        (1, 2.0, 0.25, 0.25, 0.25, 0.5, 0)
    ]


def test_worker_reaching_targets_with_quick_cancellations_ranks_first(table):
    rng, tickets, shifts = random.Random(4), [], []
    for worker in range(30):
        for day in range(1, 21):
            shifts.append(shift(day, worker_id=worker))
            ticket_overrides = [{}] * rng.randint(3, 9)
            if worker == 17:
                quick_cancel = {
                    "service_group": 2,
                    "status": 4,
                    "completed_at": at(day, "11:05"),
                }
                ticket_overrides = [{}] * 4 + [quick_cancel]
            for overrides in ticket_overrides:
                tickets.append(
                    ticket(
                        len(tickets),
                        day,
                        worker_id=worker,
                        vehicle="CARRO",
                        **overrides,
                    )
                )
    services = table("services", *tickets)
    bonus = worker_day_bonus(
        services, table("shifts", *shifts), table("excluded_workers")
    )
    ranking = suspects.rank_gaming_suspects(bonus, services, table("telemetry"))
    first, second, *others = ranking.collect()
    assert (first.worker_id, first.quick_cancel_rate, first.padded_target_rate) == (
        17,
        0.2,
        1.0,
    )
    assert first.score > 3 * second.score
    assert [row["rank"] for row in others] == list(range(3, 31))


def test_hit_rates_count_each_conclusively_reviewed_worker_once(spark, table):
    findings = [(1, "CONFIRMED"), (1, "confirmed"), (2, "cleared"), (2, "confirmed")]
    findings += [
        (3, "cleared"),
        (4, "confirmed"),
        (5, "inconclusive"),
        (6, None),
        (None, None),
    ]
    reviews = table(
        "conduct_reviews", *({"worker_id": w, "finding": f} for w, f in findings)
    )
    ranking = spark.range(1, 7).selectExpr("id AS rank", "id AS worker_id")
    assert_same_rows(
        suspects.compute_suspect_hit_rates(ranking, reviews, bands=3).collect(),
        [
            (1, 2, 2, 2, 1.0, 4 / 3, 2 / 3),
            (2, 2, 2, 1, 0.5, 2 / 3, 1.0),
            (3, 2, 0, 0, None, None, 1.0),
        ],
    )


def test_top_suspect_band_has_lift_above_two(spark, data_dir):
    assert modelling.suspect_hit_rates(spark, str(data_dir / "sf0.1")).first().lift > 2
