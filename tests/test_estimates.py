"""Test queries that have no SQL definition against brute-force results, error bounds or held-out days."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from studylake.functions.days import is_day
from studylake.models import answers, carts, courseware, ratings, segments
from studylake.plans.catalog_changes import SNAPSHOT_LOGS
from studylake.queries import models, quiz, traffic, video
from studylake.sources.logs import RawLogs
from studylake.sources.topics import LEARN_TOPIC, MESSAGE_SCHEMA, FolderTopics
from tests import brute_force, samples
from tests.comparison import run_reference_query, to_sorted_tuples


@pytest.fixture(params=["awkward", "sf0.01"])
def data(request, awkward, tables):
    return awkward if request.param == "awkward" else str(tables / request.param)


@pytest.fixture
def large(tables):
    return str(tables / "sf0.1")


def _group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _graded_answers(input_dir):
    return [
        a
        for a in run_reference_query("answer_clean", input_dir)
        if a["dn"] is not None and a["question_answer"] in (0, 1)
    ]


def test_catalog_changes_match_brute_force(spark, awkward):
    expected = []
    for log in SNAPSHOT_LOGS:
        records = RawLogs(spark, awkward).records(log).toArrow()
        valid_records = [
            record
            for record in records.to_pylist()
            if record["dn"] and is_day(record["dt"] or "")
        ]
        second_key = {"point_question": "questionid", "center_paper": "centerid"}.get(
            log
        )
        expected += brute_force.catalog_changes(
            log, valid_records, [records.column_names[0], second_key]
        )
    assert len(SNAPSHOT_LOGS) == 17
    assert Counter(
        to_sorted_tuples(quiz.catalog_change_feed(spark, awkward))
    ) == Counter(expected)


def test_device_groups_match_brute_force(spark, data):
    edges = [
        (("uid", row["uid"]), ("device", row["device_id"]))
        for row in run_reference_query("device_links", data)
    ]
    expected = []
    for component in brute_force.connected_components(edges):
        uids = [node_id for node_type, node_id in component if node_type == "uid"]
        expected += [
            (uid, min(uids), len(uids), len(component) - len(uids)) for uid in uids
        ]
    assert to_sorted_tuples(traffic.shared_device_groups(spark, data)) == sorted(
        expected
    )


def test_purchase_probabilities_match_brute_force(spark, data):
    transitions = [
        (view["page_id"], view["next_page_id"])
        for view in run_reference_query("page_views", data)
    ]
    expected = brute_force.reach_probabilities(
        [transition for transition in transitions if transition[0] != "0"], "3"
    )
    pages = traffic.page_purchase_chance(spark, data).collect()
    assert {page.page_id: page.num for page in pages} == Counter(
        page for page, _ in transitions
    )
    assert [page.chance for page in pages] == pytest.approx(
        [expected.get(page.page_id, 0) for page in pages], abs=1e-10
    )


def test_ratings_match_brute_force(spark, data):
    expected = brute_force.compute_ratings(
        _graded_answers(data), ratings.NUM_ITERATIONS
    )
    actual = to_sorted_tuples(models.skill_and_difficulty(spark, data))
    assert [row[:-1] for row in actual] == sorted(
        (*key, *stats[:-1]) for key, stats in expected.items()
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [expected[row[:3]][-1] for row in actual], rel=1e-10
    )


def test_frequent_ips_are_within_error_bounds(spark, data):
    view_counts = Counter(
        view["ip"] for view in run_reference_query("page_views", data) if view["ip"]
    )
    estimates = dict(traffic.busy_addresses_approx(spark, data).collect())
    assert {
        ip for ip, count in view_counts.items() if count >= 0.005 * view_counts.total()
    } <= set(estimates)
    assert all(view_counts[ip] >= 0.0025 * view_counts.total() for ip in estimates)
    assert estimates == pytest.approx(
        {ip: view_counts[ip] for ip in estimates},
        abs=max(1, 0.001 * view_counts.total()),
    )


def test_quantiles_are_within_rank_error_bounds(spark, data):
    scored = (
        a
        for a in run_reference_query("answer_clean", data)
        if a["dn"] is not None and a["score"] is not None
    )
    answers_by_paper = _group_rows(
        scored, lambda answer: (answer["dn"], answer["paperviewid"])
    )
    estimates = quiz.paper_quantiles_approx(spark, data).collect()
    assert {row[:2]: row.answers for row in estimates} == {
        paper: len(rows) for paper, rows in answers_by_paper.items()
    }
    for row in estimates:
        for column in row.__fields__[3:]:
            field, percentile = column.split("_p")
            values = sorted(answer[field] for answer in answers_by_paper[row[:2]])
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert (
                min(abs(rank - int(percentile) * row.answers / 100) for rank in ranks)
                <= 0.01 * row.answers + 1
            )


def test_active_learner_counts_are_exact_at_low_cardinality(spark, data):
    daily_plays = _group_rows(
        run_reference_query("plays", data),
        lambda play: (play["subjectid"], play["arrived_at"].date()),
    )

    def count_learners(subject, day, window_days):
        return len(
            {
                play["userid"]
                for lag in range(window_days)
                for play in daily_plays.get((subject, day - timedelta(lag)), [])
            }
        )

    expected = [
        (
            s,
            f"{day:%Y%m%d}",
            len(daily_plays[s, day]),
            count_learners(s, day, 1),
            count_learners(s, day, 7),
        )
        for s, day in daily_plays
    ]
    assert to_sorted_tuples(video.active_learners_approx(spark, data)) == sorted(
        expected
    )


def test_active_learner_counts_are_within_five_percent_at_high_cardinality(
    spark, tmp_path
):
    messages_df = spark.range(120_000).selectExpr(
        "0L AS msg_partition",
        "id AS msg_offset",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(int(id DIV 60000)) AS arrived_at",
        "to_json(named_struct('uid', id % 90000, 'ts', 0, 'te', 0)) AS payload",
    )
    messages_df.write.parquet(f"{tmp_path}/{LEARN_TOPIC}.parquet")
    estimates = to_sorted_tuples(
        video.active_learners_approx(spark, str(tmp_path)),
        "dt",
        "learners",
        "learners_7d",
    )
    assert [count for _, *counts in estimates for count in counts] == pytest.approx(
        [60_000, 60_000, 60_000, 90_000], rel=0.05
    )


def _assert_better_than_base_rate(
    scores_and_labels, train_labels, min_auc, metrics_table
):
    base_rate = sum(train_labels) / len(train_labels)
    auc = brute_force.area_under_curve(scores_and_labels)
    loss = brute_force.log_loss(scores_and_labels)
    assert auc >= min_auc
    assert loss < brute_force.log_loss(
        [(base_rate, label) for _, label in scores_and_labels]
    )
    assert to_sorted_tuples(metrics_table.read(), "cases", "auc", "log_loss")[
        0
    ] == pytest.approx((len(scores_and_labels), auc, loss), abs=1e-3)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_answer_model_beats_base_rate_on_holdout_day(spark, tables, scale, folder):
    model = answers.AnswerModel(folder)
    predictions = to_sorted_tuples(
        answers.predict_latest_day(RawLogs(spark, str(tables / scale)), model)
    )
    answers_by_day = _group_rows(
        _graded_answers(tables / scale), lambda answer: answer["dt"]
    )
    *train_days, holdout_day = sorted(set(answers_by_day) - {None, "00000000"})
    holdout = [
        ((a["dn"], a["userid"], a["questionid"]), a["question_answer"] == 1)
        for a in answers_by_day[holdout_day]
    ]
    assert [row[:3] for row in predictions] == sorted({key for key, _ in holdout})
    probabilities = {row[:3]: row[3] for row in predictions}
    train_labels = [
        answer["question_answer"]
        for day in train_days
        for answer in answers_by_day[day]
    ]
    _assert_better_than_base_rate(
        [(probabilities[key], label) for key, label in holdout],
        train_labels,
        0.65,
        model.quality,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cart_model_beats_base_rate_on_holdout_day(spark, tables, scale, folder):
    model = carts.CartModel(folder)
    predictions = to_sorted_tuples(
        carts.score_latest_day(RawLogs(spark, str(tables / scale)), model)
    )
    paid_orders = {
        (payment["orderid"], payment["dn"])
        for payment in run_reference_query("course_payments", tables / scale)
    }
    dated_carts = (
        cart
        for cart in run_reference_query("carts", tables / scale)
        if cart["dt"] not in (None, "00000000")
    )
    carts_by_order = _group_rows(
        dated_carts, lambda cart: (cart["orderid"], cart["dn"])
    )
    order_days = {
        order: min(cart["dt"] for cart in rows)
        for order, rows in carts_by_order.items()
        if None not in order
    }
    holdout_day = max(order_days.values())
    assert [row[:3] for row in predictions] == sorted(
        (*order, order in paid_orders)
        for order in order_days
        if order_days[order] == holdout_day
    )
    train_labels = [
        order in paid_orders for order in order_days if order_days[order] < holdout_day
    ]
    _assert_better_than_base_rate(
        [(row[3], row[2]) for row in predictions], train_labels, 0.62, model.quality
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predict(label):
        def make_lines(day, records):
            return [
                ("2024-03-01", record | {"dt": day, "dn": "campus"})
                for record in records
            ]

        train = [
            {"userid": n % 3, "questionid": n % 2, "question_answer": int(n % 3 > 0)}
            for n in range(12)
        ]
        holdout = [
            {
                "userid": n,
                "questionid": n,
                "question_answer": label,
                "score": 90 * label,
            }
            for n in range(4)
        ]
        logs = {
            "answer": make_lines("20240228", train) + make_lines("20240229", holdout),
            "cart": make_lines(
                "20240228",
                [{"orderid": n, "discount": n, "sellmoney": 20} for n in range(8)],
            )
            + make_lines(
                "20240229",
                [
                    {"orderid": "bare"},
                    {"orderid": "free", "discount": 5, "sellmoney": 0},
                ],
            ),
            "course_pay": make_lines(
                "20240229",
                [{"orderid": order} for order in [5, 6, 7] + ["bare", "free"] * label],
            ),
        }
        input_dir = samples.write_input(tmp_path / str(label), logs)
        rows = to_sorted_tuples(
            models.answer_correct_model(spark, input_dir)
        ) + to_sorted_tuples(models.cart_payment_model(spark, input_dir))
        return [row[-1] for row in rows]

    probabilities = predict(0)
    assert len(probabilities) == 6
    assert all(0 < probability < 1 for probability in probabilities)
    assert predict(1) == pytest.approx(probabilities)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, tables, scale):
    def compute_features(plays):
        videos = {(p["cwareid"], p["videoid"]) for p in plays}
        days = {p["arrived_at"].date() for p in plays}
        return len(plays), len(videos), len(days), sum(p["seconds"] for p in plays)

    plays_by_learner = _group_rows(
        run_reference_query("plays", tables / scale), lambda play: play["userid"]
    )
    rows = to_sorted_tuples(models.learner_segments(spark, str(tables / scale)))
    assert [row[:-1] for row in rows] == sorted(
        (uid, *compute_features(plays)) for uid, plays in plays_by_learner.items()
    )
    log_features = np.log1p([row[1:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(segments.NUM_SEGMENTS))
    centroids = np.array(
        [
            scaled_features[labels == segment].mean(axis=0)
            for segment in range(segments.NUM_SEGMENTS)
        ]
    )
    assert (
        np.mean(
            ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == labels
        )
        >= 0.95
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize(
    ("lengths", "expected"), [([9, 9], [0, 0]), ([9, 500, 9], [0, 1, 0])]
)
def test_learners_with_identical_features_share_a_segment(
    spark, folder, lengths, expected
):
    plays = samples.make_sequential_messages(
        [
            samples.make_play_event(0, length, uid=uid)
            for uid, length in enumerate(lengths)
        ]
        + ["oops"]
    )
    segments_df = segments.segment_learners(
        spark.createDataFrame(plays, MESSAGE_SCHEMA), segments.SegmentModel(folder)
    )
    assert to_sorted_tuples(segments_df, "uid", "segment") == list(enumerate(expected))


def _recommendations(spark, input_dir, model):
    """Validate and return each learner's recommendations, with the courseware played before and on the latest day."""
    plays = run_reference_query("plays", input_dir)
    holdout_day = max(play["arrived_at"].date() for play in plays)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for play in plays:
        (holdout if play["arrived_at"].date() == holdout_day else train)[
            play["userid"]
        ].add(play["cwareid"])
    rows = to_sorted_tuples(
        courseware.recommend_before_latest_day(
            FolderTopics(spark, input_dir).read(LEARN_TOPIC), model
        )
    )
    candidates = set().union(*train.values())
    rows_by_learner = _group_rows(rows, lambda row: row[0])
    recommended = {
        uid: {cwareid for *_, cwareid in rows_by_learner[uid]} for uid in train
    }
    assert set(rows_by_learner) == set(train)
    for uid, played in train.items():
        assert recommended[uid] <= candidates - played
        assert len(recommended[uid]) == min(
            courseware.NUM_RECOMMENDATIONS, len(candidates - played)
        )
        assert [rank for _, rank, _ in rows_by_learner[uid]] == list(
            range(1, len(recommended[uid]) + 1)
        )
    return recommended, train, holdout


def test_recommends_fewer_items_when_few_are_unseen(spark, awkward, folder):
    recommended, _, _ = _recommendations(
        spark, awkward, courseware.CoursewareModel(folder)
    )
    assert any(
        0 < len(items) < courseware.NUM_RECOMMENDATIONS
        for items in recommended.values()
    )


def test_recommendations_beat_popularity_baseline(spark, large, folder):
    model = courseware.CoursewareModel(folder)
    recommended, train, holdout = _recommendations(spark, large, model)
    learner_counts = Counter(cwareid for played in train.values() for cwareid in played)
    popular = sorted(
        learner_counts, key=lambda cwareid: (-learner_counts[cwareid], cwareid)
    )
    eval_uids = [
        uid for uid in train if holdout[uid].intersection(popular) - train[uid]
    ]
    hits = sum(bool(recommended[uid] & holdout[uid]) for uid in eval_uids)
    baseline_hits = sum(
        bool(holdout[uid].intersection([c for c in popular if c not in train[uid]][:5]))
        for uid in eval_uids
    )
    assert hits >= 1.5 * baseline_hits > 0
    assert to_sorted_tuples(model.quality.read(), "learners", "hits") == [
        (len(eval_uids), hits)
    ]
