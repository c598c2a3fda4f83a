"""Edge-case tests for the report logic, with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from shoptrail.analyses import (
    categories,
    conversion,
    navigation,
    products,
    purchases,
    sessions,
    traffic,
    user_rankings,
)
from shoptrail.cohort import Cohort
from shoptrail.period import Period
from shoptrail.sources.schemas import (
    ACTIVITY_LOG,
    CITIES,
    PRODUCTS,
    REGISTRATIONS,
    USERS,
)
from tests.support import (
    make_action,
    create_actions_df,
    at,
    create_df,
    path,
    collect_sorted_rows,
)

SEPTEMBER = Period.parse("2016-09-01", "2016-09-30")
OCTOBER = Period.parse("2016-10-01", "2016-10-31")


@pytest.fixture
def users(spark):
    return create_df(
        spark, USERS, [(1, "ann", None, 30, "cook", "Aa", "female"), {"user_id": 2}]
    )


def test_bucket_boundaries(spark):
    seconds = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    lengths_df = spark.createDataFrame(
        zip(seconds, seconds), "visit_length long, step_length long"
    )
    assert collect_sorted_rows(sessions.bucket_counts(lengths_df)) == [
        (18, *[2] * 8, 1, *[2] * 5, 7)
    ]


def test_rollup_deduplicates_exact_values_and_sorts_by_native_type(spark):
    rows = [
        make_action("s", n, click_category_id=c)
        for n, c in enumerate([11, 1, 0, 1, 2, None])
    ]
    rows += [
        make_action("s", 9, user_id=0, search_keyword=k) for k in ("kw11", "kw1", "")
    ]
    assert collect_sorted_rows(sessions.rollup(create_actions_df(spark, rows))) == [
        ("s", 0, at(0), at(9), 9, 9, "kw1,kw11", "0,1,2,11")
    ]


@pytest.mark.parametrize(
    ("cohort", "expected"),
    [
        (Cohort(), ["blank", "full"]),
        (Cohort(start_age=40), ["blank", "full"]),
        (Cohort(start_age=30, end_age=30), ["full"]),
        (Cohort(keywords=("kw11",), category_ids=("0",)), ["full"]),
        (Cohort(keywords=("kw1", "")), []),
        (Cohort(category_ids=("00",)), []),
        (Cohort(cities=("Aa", "Bb"), professionals=("cook",), sex="female"), ["full"]),
        (Cohort(sex="Female"), []),
    ],
)
def test_cohort_filters(spark, users, cohort, expected):
    rows = [
        make_action("full", search_keyword="kw11"),
        make_action("full", 1, click_category_id=0),
    ]
    rows += [
        make_action("blank", user_id=2, search_keyword=""),
        make_action("unknown", user_id=3),
    ]
    cohort_df = sessions.select_cohort(create_actions_df(spark, rows), users, cohort)
    assert [row[0] for row in collect_sorted_rows(cohort_df)] == expected


def test_empty_cohort_has_zero_count_and_null_ratios(spark, users):
    actions_df = create_actions_df(spark, [make_action("s", click_category_id=1)])
    empty_cohort_df = sessions.select_cohort(actions_df, users, Cohort(sex="none"))
    assert collect_sorted_rows(sessions.session_statistics(empty_cohort_df)) == [
        (0, *[None] * 15)
    ]
    assert sessions.stratified_sample(empty_cohort_df).isEmpty()
    assert categories.top_categories(
        categories.cohort_activity(actions_df, empty_cohort_df)
    ).isEmpty()


def test_order_only_categories_are_ranked_but_have_no_top_sessions(spark):
    actions_df = create_actions_df(
        spark, [make_action("s", order_category_ids="5,5,6")]
    )
    activity_df = categories.category_counts(actions_df, ["session_id"])
    assert collect_sorted_rows(categories.top_categories(activity_df)) == [
        (1, 5, 0, 2, 0),
        (2, 6, 0, 1, 0),
    ]
    assert categories.top_sessions(activity_df).isEmpty()


def test_top_session_in_two_categories_does_not_duplicate_actions(spark):
    actions_df = create_actions_df(
        spark, [make_action("s", click_category_id=c) for c in (1, 2, None)]
    )
    top_sessions_df = categories.top_sessions(
        categories.category_counts(actions_df, ["session_id"])
    )
    assert top_sessions_df.count() == 2
    assert (
        sessions.filter_actions_broadcast(
            actions_df, top_sessions_df, at_most=2
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    ("paths", "flow", "expected"),
    [
        ([(1, 2, 3), (2, 3), (1, 9, 2)], (1, 2, 3), [(1, 0.5), (2, 2.0)]),
        ([(1, 2)], (1, 1), [(0, 0.0)]),
        ([(1, 2)], (1, 2, 3, 4), [(1, 1.0), (0, 0.0), (0, None)]),
        ([(1, 2, 1, 2)], (1, 2, 1, 2), [(2, 1.0), (1, 0.5), (2, 2.0)]),
        ([(1, None, 2)], (1, 2), [(0, 0.0)]),
        ([], (1, 2), [(0, None)]),
    ],
)
def test_conversion_counts_adjacent_pages(spark, paths, flow, expected):
    rows = [row for i, pages in enumerate(paths) for row in path(f"s{i}", *pages)]
    steps_df = conversion.page_conversion(create_actions_df(spark, rows), flow)
    assert [
        row[1:] for row in collect_sorted_rows(steps_df, "step", "transitions", "rate")
    ] == expected


def test_funnel_allows_intermediate_pages_but_requires_first_step(spark):
    rows = path("a", 2, 1, 9, 2, 1) + path("b", 2, 1) + path("c", 2)
    assert collect_sorted_rows(
        navigation.ordered_funnel(create_actions_df(spark, rows), (1, 2, 1, 7))
    ) == [
        (1, 1, 2, None, 0.0),
        (2, 2, 1, 0.5, 2.0),
        (3, 1, 1, 1.0, 3.0),
        (4, 7, 0, 0.0, None),
    ]


def test_top_products_excludes_unknown_products_and_breaks_ties_by_lowest_id(spark):
    clicks = [
        make_action(None, city_id=1, click_product_id=p) for p in (9, 9, 4, 3, 2, 1)
    ]
    counts_df = products.area_click_counts(
        products.product_clicks(create_actions_df(spark, clicks)),
        create_df(spark, CITIES, [(1, "Aa", None)]),
    )
    product_info = [
        '{"product_status": 0}',
        '{"product_status": 1}',
        '{"product_sta',
        None,
    ]
    products_df = create_df(
        spark, PRODUCTS, [(p, "item", info) for p, info in enumerate(product_info, 1)]
    )
    assert collect_sorted_rows(products.top_products(counts_df, products_df)) == [
        (None, "D Level", p, p, 1, "1:Aa", "item", "Self" if p == 1 else "Third Party")
        for p in (1, 2, 3)
    ]


def visits(spark, *timestamps: str):
    return create_df(
        spark, ACTIVITY_LOG, [(1, 1, timestamp, 0, None) for timestamp in timestamps]
    )


def test_period_includes_entire_end_date(spark):
    log_df = visits(
        spark, "2016-09-30 23:59:59", "2016-10-31 23:59:59", "2016-11-01 0:00:00"
    )
    registrations_df = create_df(spark, REGISTRATIONS, [(1, "ann", None)])
    assert collect_sorted_rows(
        user_rankings.by_visits(log_df, registrations_df, OCTOBER)
    ) == [(1, 1, "ann", 1)]


def test_first_week_ends_at_seventh_midnight_after_registration(spark):
    timestamps = ["2016-10-31 17:59:59", "2016-10-31 18:00:00"]
    timestamps += ["2016-11-06 23:59:59", "2016-11-07 0:00:00"]
    registrations_df = create_df(
        spark, REGISTRATIONS, [(1, "ann", "2016-10-31 18:00:00")]
    )
    first_week_df = user_rankings.filter_first_days(
        visits(spark, *timestamps), registrations_df, OCTOBER
    )
    assert [
        str(row[0]) for row in collect_sorted_rows(first_week_df, "action_time")
    ] == timestamps[1:3]


def test_growth_can_be_negative_and_is_zero_for_identical_periods(spark):
    log_df = visits(spark, "2016-09-05 1:00:00", "2016-09-06 1:00:00")
    assert collect_sorted_rows(
        user_rankings.by_visit_growth(log_df, SEPTEMBER, OCTOBER)
    ) == [(1, 1, -2)]
    assert collect_sorted_rows(
        user_rankings.by_visit_growth(log_df, SEPTEMBER, SEPTEMBER)
    ) == [(1, 1, 0)]


def test_gap_of_exactly_thirty_minutes_does_not_split_visit(spark):
    rows = [
        make_action("a", 0),
        make_action(None, 1800),
        make_action("b", 3600),
        make_action("b", 5401),
    ]
    assert collect_sorted_rows(
        traffic.sessionize_by_inactivity(create_actions_df(spark, rows))
    ) == [
        (1, 1, at(0), at(3600), 3, 2),
        (1, 2, at(5401), at(5401), 1, 1),
    ]


def test_peak_concurrency_treats_session_end_as_inclusive(spark):
    rows = [
        make_action("a", -7200),
        make_action("a", 10),
        make_action("b", 10),
        make_action("c", 11),
    ]
    peaks = collect_sorted_rows(
        traffic.peak_concurrency(create_actions_df(spark, rows))
    )
    assert peaks == [(at(-7200), 1, 1, at(-7200)), (at(0), 2, 2, at(10))]


def test_detects_burst_across_hour_boundary(spark):
    rows = [
        make_action("in", -30),
        make_action("in", 29),
        make_action("out", -30),
        make_action("out", 30),
    ] * 15
    actual = collect_sorted_rows(
        traffic.high_rate_sessions(create_actions_df(spark, rows))
    )
    assert actual == [("in", 1, 30, 0, 30, at(29))]


def test_run_date_defaults_to_current_date(spark):
    today_action = make_action(
        "s", page_id=1, action_date=datetime.now(UTC).date().isoformat()
    )
    (row,) = collect_sorted_rows(
        traffic.compare_with_yesterday(
            create_actions_df(spark, [today_action, *path("old", 1)])
        )
    )
    assert row[1] + row[2] == 1


def test_payment_settles_order_only_within_24_hours(spark):
    rows = [make_action("a", 0, order_product_ids="1,2,3,4", pay_product_ids="4")]
    payment_delays = {"1": 86_400, "2": 86_401, "3": -1}
    rows += [
        make_action("b", delay, pay_product_ids=product)
        for product, delay in payment_delays.items()
    ]
    unpaid = collect_sorted_rows(
        purchases.unpaid_orders(create_actions_df(spark, rows))
    )
    assert unpaid == [(1, 2, at(0), at(86_401)), (1, 3, at(0), None)]
