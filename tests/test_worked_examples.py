"""Tests for report boundary conditions and ties, using small datasets with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from shoptrail.plans.catalog import discover_reports
from tests.support import make_action, at, path, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_report(name: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            discover_reports()[name](spark, write_tables(tmp_path, tables))
        )

    return run_report


def day(day_offset: int) -> date:
    """Return the date `day_offset` days after Monday, 2016-10-03."""
    return date(2016, 10, 3) + timedelta(day_offset)


def entry(
    user_id: int | None,
    day_offset: int,
    amount: float | None = None,
    clock: str = "12:00:00",
):
    """Build an activity log row: a purchase if `amount` is given, otherwise a visit."""
    return 1, user_id, f"{day(day_offset)} {clock}", int(amount is not None), amount


@pytest.mark.parametrize("by", ["age", "home_city", "category", "sex"])
def test_session_filters_return_complete_sessions_across_all_dates(run, by):
    profile = {"user_id": 1, "age": 50, "city": "Figlipe", "sex": "female"}
    dates = ("2015-01-01", "2016-10-18", None)
    actions = [
        make_action("s", n, click_category_id=7, action_date=d)
        for n, d in enumerate(dates)
    ]
    result = run(f"sessions_by_{by}", user_visit_action=actions, user_info=[profile])
    assert result == [("s", 1, at(0), at(2), 2, 3)]


def test_search_attribution(run):
    actions = [
        make_action("s", 0, click_category_id=1),
        make_action("s", 1, search_keyword="tea", click_category_id=1),
        make_action("s", 1, search_keyword="Tea"),
        make_action(
            "s", 2, search_keyword="", order_category_ids="", pay_category_ids="1"
        ),
        make_action("s", 3, search_keyword="tea", pay_category_ids="1"),
        make_action("t", 4, order_category_ids="1"),
    ]
    result = run("search_attribution", user_visit_action=actions)
    assert result == [("Tea", 1, 1, 1, 1, 1), ("tea", 2, 1, 0, 0, 1)]


def test_page_engagement(run):
    views_with_1_to_10s_dwell = [
        make_action("s", n * (n + 1) // 2, page_id=1) for n in range(11)
    ]
    actions = [
        *views_with_1_to_10s_dwell,
        *path("t", 2),
        make_action("u", page_id=2),
        make_action("u"),
    ]
    result = run("page_engagement", user_visit_action=actions)
    assert result == [(1, 11, 1, 1, 0, 5, 9), (2, 2, 1, 2, 1, None, None)]


def test_paths_to_order(run):
    order = {"order_category_ids": "1"}
    payment = {"pay_category_ids": "1"}
    actions = [*path("s", 9, 1, 1, None, 3, 8), make_action("s", 4, page_id=2)]
    actions += [make_action("s", 5, **order, **payment), make_action("s", 9, **order)]
    actions += [
        make_action("t", 0, **payment),
        make_action("t", 1, page_id=4, **order),
        *path("u", 1, 2),
    ]
    assert run("paths_to_order", user_visit_action=actions) == [
        ("", 1, 0),
        ("1,1,2,3", 1, 1),
    ]


def test_page_transition_matrix(run):
    actions = [
        *path("s", 1, 2, 1, 2, None, 3),
        *path("t", 1, 1),
        make_action("t", 1, page_id=2),
    ]
    assert run("page_transition_matrix", user_visit_action=actions) == [
        (1, 1, 1, 1, 0.25, 1.0),
        (1, 2, 3, 2, 0.75, 2 / 3),
        (2, 1, 1, 1, 1.0, 1.0),
    ]


def test_rolling_active_users(run):
    log = [
        entry(1, 0),
        entry(1, 0),
        entry(2, 6),
        entry(2, 7),
        entry(3, 29),
        entry(3, 30),
    ]
    assert run("rolling_active_users", user_action_log=[*log, entry(None, 1)]) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 1, 2, 0),
        (day(29), 1, 1, 3, 1),
        (day(30), 1, 1, 2, 0),
    ]


def test_user_activity_streaks(run):
    log = [*(entry(1, day_offset) for day_offset in (0, 2, 3, 3, 7, 8)), entry(2, 5)]
    result = run("user_activity_streaks", user_action_log=log)
    assert result == [(1, 5, 2, day(2), 3), (2, 1, 1, day(5), 0)]


def test_registration_cohort_retention(run):
    users = [
        (user_id, "", f"{day(day_offset)} 12:00:00")
        for user_id, day_offset in ((1, 6), (2, 0), (3, 7))
    ]
    log = [
        entry(1, 6, 9.0, "11:59:59"),
        entry(1, 6, 0.125),
        entry(1, 12, -1.0),
        entry(1, 13, 1e12),
    ]
    result = run(
        "registration_cohort_retention", user_action_log=log, user_base_info=users
    )
    assert result == [(day(0), 0, 2, 1, 0.5, -0.87), (day(0), 1, 2, 1, 0.5, 0.0)]


def test_action_quality_report(run):
    actions = [make_action("", user_id=None)] * 3 + [
        make_action("s", user_id=2, city_id=5, action_time=None)
    ]
    actions += [
        make_action("s", -43_201, action_date="2016-10-18"),
        make_action("s", -43_200),
    ]
    actions += [make_action(None, action_date="2016-02-30", click_product_id=0)]
    assert run(
        "action_quality_report", user_visit_action=actions, user_info=[(1,)]
    ) == [
        (None, 1, 0, 1, 0, 0, 0, 0, 1, 0),
        (date(2016, 10, 18), 6, 2, 3, 1, 1, 3, 1, 0, 1),
    ]


def test_session_stats_by_segment(run):
    users = [
        {"user_id": 1, "age": 19, "sex": "male"},
        {"user_id": 2, "age": -1, "sex": "male"},
    ]
    actions = [
        make_action("s", 0),
        make_action("s", 9, user_id=2, pay_category_ids=""),
        make_action("t"),
    ]
    actions += [
        make_action("u", user_id=2),
        make_action("v", user_id=0),
        make_action("v"),
    ]
    result = run("session_stats_by_segment", user_visit_action=actions, user_info=users)
    user1_stats = (2, 1, 1, 4.5, 1.5)
    user2_stats = (1, 1, 0, 0.0, 1.0)
    overall_stats = (3, 2, 1, 3.0, 4 / 3)
    assert result[:2] == [
        (0, "male", -10, None, *user2_stats),
        (0, "male", 10, None, *user1_stats),
    ]
    assert result[-1] == (7, None, None, None, *overall_stats)
    assert [row[0] for row in result] == [0, 0, 1, 1, 2, 3, 4, 4, 5, 5, 6, 7]


def test_area_seller_share(run):
    result = run(
        "area_seller_share",
        user_visit_action=[
            make_action(
                None,
                city_id=1,
                action_time=None,
                order_product_ids="1,2,2,2,2,2,2,2,9,x",
            ),
            make_action("s", city_id=2, click_product_id=1),
            make_action("s", city_id=3, click_product_id=1),
        ],
        city_info=[(1, "Aa", "West South"), (2, "Bb", "china east")],
        product_info=[(1, "cup", '{"product_status": "0"}'), (2, "pot", None)],
    )
    assert result == [
        ("C Level", "order", "Self", 1, 1, 0.13),
        ("C Level", "order", "Third Party", 7, 1, 0.88),
        ("D Level", "click", "Self", 1, 1, 1.0),
    ]


def test_area_product_growth(run):
    clicks = [(1, "10-14 23:59:59"), (2, "10-01 0:00:00"), (3, "10-15 0:00:00")]
    clicks += [(4, "10-28 23:59:59"), (4, "10-29 0:00:00"), (3, "09-30 23:59:59")]
    result = run(
        "area_product_growth",
        user_visit_action=[
            make_action(
                None,
                city_id=city_id,
                click_product_id=product_id,
                action_time=f"2016-{time}",
            )
            for product_id, time in [*clicks, (0, "10-20 0:00:00")]
            for city_id in (1, 2)
        ],
        city_info=[(1, "Aa", "North"), (2, "Bb", None)],
        product_info=[(product_id, f"p{product_id}") for product_id in (1, 2, 3, 4)],
    )
    expected_ranking = [
        (1, 3, "p3", 0, 1, 1),
        (2, 4, "p4", 0, 1, 1),
        (3, 1, "p1", 1, 0, -1),
    ]
    assert result == [("North", *row) for row in expected_ranking]


def test_user_behavior_profile(run):
    actions = [make_action("s", 0, click_category_id=10, search_keyword="")]
    actions += [
        make_action(
            "t", 5, click_category_id=9, search_keyword="tea", pay_category_ids=""
        )
    ]
    result = run(
        "user_behavior_profile",
        user_info=[(1,), (2,)],
        user_visit_action=[
            *actions,
            make_action("", 9, click_category_id=10),
            make_action("u", user_id=3),
        ],
        user_action_log=[(1, 1, None, 1, 2.5), (2, 1, None, 0, 4.0)],
    )
    assert result == [
        (1, 2, 1, 2, 0, 1, 9, at(5), 2.5),
        (2, 0, 0, 0, 0, 0, None, None, 0.0),
    ]


@pytest.mark.parametrize(("baskets", "is_frequent"), [(1500, True), (1501, False)])
def test_frequent_category_sets(run, baskets, is_frequent):
    category_id_lists = [
        "10,9",
        "9,10,10",
        "9,x,10",
        "5",
        "5",
        "",
        *["1"] * (baskets - 5),
    ]
    actions = [make_action(None, order_category_ids=ids) for ids in category_id_lists]
    min_support_itemsets = [
        (ids, size, 3, 0.002) for ids, size in (("10", 1), ("9", 1), ("9,10", 2))
    ]
    expected = [
        ("1", 1, baskets - 5, (baskets - 5) / baskets),
        *min_support_itemsets * is_frequent,
    ]
    assert run("frequent_category_sets", user_visit_action=actions) == expected


def test_time_gaps(run):
    log = [
        entry(1, 0, clock=clock)
        for clock in ("8:59:59", "09:00:00", "10:00:00", "24:00:00")
    ]
    users = [(1, "ann", f"{day(0)} 9:00:00")]
    result = run("time_gaps", user_action_log=[*log, entry(2, 0)], user_base_info=users)
    assert [row[3] for row in result] == [datetime(2016, 10, 3, 9)] * 4 + [None]
    expected_gaps = [(-1, True, False), (0, False, False), (3600, False, True)]
    assert [row[4:] for row in result] == [(None,) * 3, *expected_gaps, (None,) * 3]


def test_first_purchase_curve(run):
    # The observation window ends on day 58, inclusive.
    registration_days = {1: 54, 2: 57, 3: 54, 4: 54, 5: 59}
    users = [
        (user_id, "", f"{day(day_offset)} 12:00:00")
        for user_id, day_offset in registration_days.items()
    ]
    log = [
        entry(1, 54, 1.0),
        entry(1, 55, 1.0),
        entry(2, 57, 1.0, "11:59:59"),
        entry(3, 55),
    ]
    log += [entry(3, 56, 0.0, "0:00:00"), entry(4, 59, 1.0, "0:00:00")]
    result = run("first_purchase_curve", user_action_log=log, user_base_info=users)
    expected_curve = [
        (0, 4, 1, 0, 0.25),
        (1, 3, 0, 1, 0.25),
        (2, 2, 1, 0, 0.625),
        (4, 1, 0, 1, 0.625),
    ]
    assert result == [(date(2016, 11, 1), *row) for row in expected_curve]


def test_search_suggestions(run):
    searches = [("s", " É　 a"), ("t", "é A\n"), ("u", "é a"), ("", "é a")]
    searches += [("s", "once"), ("s", "once"), ("s", " "), ("t", " ")]
    searches += [(session_id, f"é{digit}") for session_id in "st" for digit in "54321"]
    actions = [
        make_action(session_id, search_keyword=keyword, action_time=None)
        for session_id, keyword in searches
    ]
    result = run("search_suggestions_job", user_visit_action=actions)
    assert result[:5] == [
        ("é", 1, "é a", 3),
        *(("é", n + 1, f"é{n}", 2) for n in range(1, 5)),
    ]
    assert [row[0] for row in result[5:]] == ["é ", "é a", "é1", "é2", "é3", "é4", "é5"]


def test_user_erasure(run):
    users = [
        {"user_id": user_id, "age": age} for user_id, age in ((1, 15), (2, 16), (3, -1))
    ]
    visits = [("s", 1), ("s", None), ("s", 2), ("S", None), ("", 1), ("", None)]
    actions = [
        make_action(session_id, user_id=user_id) for session_id, user_id in visits
    ]
    assert run("user_erasure_job", user_info=users, user_visit_action=actions) == [
        *(
            ("user_info", user_id, 1, rows_after)
            for user_id, rows_after in ((1, 0), (2, 1), (3, 1))
        ),
        *(
            ("user_visit_action", *counts)
            for counts in ((None, 3, 2), (1, 2, 0), (2, 1, 1))
        ),
    ]
