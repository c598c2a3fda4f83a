"""Default parameters for the built-in reports."""

from datetime import date

from shoptrail.cohort import Cohort
from shoptrail.jobs.user_activity import RankingPeriods
from shoptrail.period import Period

REPORT_PERIOD = Period.parse("2016-10-03", "2016-10-27")
SALE_PERIOD = Period.parse("2016-10-17", "2016-10-19")
FIRST_FORTNIGHT = Period.parse("2016-10-01", "2016-10-14")
SECOND_FORTNIGHT = Period.parse("2016-10-15", "2016-10-28")
LAST_MONTH = Period.parse("2016-09-01", "2016-09-30")
THIS_MONTH = Period.parse("2016-10-01", "2016-10-31")
ACTIVITY_PERIOD = Period.parse("2016-09-01", "2016-11-01")
OBSERVATION_PERIOD = Period.parse("2016-08-01", "2016-11-30")
RANKING_PERIODS = RankingPeriods(
    ACTIVITY_PERIOD, LAST_MONTH, THIS_MONTH, registered=THIS_MONTH
)

RUN_DATE = date(2016, 10, 19)
TRAINING_CUTOFF = date(2016, 10, 22)

COHORT = Cohort(start_age=10, end_age=50)
HOME_CITIES = ("Figlipe", "Sibragu", "Buplofa")
CATEGORY_IDS = ("0", "7", "39")
PAGE_FLOW = (1, 2, 3, 4, 5)
ERASURE_AGE_RANGE = (0, 15)
TASK_ID = 1

AUDIENCE_PERIODS = (
    THIS_MONTH,
    Period.parse("2016-10-15", "2016-10-21"),
    Period.parse("2016-10-18", "2016-10-18"),
)
LOOKUP_COLUMNS = ("user_id", "click_product_id")
