"""Behaviour analytics for a web shop's clickstream and activity log, on Apache Spark."""

from shoptrail.cohort import Cohort
from shoptrail.period import Period
from shoptrail.runtime import build_session

__all__ = ["Cohort", "Period", "build_session"]
