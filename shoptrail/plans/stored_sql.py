"""DuckDB SQL for the expected contents of the result tables after writing a single report."""

from shoptrail.plans.categories_sql import (
    TOP_CATEGORIES,
    TOP_CATEGORY_SESSIONS,
    TOP_SESSION_DETAIL,
)
from shoptrail.plans.pages_sql import PAGE_CONVERSION
from shoptrail.plans.sessions_sql import (
    SESSION_SAMPLE,
    SESSION_SAMPLE_DETAIL,
    SESSION_STATS,
)

_TASK_ID_COLUMN = "1::BIGINT AS task_id"

STORED_SESSION_STATS = f"SELECT {_TASK_ID_COLUMN}, * FROM ({SESSION_STATS})"
STORED_SAMPLE = f"SELECT {_TASK_ID_COLUMN}, * FROM ({SESSION_SAMPLE})"
STORED_TOP_CATEGORIES = f"SELECT {_TASK_ID_COLUMN}, * FROM ({TOP_CATEGORIES})"
STORED_TOP_SESSIONS = f"SELECT {_TASK_ID_COLUMN}, * FROM ({TOP_CATEGORY_SESSIONS})"

STORED_DETAIL = f"""SELECT {_TASK_ID_COLUMN}, 'sample' AS source, * FROM ({SESSION_SAMPLE_DETAIL})
UNION ALL SELECT {_TASK_ID_COLUMN}, 'top', * FROM ({TOP_SESSION_DETAIL})"""

STORED_PAGE_RATES = f"""SELECT {_TASK_ID_COLUMN},
    string_agg(from_page || ',' || to_page || '=' || coalesce(rate::VARCHAR, 'null'), '|'
               ORDER BY step) AS convert_rate
FROM ({PAGE_CONVERSION})"""

TOP_SESSIONS_IN_DATABASE = STORED_TOP_SESSIONS
DETAIL_IN_DATABASE = STORED_DETAIL
