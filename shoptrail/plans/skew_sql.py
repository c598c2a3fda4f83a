"""Plain DuckDB SQL queries whose results the skew-tolerant joins and counts must match."""

from shoptrail.plans.categories_sql import CATEGORY_CLICKS
from shoptrail.plans.common_sql import ALL_SESSIONS_CTES

SESSIONS_WITH_USERS = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, user_id, step_length, visit_length, age, professional, city, sex
FROM sessions JOIN user_info USING (user_id)"""
SESSIONS_WITH_USERS_BY_LOOKUP = SESSIONS_WITH_USERS
SESSIONS_WITH_USERS_SALTED = SESSIONS_WITH_USERS

ACTIONS_WITH_USERS = f"""WITH {ALL_SESSIONS_CTES}
SELECT user_id, session_id, page_id, action_time, age, professional, city, sex,
       user_id = (SELECT user_id FROM user_visit_action WHERE user_id IS NOT NULL
                  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS is_hot
FROM typed JOIN user_info USING (user_id)"""

LOG_WITH_USERS = "SELECT * FROM user_action_log JOIN user_base_info USING (user_id)"

SALTED_CATEGORY_CLICKS = CATEGORY_CLICKS
