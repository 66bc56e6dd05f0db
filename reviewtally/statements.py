"""Reference SQL queries that define each job's expected output.

Each job with an exact result has a `<job name>.sql` file next to its module. The queries use the DuckDB
dialect, run against the tables in a data directory, and favor simplicity over scalability.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators"
# Shared views available to every query. Each must be listed after its dependencies.
_VIEWS = (
    "feed_members",
    "feed_documents",
    "brand_aliases",
    "every_brand",
    "feed_brand_counts",
    "title_brands",
    "dated_reviews",
    "rule_aliases",
    "title_rules",
    "title_links",
)


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL as a self-contained query, or None if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    ctes = [f"job_result AS (\n{sql_path.read_text(encoding='utf-8')})"]
    for view in reversed(_VIEWS):
        if any(re.search(rf"\b{view}\b", cte) for cte in ctes):
            view_sql = (_SHARED_SQL_DIR / f"{view}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{view} AS MATERIALIZED (\n{view_sql})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM job_result"
