"""DuckDB SQL for the expected column profiles of the landed tables."""

from aerolake.plans.loading.landing import RAW_TABLES
from aerolake.sources.schemas import INPUT_TABLES


def _build_column_profile_sql(table: str, column: str, is_text: bool) -> str:
    value_expr = f"nullif({column}, '')" if is_text else column
    length_expr = f"coalesce(sum(length({column})), 0)" if is_text else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_count,
    {length_expr}::BIGINT AS text_length
FROM {table}
"""


LANDED_COLUMN_PROFILE_SQL = "UNION ALL".join(
    _build_column_profile_sql(table, column, data_type == "string")
    for table in RAW_TABLES
    for column, data_type in INPUT_TABLES[table].items()
)
