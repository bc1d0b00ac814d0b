"""Build SQL expressions from lists of literals.

``Column.isin`` and ``lit`` make several JVM calls per element, which for the long lists used here
takes longer than many of the jobs themselves. A SQL string passes the whole list in one call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_sql_list(values: Iterable[str | int]) -> str:
    """Format strings or integers as comma-separated SQL literals."""
    return ", ".join(
        (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
            if isinstance(value, str)
            else str(int(value))
        )
        for value in values
    )


def is_one_of(col_name: str, values: Iterable[str | int]) -> Column:
    """Build an ``IN`` predicate on the named column; false if ``values`` is empty."""
    sql_list = to_sql_list(values)
    return expr(f"`{col_name}` IN ({sql_list})" if sql_list else "false")


def string_array_literal(values: Iterable[str]) -> Column:
    """Return ``values`` as an ``array<string>`` literal."""
    return expr(f"CAST(array({to_sql_list(values)}) AS array<string>)")
