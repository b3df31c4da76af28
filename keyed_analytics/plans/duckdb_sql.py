"""SQL fragments for stating job results in DuckDB.

``duckdb_salt`` is the salt hash written in DuckDB SQL: the text is expanded to UTF-16 code
units (characters above U+FFFF become surrogate pairs), folded as ``h = 31*h + u`` modulo
2^32, read as a signed 32-bit integer, and reduced to ``|h rem n|``.
"""

from __future__ import annotations


def duckdb_salt(text_sql: str, buckets: int) -> str:
    units = (f"flatten(list_transform(string_split({text_sql}, ''), lambda c: CASE WHEN unicode(c) < 65536 "
             "THEN [unicode(c)::BIGINT] ELSE [(55296 + (unicode(c) - 65536) // 1024)::BIGINT, "
             "(56320 + (unicode(c) - 65536) % 1024)::BIGINT] END))")
    unsigned = f"list_reduce(list_prepend(0::BIGINT, {units}), lambda h, u: (h * 31 + u) % 4294967296)"
    signed = f"(CASE WHEN {unsigned} >= 2147483648 THEN {unsigned} - 4294967296 ELSE {unsigned} END)"
    return f"abs({signed} % {buckets})"


def duckdb_reading_salt(buckets: int) -> str:
    """Salt of a readings row's key text ``data_date-mp_id``."""
    return duckdb_salt("concat_ws('-', data_date, mp_id)", buckets)


def duckdb_valid_day(col: str) -> str:
    """``col`` is exactly yyyy-MM-dd naming a real date (false for null)."""
    return (f"coalesce(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND strftime(try_strptime({col}, '%Y-%m-%d'), '%Y-%m-%d') = {col}, false)")
