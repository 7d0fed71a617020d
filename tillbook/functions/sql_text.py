"""Building blocks for the DuckDB statements that state what each query returns.

The statements are written against the raw tables registered as views under
their own names; they are used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

# Same accepted layouts as TIMESTAMP_TEXT_PATTERN, for a full-string match.
TIME_TEXT_LAYOUT = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?"


def sql_time(col: str) -> str:
    """Raw date/time text parsed to TIMESTAMP, NULL when the layout or calendar is invalid."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '{TIME_TEXT_LAYOUT}') "
        f"THEN try_cast(replace(trim({col}), 'T', ' ') AS TIMESTAMP) END)"
    )


def sql_money(col: str) -> str:
    """A DOUBLE amount as DECIMAL(18,2), rounding its shortest decimal text half away from zero."""
    return f"(CASE WHEN NOT isnan({col}) THEN try_cast(CAST({col} AS VARCHAR) AS DECIMAL(18,2)) END)"


def sql_month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def sql_round_ratio(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (both integer expressions)."""
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


def sql_decimal_ratio(num_cents: str, den: str, scale: int, type_: str) -> str:
    """(num_cents / 100) / den rounded half away from zero to ``scale`` places, as ``type_``."""
    shift = 10 ** scale
    num = f"(CAST({num_cents} AS HUGEINT) * {shift})"
    den100 = f"(CAST({den} AS HUGEINT) * 100)"
    return f"CAST(CAST({sql_round_ratio(num, den100)} AS DOUBLE) / {shift} AS {type_})"


def sql_cents(col: str) -> str:
    return f"CAST({col} * 100 AS HUGEINT)"


def histogram_sql(values_sql: str, bins: int, count_name: str) -> str:
    """Equal-width histogram of column ``v`` of ``values_sql`` (NULL and NaN left out)."""
    return f"""WITH hv AS (SELECT CAST(v AS DOUBLE) AS v FROM ({values_sql}) WHERE v IS NOT NULL AND NOT isnan(CAST(v AS DOUBLE))),
hs AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM hv),
hb AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM hs WHERE n > 0),
hw AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS w FROM hb),
hc AS (SELECT least(CAST(floor((hv.v - hw.lo) / hw.w) AS INTEGER), {bins - 1}) AS bin, count(*) AS cnt
       FROM hv CROSS JOIN hw GROUP BY 1),
hg AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT hg.bin AS bin, hw.lo + hg.bin * hw.w AS lower, hw.lo + (hg.bin + 1) * hw.w AS upper,
       CAST(coalesce(hc.cnt, 0) AS BIGINT) AS {count_name}
FROM hg CROSS JOIN hw LEFT JOIN hc ON hc.bin = hg.bin
ORDER BY hg.bin"""
