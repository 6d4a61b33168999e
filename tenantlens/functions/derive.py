"""Column derivations shared by the jobs.

Every function returns a ``Column`` built from Spark's own expressions, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed path ends in <feed>/YYYY/MM/DD/<file>; the date folders may also be
# written as yyyy=YYYY/mm=MM/dd=DD. Group 1 is the feed, 2-4 the date parts,
# 5 the file name.
LANDED_PATH_PATTERN = r"^(?:(.*)/)?(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/([^/]*)$"

# Activity status labels of the recency classification, in bucket order.
STATUS_ACTIVE = "Active last 30 days"
STATUS_LAPSED = "Inactive 31-90 days"
STATUS_LONG_LAPSED = "Inactive 90+ days"
STATUS_NEVER = "Never active"

# Upper-cased licence part-number fragments that mark a reporting licence.
REPORTING_SKU_MARKERS = ("POWER_BI", "PBI", "FABRIC")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """Last segment of a '/'-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def _path_part(path: str | Column, group: int) -> Column:
    part = F.regexp_extract(_col(path), LANDED_PATH_PATTERN, group)
    return F.when(part != "", part)


def landed_feed(path: str | Column) -> Column:
    """Folder path before the three date folders, null when the path has none."""
    matched = F.regexp_extract(_col(path), LANDED_PATH_PATTERN, 2) != ""
    return F.when(matched, F.regexp_extract(_col(path), LANDED_PATH_PATTERN, 1))


def snapshot_date(path: str | Column) -> Column:
    """Date of the last three folders of a landed path; null if not a valid date."""
    y, m, d = (_path_part(path, g) for g in (2, 3, 4))
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def snapshot_parts(path: str | Column) -> dict[str, Column]:
    """File name, year, month, day and date of a landed path.

    Year, month and day are null whenever the folders do not form a valid date.
    """
    date = snapshot_date(path)
    return {
        "file_name": file_name(path),
        "year": F.when(date.isNotNull(), F.year(date)),
        "month": F.when(date.isNotNull(), F.month(date)),
        "day": F.when(date.isNotNull(), F.dayofmonth(date)),
        "snapshot_date": date,
    }


def utc_timestamp(text: str | Column) -> Column:
    """ISO-8601 text (with or without a zone suffix) as a UTC timestamp; null if unparsable."""
    return F.try_to_timestamp(_col(text))


def snapshot_key(id_col: str | Column, date_col: str | Column,
                 child: str | Column | None = None) -> Column:
    """``<id>-yyyyMMdd[-<child>]``; null when any part is null."""
    parts = [_col(id_col).cast("string"), F.lit("-"), F.date_format(_col(date_col), "yyyyMMdd")]
    if child is not None:
        parts += [F.lit("-"), _col(child).cast("string")]
    return F.concat(*parts)


def composite_key(*parts: str | Column) -> Column:
    """Parts joined by '|'; a null part is empty text and keeps its separator."""
    return F.concat_ws("|", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def json_object_map(text: str | Column) -> Column:
    """A JSON object text as ``map<string,string>``; null for junk, null or non-objects.

    String members come back unquoted; any other member as its compact JSON text.
    """
    return F.from_json(_col(text), "map<string,string>")


CONNECTION_MEMBERS = {
    "Server": "server",
    "Database": "database",
    "Url": "url",
    "Path": "path",
    "ExtensionDataSourceKind": "extensionDataSourceKind",
    "ExtensionDataSourcePath": "extensionDataSourcePath",
}


def connection_fields(text: str | Column, members: Iterable[str] | None = None) -> dict[str, Column]:
    """Named members of a connection-details JSON object, plus its compact text.

    Junk or null text acts as an empty object: members are null and the text is '{}'.
    In the compact text, numbers, objects and lists stay what they are.
    """
    parsed = json_object_map(text)
    wanted = list(members) if members is not None else list(CONNECTION_MEMBERS)
    out = {name: F.try_element_at(parsed, F.lit(CONNECTION_MEMBERS[name])) for name in wanted}
    typed = F.from_json(_col(text), "map<string,variant>")
    out["ConnectionDetails"] = F.coalesce(F.to_json(typed), F.lit("{}"))
    return out


def refresh_error(text: str | Column) -> dict[str, Column]:
    """``errorCode`` and ``errorDescription`` members of an error JSON text.

    The text is parsed as JSON, so commas and colons inside messages survive;
    null or invalid JSON gives nulls.
    """
    parsed = json_object_map(text)
    return {
        "errorCode": F.try_element_at(parsed, F.lit("errorCode")),
        "errorDescription": F.try_element_at(parsed, F.lit("errorDescription")),
    }


def json_has_key(text: str | Column, key: str) -> Column:
    """True when the JSON text holds an object member named ``key`` at any depth.

    The text is parsed and re-serialised in canonical compact form; in that form
    a member name is a quoted string that directly follows '{' or ',' and is
    directly followed by ':', which a quote inside a string value can never be
    (it would be escaped). Text that does not parse never matches.
    """
    canonical = F.to_json(F.try_parse_json(_col(text)))
    quoted = json.dumps(key, ensure_ascii=False).replace("\\E", "\\E\\\\E\\Q")
    return F.coalesce(canonical.rlike("[{,]\\Q" + quoted + "\\E:"), F.lit(False))


def local_wall_clock(ts: str | Column, zone: str | Column) -> Column:
    """Wall-clock time of a UTC instant in a region zone, as ``timestamp_ntz``."""
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone_col, _col(ts))


def date_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` text of a timestamp or date."""
    return F.date_format(_col(ts), "yyyyMMdd")


def clock_text(ts: str | Column) -> Column:
    """12-hour clock text such as '7:05:09 AM'."""
    return F.date_format(_col(ts), "h:mm:ss a")


def array_count(arr: str | Column) -> Column:
    """Array length with a null array counting 0, as bigint."""
    return F.coalesce(F.size(_col(arr)), F.lit(0)).cast("bigint")


def joined_text(arr: str | Column, sep: str = ",") -> Column:
    """Elements joined by ``sep``; a null array gives null, an empty one ''."""
    return F.array_join(_col(arr), sep)


def license_name(part_number: str | Column) -> Column:
    """Licence part number, or 'Unlicensed' when there is none."""
    return F.coalesce(_col(part_number), F.lit("Unlicensed"))


def is_reporting_license(part_number: str | Column,
                         markers: Sequence[str] = REPORTING_SKU_MARKERS) -> Column:
    """True when the upper-cased part number contains a reporting marker; false on null."""
    upper = F.upper(_col(part_number))
    hit = F.lit(False)
    for marker in markers:
        hit = hit | upper.contains(marker)
    return F.coalesce(hit, F.lit(False))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days between two timestamps (30 days 23 hours gives 30)."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("bigint")


def recency_status(days: str | Column) -> Column:
    """Recency bucket of a whole-day count; null days means never active."""
    d = _col(days)
    return (F.when(d.isNull(), F.lit(STATUS_NEVER))
            .when(d <= 30, F.lit(STATUS_ACTIVE))
            .when(d <= 90, F.lit(STATUS_LAPSED))
            .otherwise(F.lit(STATUS_LONG_LAPSED)))


def distinct_with_null(*cols: str | Column) -> Column:
    """Distinct count in which null is one more value (as report tools count blanks)."""
    return F.count_distinct(F.struct(*[_col(c) for c in cols])).cast("bigint")


def distinct_with_null_if(cond: Column, *cols: str | Column) -> Column:
    """``distinct_with_null`` over the rows where ``cond`` holds."""
    return F.count_distinct(F.when(cond, F.struct(*[_col(c) for c in cols]))).cast("bigint")
