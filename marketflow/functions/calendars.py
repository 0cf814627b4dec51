"""Business-day and calendar helpers. Business days are Monday to Friday, including holidays."""

from datetime import date, timedelta

_FRIDAY = 4


def is_weekend(day: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"(weekday({day}) > {_FRIDAY})"


def previous_business_day(day: str) -> str:
    """Return the latest business day strictly before the date."""
    return (
        f"date_sub({day}, CASE weekday({day}) WHEN 0 THEN 3 WHEN 6 THEN 2 ELSE 1 END)"
    )


def business_days(year: int) -> str:
    """Return an array of all business days in the year."""
    days = f"sequence(make_date({year}, 1, 1), make_date({year}, 12, 31))"
    return f"filter({days}, day -> NOT {is_weekend('day')})"


def calendar_fields(timestamp: str) -> dict[str, str]:
    """Return the time dimension's expressions by column name. `day_of_week` is 1 (Monday) to 7 (Sunday)."""
    return {
        "year": f"year({timestamp})",
        "quarter": f"quarter({timestamp})",
        "month": f"month({timestamp})",
        "day": f"day({timestamp})",
        "day_of_week": f"weekday({timestamp}) + 1",
        "hour": f"hour({timestamp})",
        "minute": f"minute({timestamp})",
    }


def trading_date(as_of: date) -> date:
    """Return `as_of` if it is a business day, otherwise the preceding Friday."""
    return as_of - timedelta(days=max(as_of.weekday() - _FRIDAY, 0))
