"""Text formatting helpers for statements and messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import ColumnOrName, column, to_money

# HTML special characters and their entities. The ampersand must be first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def title_case(name: ColumnOrName) -> Column:
    """Convert to title case, treating spaces, dots and hyphens as word boundaries."""
    # initcap only splits words on spaces, so temporarily insert one after each dot and hyphen.
    spaced = F.regexp_replace(name, "([.-])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), "([.-]) ", "$1")


def first_name(name: ColumnOrName) -> Column:
    """Return the text before the first space, without trimming."""
    return F.substring_index(name, " ", 1)


def yes_no(flag: ColumnOrName) -> Column:
    """Return the yes label when the flag is 1, and the no label otherwise, including for null."""
    return F.when(column(flag) == 1, codes.YES).otherwise(codes.NO)


def format_date(day: ColumnOrName) -> Column:
    return F.date_format(day, "dd/MM/yyyy")


def money_text(amount: ColumnOrName) -> Column:
    """Format with a decimal point, two places and no thousands separator; null becomes ``0.00``."""
    return to_money(F.coalesce(amount, F.lit(0))).cast("string")


def deeplink(
    base_url: str, vehicle: ColumnOrName, day: ColumnOrName, worker: ColumnOrName
) -> Column:
    """Build the URL of the detail page for a worker and date."""
    return F.concat(
        F.lit(f"{base_url}?type="),
        F.lower(vehicle),
        F.lit("&secao=1&data="),
        column(day).cast("string"),
        F.lit("&usuario="),
        column(worker).cast("string"),
    )


def escape_html(value: ColumnOrName) -> Column:
    """Convert a value to an HTML-escaped string; null becomes an empty string."""
    text = F.coalesce(column(value).cast("string"), F.lit(""))
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def render_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with that column's HTML-escaped value.

    The parts are concatenated, so braces inside a value are never interpreted as a placeholder.
    """
    parts = _PLACEHOLDER.split(template)
    return F.concat(
        *(
            escape_html(part) if index % 2 else F.lit(part)
            for index, part in enumerate(parts)
        )
    )
