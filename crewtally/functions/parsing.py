"""Strict readers for loosely typed input. None of them raises: what is unreadable becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewtally.functions.columns import ColumnOrName, column

# A date, alone or with a time of day that may carry a fraction and the local offset.
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(-03:00)?)?\z"
)
_DIGITS_PATTERN = r"\A\d+\z"
_NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """A top-level column: a struct of ``fields`` if the text is exactly one JSON object, or null.

    ``from_json`` reads on past some errors and ignores whatever follows the first value. The text
    is therefore read as the first item of an array, and accepted only if no damage is reported and
    the next item is an end mark derived from the text itself.
    """
    mark = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit('{"items":['), text, F.lit(',{"_end":'), mark, F.lit("}]}"))
    schema = f"items array<struct<{fields}, _end: string>>, damage string"

    def only_item(parsed: Column) -> Column:
        items = parsed["items"]
        complete = (F.size(items) == 2) & (F.get(items, 1)["_end"] == mark)
        return F.when(parsed["damage"].isNull() & complete, F.get(items, 0))

    # Behind a generator, the parse is not repeated by every filter and column that uses it.
    return F.explode(
        F.transform(
            F.array(F.from_json(marked, schema, _STRICT_JSON_OPTIONS)), only_item
        )
    )


def parse_json_integer(
    text: Column, document: ColumnOrName, field: str, data_type: str
) -> Column:
    """A field of a JSON document, if it is an integer or a string of digits that fits the type.

    ``text`` is the field as already read into a string. Only a minus sign makes it necessary to
    look at the document again, to tell the number from a string that is not all digits.
    """
    as_number = F.from_json(document, f"{field} {data_type}")[field]
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast(data_type)).when(
        text.like("-%"), as_number
    )


def parse_lenient_flag(text: ColumnOrName) -> Column:
    """Numeric text truncated to an integer; anything else, null included, is 0."""
    number = F.when(
        column(text).rlike(_NUMBER_PATTERN), column(text).try_cast("double")
    )
    return F.coalesce(number.try_cast("int"), F.lit(0))


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """An ISO date or date and time as a wall-clock time. The local offset is dropped."""
    return F.when(
        column(text).rlike(_LOCAL_TIMESTAMP_PATTERN),
        column(text).try_cast("timestamp_ntz"),
    )
