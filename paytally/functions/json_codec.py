"""JSON wire formats of the payment feed, as Spark column expressions.

Payment messages are JSON arrays of payment objects.  Decoding is strict:
the text must begin (after JSON white space) with a double-quoted JSON array
whose elements are all objects using only the seven payment field names.
Text after the closing bracket is ignored.  Numeric fields take numbers or
numeric strings; a missing or null number becomes 0.  Anything else rejects
the whole message, so no payment of a bad message is ever counted.

Each array element is parsed into a ``map<string,string>``: that keeps the
field names, so unknown or miscased names can be rejected.  Fractions with more
digits than a float holds are read once more as decimals, to the last cent.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions import numbers
from paytally.schemas import AMOUNT, PAYMENT_FIELDS, PAYMENT_VALUES, SUMMARY_FIELDS

# Strict JSON: no single quotes, comments, unquoted names or leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# Writers keep null fields, so a missing order id is written as null.
WRITE_JSON = {"ignoreNullFields": "false"}

# A message must open with a JSON array; a byte-order mark or any other
# leading character rejects it.
_ARRAY_START = r"^[ \t\r\n]*\["

_INT_FIELDS = ["customerId", "brandID", "paymentType", "transactionTypeId"]

_EXACT = "decimal(38,18)"
# Amounts that a float may not hold exactly have 16 digits or more.
_LONG_AMOUNT = r'totalAmount"\s*:\s*-?[0-9.]{17}'

# Order ids that may be a JSON boolean, object or array, or a string that reads like one.
_MAYBE_NOT_TEXT = r"^(true$|false$|\{|\[)"


def _all(oks: list[Column]) -> Column:
    return F.coalesce(reduce(and_, oks), F.lit(False))


def _exact(text: Column, number: Column) -> Column:
    """The amount that a text spells: ``number`` is exact where the parser gives the text through a float."""
    return F.when(text.try_cast(_EXACT).isNotNull(), F.coalesce(number, text.try_cast(_EXACT)))


def _converted_element(e: Column, exact: Column) -> Column:
    """One parsed element as ``values``, null where not convertible, and ``raw``, its texts by name."""
    values = []
    for name in PAYMENT_FIELDS:
        text = e.getItem(name)
        if name in _INT_FIELDS:
            text = numbers.integral_or_null(text, "int")
        elif name == "payTime":
            text = numbers.integral_or_null(text, "bigint")
        elif name == "totalAmount":
            text = _exact(text, exact["totalAmount"]).try_cast(AMOUNT)
        values.append(text.alias(name))
    return F.struct(F.struct(*values).alias("values"), e.alias("raw"))


def _checked_element(c: Column) -> Column:
    """A converted element as a typed payment struct with an ``ok`` flag."""
    raw, fields = c["raw"], []
    given = F.lit(0)
    for name in PAYMENT_FIELDS:
        value = c["values"][name]
        given = given + value.isNotNull().cast("int")
        if name != "saleOrderId":
            value = F.coalesce(value, F.lit(0).cast(PAYMENT_VALUES[name].dataType))
        fields.append(value.alias(name))
    # Every text that is there belongs to a known field and became a value.
    texts = F.size(F.filter(F.map_values(raw), lambda text: text.isNotNull()))
    ok = (texts == given) & F.forall(F.map_keys(raw), lambda name: name.isin(PAYMENT_FIELDS))
    return F.struct(*fields, F.coalesce(ok, F.lit(False)).alias("ok"))


def payment_items(value: Column) -> Column:
    """Every element of a message as a typed payment struct with an ``ok`` flag.

    Returns ``array<struct<customerId, brandID, saleOrderId, paymentType,
    transactionTypeId, payTime, totalAmount, ok>>``, or null when the text
    is not a JSON array of objects.  ``message_accepted`` turns it into the
    message's verdict.
    """
    parsed = F.from_json(value, "array<map<string,string>>", STRICT_JSON)
    numbers_only = f"array<struct<totalAmount:{_EXACT}>>"
    exact = F.when(value.rlike(_LONG_AMOUNT), F.from_json(value, numbers_only, STRICT_JSON))
    converted = F.zip_with(parsed, F.coalesce(exact, F.array().cast(numbers_only)), _converted_element)
    return F.transform(converted, _checked_element)


def message_accepted(value: Column, items: Column) -> Column:
    """True when the message opens with an array and every element is ``ok``.

    ``items`` should be a column already holding ``payment_items(value)``:
    referring to it by name keeps the JSON parse from running twice.  Only
    messages with an order id such as ``true`` or ``{...}`` are parsed again, to
    tell such text from a JSON boolean or object.
    """
    kinds = F.from_json(value, "array<struct<saleOrderId:variant>>", STRICT_JSON)
    is_text = F.forall(kinds, lambda e: F.coalesce(F.schema_of_variant(e["saleOrderId"]).isin("STRING", "BIGINT"), F.lit(True)))
    doubtful = F.exists(items, lambda x: x["saleOrderId"].rlike(_MAYBE_NOT_TEXT))
    return _all([value.rlike(_ARRAY_START), F.forall(items, lambda x: x["ok"]), F.when(doubtful, is_text).otherwise(True)])


def decode_payment_array(value: Column) -> Column:
    """Typed payments of a message, or null when the message is rejected.

    A convenience for single expressions; it refers to the parse twice, so
    jobs use ``payment_items`` and ``message_accepted`` in two projections.
    """
    items = payment_items(value)
    return F.when(message_accepted(value, items), items)


def payment_message(prefix: str = "") -> Column:
    """A one-element JSON array holding a payment, in the producer's field order."""
    return F.to_json(
        F.array(F.struct(*[F.col(prefix + f).alias(f) for f in PAYMENT_FIELDS])), WRITE_JSON
    )


def summary_object(prefix: str = "") -> Column:
    """A summary as a bare JSON object, in the summary's field order."""
    return F.to_json(F.struct(*[F.col(prefix + f).alias(f) for f in SUMMARY_FIELDS]), WRITE_JSON)


def summary_message(prefix: str = "") -> Column:
    """A summary as a valid one-element JSON array, in the summary's field order."""
    return F.to_json(
        F.array(F.struct(*[F.col(prefix + f).alias(f) for f in SUMMARY_FIELDS])), WRITE_JSON
    )


def parse_summary_object(doc: Column) -> Column:
    """A stored summary document as a typed struct with an ``ok`` flag.

    ``ok`` is true when the document is a JSON object holding exactly the
    seven summary fields, none of them null, with numbers that fit.
    """
    parsed = F.from_json(doc, "map<string,string>", STRICT_JSON)
    exact = F.from_json(doc, f"struct<totalAmount:{_EXACT}>", STRICT_JSON)["totalAmount"]
    fields = []
    oks = [
        parsed.isNotNull(),
        F.size(F.map_keys(parsed)) == len(SUMMARY_FIELDS),
        F.forall(F.map_keys(parsed), lambda k: k.isin(SUMMARY_FIELDS)),
        doc.rlike(r"^[ \t\r\n]*\{"),
    ]
    for name in SUMMARY_FIELDS:
        text = parsed.getItem(name)
        if name == "customerPaymentId":
            value, ok = text, F.lit(True)
        elif name == "useTime":
            value, ok = numbers.integral(text, "bigint")
        elif name == "totalAmount":
            value, ok = numbers.amount(_exact(text, exact), 28, 2)
        else:
            value, ok = numbers.integral(text, "int")
        fields.append(value.alias(name))
        oks.append(text.isNotNull() & ok)
    return F.struct(*fields, _all(oks).alias("ok"))


def parse_summary_message(value: Column) -> Column:
    """The one summary object inside a summary message, as ``parse_summary_object``."""
    first = F.get_json_object(value, "$[0]")
    return parse_summary_object(first)
