"""Parsing and validation of transaction text lines.

Three line formats reach the shop:

* JSON objects ``{"customerId", "sku", "quantity", "date", "unitPrice"}`` in
  any key order, with extra keys allowed;
* comma-separated ``customer,sku,quantity,date,unitPrice`` without header,
  quoting or trimming;
* ``customer::sku[::quantity[::...]]`` recommender training lines.

Each parser returns the input columns plus the typed fields, a ``valid`` flag
and a ``reason`` naming the first fault (null when valid).  Nothing is
dropped here; callers filter, fail or quarantine.  All checks are JVM
expressions, so parsing is a single narrow projection on batch and stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import BASIC_ISO_REGEX, DECIMAL_REGEX, INTEGER_REGEX, parse_basic_iso
from basketlens.session import materialize

TRANSACTION_FIELDS = ["customer_id", "sku", "quantity", "ts", "unit_price"]

_JSON_SCHEMA = T.StructType(
    [
        T.StructField("customerId", T.LongType()),
        T.StructField("sku", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("unitPrice", T.DoubleType()),
    ]
)
_JSON_KEYS = ["customerId", "sku", "quantity", "date", "unitPrice"]


def _first_reason(*pairs: tuple[Column, str]) -> Column:
    """The message of the first true condition, else null."""
    out = F.lit(None).cast("string")
    for cond, message in reversed(pairs):
        out = F.when(cond, F.lit(message)).otherwise(out)
    return out


def whole_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else, else null.

    Spark's parser stops after the first value.  The text is therefore read as
    the first element of a list that goes on with a mark of its own: anything
    after the object breaks the list or moves the mark.  White space around the
    object does not matter.  Strict JSON: no single-quoted strings, comments or
    leading zeros.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())]))
    found = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), marked,
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowComments": "false",
         "allowNumericLeadingZeros": "false", "allowUnquotedFieldNames": "false"},
    )
    alone = (F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == 1) & text.rlike(r"^[ \t\r\n]*\{")
    return F.when(alone, F.get(found, F.lit(0)))


def json_fields(text: Column) -> Column:
    """The typed fields of a JSON transaction line as one value, null if it is no JSON object."""
    return whole_object(text, _JSON_SCHEMA)


def json_columns(text: Column, truncate_price: bool = False, parsed: Column | None = None) -> dict[str, Column]:
    """Typed fields and fault reason of a JSON transaction line.

    Integers must be JSON integers (no fraction, exponent or quotes), the
    price a JSON number (an integer is fine; NaN and infinities are not),
    the date a string in basic ISO-8601 with fraction and offset.
    ``truncate_price`` drops the cents, as the legacy reader did.  ``parsed``
    holds :func:`json_fields` of the text if a column has them already.
    """
    parsed = json_fields(text) if parsed is None else parsed
    keys = F.json_object_keys(text)
    ts = parse_basic_iso(parsed["date"])
    price = parsed["unitPrice"]
    checks: list[tuple[Column, str]] = [
        (text.isNull() | (F.length(text) == 0), "empty line"),
        (keys.isNull(), "not a JSON object"),
    ]
    for key in _JSON_KEYS:
        checks.append((~F.array_contains(keys, key), f"missing {key}"))
    for key in _JSON_KEYS:
        raw = F.get_json_object(text, f"$.{key}")
        checks.append((raw.isNull(), f"{key} is null"))
        checks.append((parsed[key].isNull(), f"{key} has the wrong type"))
    checks += [
        (F.isnan(price) | (F.abs(price) == float("inf")), "unitPrice is not a finite number"),
        (~parsed["date"].rlike(BASIC_ISO_REGEX), "date is not basic ISO-8601 with fraction and offset"),
        (ts.isNull(), "date is not a real calendar time"),
    ]
    unit_price = price.cast("bigint").cast("double") if truncate_price else price
    # A line whose typed fields all parsed is valid; only the others pay for
    # the extra parses that name the fault.
    ok = F.lit(True)
    for key in ("customerId", "sku", "quantity", "unitPrice"):
        ok = ok & parsed[key].isNotNull()
    ok = ok & ts.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    reason = F.when(ok, F.lit(None).cast("string")).otherwise(
        F.coalesce(_first_reason(*checks), F.lit("not a transaction object"))
    )
    return {
        "customer_id": parsed["customerId"],
        "sku": parsed["sku"],
        "quantity": parsed["quantity"],
        "ts": ts,
        "unit_price": unit_price,
        "reason": reason,
        "valid": ok,
    }


def _split_integer(field: Column, kind: str) -> Column:
    return F.when(field.rlike(INTEGER_REGEX), field.try_cast(kind))


def csv_columns(text: Column) -> dict[str, Column]:
    """Typed fields and fault reason of a ``customer,sku,quantity,date,unitPrice`` line."""
    parts = F.split(text, ",", -1)
    n = F.size(parts)
    cust = _split_integer(F.get(parts, 0), "bigint")
    sku = _split_integer(F.get(parts, 1), "bigint")
    qty = _split_integer(F.get(parts, 2), "int")
    ts = parse_basic_iso(F.get(parts, 3))
    price = F.when(F.get(parts, 4).rlike(DECIMAL_REGEX), F.get(parts, 4).try_cast("double"))
    price = F.when(F.abs(price) != float("inf"), price)  # more digits than a double can hold
    # Only a bad line pays for the search for its fault, as in json_columns.
    valid = F.coalesce(n == 5, F.lit(False))
    for field in (cust, sku, qty, ts, price):
        valid = valid & field.isNotNull()
    reason = F.when(~valid, _first_reason(
        (text.isNull() | (F.length(text) == 0), "empty line"),
        (n != 5, "expected 5 comma-separated fields"),
        (cust.isNull(), "customer id is not an integer"),
        (sku.isNull(), "sku is not an integer"),
        (qty.isNull(), "quantity is not an integer"),
        (ts.isNull(), "date is not basic ISO-8601 with fraction and offset"),
        (price.isNull(), "unit price is not a decimal number"),
    ))
    return {
        "customer_id": F.when(valid, cust),
        "sku": F.when(valid, sku),
        "quantity": F.when(valid, qty),
        "ts": F.when(valid, ts),
        "unit_price": F.when(valid, price),
        "reason": reason,
        "valid": valid,
    }


def rating_columns(text: Column) -> dict[str, Column]:
    """Fields and fault reason of a ``customer::sku[::quantity[::...]]`` line.

    The first two fields must be integers; the quantity is the third field
    when it is an integer, else 1.  Further fields are ignored.  The sale time
    (fourth field) is kept when it is a valid date, for audits.
    """
    parts = F.split(text, "::", -1)
    n = F.size(parts)
    cust = _split_integer(parts[0], "bigint")
    sku = F.when(n >= 2, _split_integer(F.get(parts, 1), "bigint"))
    qty = F.coalesce(F.when(n >= 3, _split_integer(F.get(parts, 2), "int")), F.lit(1))
    ts = F.when(n >= 4, parse_basic_iso(F.get(parts, 3)))
    reason = _first_reason(
        (text.isNull() | (F.length(text) == 0), "empty line"),
        (n < 2, "expected at least 2 '::'-separated fields"),
        (cust.isNull(), "customer id is not an integer"),
        (sku.isNull(), "sku is not an integer"),
    )
    valid = reason.isNull()
    return {
        "customer_id": F.when(valid, cust),
        "sku": F.when(valid, sku),
        "quantity": F.when(valid, qty),
        "ts": F.when(valid, ts),
        "unit_price": F.lit(None).cast("double"),
        "reason": reason,
        "valid": valid,
    }


def _with_fields(df: DataFrame, cols: dict[str, Column], keep_price: bool = True) -> DataFrame:
    names = ["customer_id", "sku", "quantity", "ts"] + (["unit_price"] if keep_price else [])
    valid = cols["valid"] if "valid" in cols else cols["reason"].isNull()
    return df.select(
        "*",
        *[cols[n].alias(n) for n in names],
        valid.alias("valid"),
        cols["reason"].alias("reason"),
    )


def parse_json_transactions(df: DataFrame, value: str = "value", truncate_price: bool = False) -> DataFrame:
    """Add typed fields, ``valid`` and ``reason`` for JSON transaction lines."""
    return _with_fields(df, json_columns(F.col(value), truncate_price))


def parse_csv_transactions(df: DataFrame, value: str = "value") -> DataFrame:
    """Add typed fields, ``valid`` and ``reason`` for comma-separated lines."""
    return _with_fields(df, csv_columns(F.col(value)))


def parse_rating_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add fields, ``valid`` and ``reason`` for recommender training lines."""
    return _with_fields(df, rating_columns(F.col(value)), keep_price=False)


def columns_by_format(line_format: Column, text: Column, parsed: Column) -> dict[str, Column]:
    """Fields of a line whose format is given per row; only the matching parser runs.

    ``parsed`` is a column with :func:`json_fields` of the JSON lines: inside the
    choice between formats Spark would parse the object again for every field.
    """
    out: dict[str, Column] = {}
    per = {"json": json_columns(text, parsed=parsed), "csv": csv_columns(text), "ratings": rating_columns(text)}
    for name in ("customer_id", "sku", "quantity", "ts", "unit_price", "reason", "valid"):
        expr = F.lit(None)
        for f, cols in per.items():
            expr = F.when(line_format == F.lit(f), cols[name]).otherwise(expr)
        out[name] = expr
    return out


def parse_lines(df: DataFrame, line_format: str, value: str = "value") -> DataFrame:
    """Parse lines of any of the three formats (see ``landing.folder_format``)."""
    if line_format == "json":
        return parse_json_transactions(df, value)
    if line_format == "csv":
        return parse_csv_transactions(df, value)
    if line_format == "ratings":
        return parse_rating_lines(df, value)
    raise ValueError(f"unknown line format {line_format!r}")


def enforce(
    parsed: DataFrame, on_error: str = "fail", rejects_path: str | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Valid rows of parsed lines; bad lines fail the job or are quarantined.

    ``on_error="fail"`` stops at the first bad line with its reason;
    ``"quarantine"`` appends bad lines (path, value, reason) to ``rejects_path``
    and continues with the valid ones.  Lines are parsed once for both; of valid
    rows only ``columns`` are kept (default: all).
    """
    columns = columns or [c for c in parsed.columns if c not in ("valid", "reason")]
    if on_error == "fail":
        return fail_on_invalid(parsed).select(*columns)
    if on_error != "quarantine":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if not rejects_path:
        raise ValueError("rejects_path is needed to quarantine bad lines")
    keep = [c for c in ("path", "value", "reason") if c in parsed.columns]
    of_bad = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in keep if c not in columns]
    parsed = materialize(parsed.select("valid", *columns, *of_bad))
    parsed.where(~F.col("valid")).select(*keep).write.mode("append").parquet(rejects_path)
    return parsed.where("valid").select(*columns)


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Make the job fail on the first invalid line, naming its fault.

    ``raise_error`` runs inside the tasks, so the check costs no extra pass;
    the error surfaces when the result is computed.
    """
    cols = [c for c in parsed.columns if c not in ("valid", "reason")]
    checked = F.when(
        ~F.col("valid"),
        F.raise_error(F.concat(F.lit("invalid line ("), F.col("reason"), F.lit("): "),
                               F.substring(F.col("value"), 1, 200))),
    )
    return parsed.where(F.col("valid") | checked.isNotNull()).select(*cols)
