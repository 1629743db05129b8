"""Parse landed JSON files into records, and classify each file.

A landed file is one row ``(path, modification_time, length, content)``. All
work on a file happens inside its row with Spark's variant functions and
higher-order array functions: detecting the layout, splitting lines, checking
every record and group, and counting rows. Classifying a file therefore needs
no shuffle and no join back to its records, and one bad record rejects exactly
its own file.

Layouts:

* The whole text is one JSON value: an array yields its elements, an object
  yields itself, and a scalar fails the file.
* Otherwise the text is split at LF, CR or CRLF; blank lines are skipped and
  every other line must be exactly one JSON value, yielding one record.

Strict single-value test: Spark's JSON parser stops after the first value and
ignores trailing text, so the text is wrapped as ``[<text>,"<sha-256 of the
file>"]``. It is one value exactly when that parses to a two-element array
whose second element is the digest, which no file can contain about itself.

Files must be UTF-8 without a byte-order mark. A record must be an object,
and each group (Airport, Time, Statistics and the four Statistics subgroups)
must be an object, missing, or one of the empty values null, {}, [], "", 0 or
false. A repeated key keeps its last value
(``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.schema import FLAT_COLUMNS, FLAT_FIELDS, RECORD_GROUPS, json_path

LINE_BREAK = r"\r\n|\r|\n"
# Lines holding only white space (Unicode white space and the ASCII separators) are skipped.
BLANK_LINE = r"(?U)^[\s\x{1c}-\x{1f}]*$"
BOM_HEX = "EFBBBF"

OUTCOME_CODES = {"loaded": 200, "empty": 200, "no_valid_period": 400, "failed": 500}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, also inside a condition or a lambda function."""
    return F.element_at(F.transform(F.array(value), use), 1)


def kind(v: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BOOLEAN, VOID or a number type."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return kind(v).startswith("OBJECT")


def _is_empty_value(v: Column) -> Column:
    k = kind(v)
    return (
        (k == "VOID")
        | (k.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
        | ((k == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | ((k == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (_is_number(k) & (F.try_variant_get(v, "$", "double") == 0))
    )


def _is_number(k: Column) -> Column:
    return ~(k.startswith("OBJECT") | k.startswith("ARRAY") | k.isin("STRING", "BOOLEAN", "VOID"))


def group_ok(record: Column, keys: tuple[str, ...]) -> Column:
    """A group is fine when missing, an object, or an empty value."""
    g = F.try_variant_get(record, json_path(keys), "variant")
    return once(g, lambda g: g.isNull() | F.coalesce(is_object(g) | _is_empty_value(g), F.lit(False)))


def record_ok(record: Column) -> Column:
    """The record is an object and each of its groups has an allowed shape.

    Only an object has a value under a key. So a record with a usual value in
    each of its innermost groups is fine, and only others are looked at group
    by group, which takes far longer.
    """
    usual = F.lit(True)
    for group in RECORD_GROUPS:
        leaf = next(((keys, kind_name) for _, keys, kind_name in FLAT_FIELDS if keys[:-1] == group), None)
        if leaf:
            usual = usual & F.try_variant_get(record, json_path(leaf[0]), leaf[1]).isNotNull()
    ok = is_object(record)
    for keys in RECORD_GROUPS:
        ok = ok & group_ok(record, keys)
    return usual | F.coalesce(ok, F.lit(False))


def int_leaf(record: Column, keys: tuple[str, ...], kind_name: str = "int") -> Column:
    """Lenient integer: numbers truncate, booleans give 1/0, trimmed digit strings parse, else NULL."""
    return F.try_variant_get(record, json_path(keys), kind_name)


def text_leaf(record: Column, keys: tuple[str, ...]) -> Column:
    """JSON strings as-is; other non-null values as compact JSON text."""
    v = F.try_variant_get(record, json_path(keys), "variant")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def has_period(record: Column) -> Column:
    year = int_leaf(record, ("Time", "Year"))
    month = int_leaf(record, ("Time", "Month"))
    return year.isNotNull() & month.isNotNull()


def single_json_value(text: Column, sentinel: Column) -> Column:
    """Parsed ``[text, sentinel]``; NULL unless ``text`` is exactly one JSON value.

    The sentinel must not occur in the text, so it is the second element only
    behind a single value. For lines, give it as a column: an expression would
    be computed again for every line.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')))
    return once(
        wrapped,
        lambda w: F.when(F.try_variant_get(w, "$[1]", "string") == sentinel, F.try_variant_get(w, "$[0]", "variant")),
    )


def content_lines(text: Column) -> Column:
    """Lines of the text with blank and white-space lines removed."""
    return F.filter(F.split(text, LINE_BREAK, -1), lambda line: ~F.regexp_like(line, F.lit(BLANK_LINE)))


def _records_from_lines(text: Column, sentinel: Column) -> Column:
    """One record per non-blank line, or NULL when some line is not exactly one JSON value."""
    parsed = F.transform(content_lines(text), lambda line: single_json_value(line, sentinel))
    return once(parsed, lambda records: F.when(F.forall(records, lambda v: v.isNotNull()), records))


def json_array(text: Column, sentinel: Column) -> Column:
    """Elements of a text that is exactly one JSON array, each parsed on its own; NULL for any other text.

    A variant value has a size limit, which so applies to each element and not
    to the file. The sentinel takes the place of the closing bracket's end: it
    is the last element only if that bracket closes the array.
    """
    null = F.parse_json(F.lit("null"))

    def elements(body: Column) -> Column:
        closed = F.concat(F.substring(body, F.lit(1), F.length(body) - 1), F.lit(',"'), sentinel, F.lit('"]'))
        return once(
            F.from_json(closed, "array<variant>", {"allowNonNumericNumbers": "false"}),
            lambda items: F.when(
                F.try_variant_get(F.try_element_at(items, F.lit(-1)), "$", "string") == sentinel,
                F.transform(F.slice(items, 1, F.size(items) - 1), lambda v: F.coalesce(v, null)),
            ),
        )

    return once(
        F.btrim(text, F.lit(" \t\r\n")),
        lambda body: F.when(F.regexp_like(body, F.lit(r"^\[[ \t\r\n]*\]$")), F.slice(F.array(null), 1, 0)).when(
            body.startswith("[") & body.endswith("]") & (F.length(body) > 1), elements(body)
        ),
    )


def spread_files(files: DataFrame) -> DataFrame:
    """Spreads file rows over tasks by a hash of (path, modification_time).

    A listing stored as few large Parquet row groups would otherwise be parsed
    by one task per row group, and parsing costs far more than moving the
    bytes. Adaptive execution chooses the number of tasks.
    """
    return files.repartition("path", "modification_time")


def read_records(files: DataFrame, layout: str = "auto") -> DataFrame:
    """Adds ``parsed`` (array<variant>, NULL when the text can't be parsed) and the ``layout`` found.

    Records are not judged yet, so ``parsed`` also holds those for which a load
    rejects the file. ``layout="auto"`` tries the whole text as one JSON value
    first, then lines; ``layout="lines"`` reads every file line by line. Files
    are first spread over the tasks.
    """
    files = spread_files(files)
    content = F.col("content")
    text = content.cast("string")
    readable = F.coalesce(F.is_valid_utf8(text) & (F.hex(F.substring(content, 1, 3)) != BOM_HEX), F.lit(False))
    # A column of its own, so that a file is hashed once and not for each of its lines.
    staged = files.withColumn("_readable", readable).withColumn("_digest", F.sha2(content, 256))
    sentinel = F.col("_digest")
    if layout == "auto":
        staged = staged.withColumn("_array", F.when(F.col("_readable"), json_array(text, sentinel)))
        alone = F.when(F.col("_readable") & F.col("_array").isNull(), single_json_value(text, sentinel))
        staged = staged.withColumn("_doc", alone)
        records = (
            F.when(~F.col("_readable"), F.lit(None))
            .when(F.col("_array").isNotNull(), F.col("_array"))
            .when(F.col("_doc").isNull(), _records_from_lines(text, sentinel))
            .when(is_object(F.col("_doc")), F.array("_doc"))
        )
        found = (
            F.when(~F.col("_readable"), F.lit(None))
            .when(F.col("_array").isNotNull(), F.lit("array"))
            .when(F.col("_doc").isNull(), F.lit("lines"))
            .when(is_object(F.col("_doc")), F.lit("object"))
            .otherwise(F.lit("scalar"))
        )
    elif layout == "lines":
        records = F.when(F.col("_readable"), _records_from_lines(text, sentinel))
        found = F.when(F.col("_readable"), F.lit("lines"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    # The raw bytes are not needed once parsed; dropping them keeps a persisted batch small.
    return staged.withColumn("parsed", records).withColumn("layout", found).drop("_readable", "_digest", "_array", "_doc", "content")


def parse_landed_files(files: DataFrame, layout: str = "auto") -> DataFrame:
    """Adds ``records`` (array<variant>, NULL when the file fails) and the file's outcome."""
    staged = read_records(files, layout)
    valid = F.col("parsed").isNotNull() & F.forall("parsed", record_ok)
    staged = staged.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    staged = staged.withColumn("records", F.when(F.col("_valid"), F.col("parsed")))
    n_records = F.coalesce(F.size("records"), F.lit(0)).cast("bigint")
    n_periods = F.coalesce(F.size(F.filter("records", has_period)), F.lit(0)).cast("bigint")
    outcome = (
        F.when(~F.col("_valid"), F.lit("failed"))
        .when(F.col("record_count") == 0, F.lit("empty"))
        .when(F.col("period_count") == 0, F.lit("no_valid_period"))
        .otherwise(F.lit("loaded"))
    )
    code = F.when(F.col("outcome") == "no_valid_period", 400).when(F.col("outcome") == "failed", 500).otherwise(200)
    out = (
        staged.withColumn("record_count", n_records)
        .withColumn("period_count", n_periods)
        .withColumn("outcome", outcome)
        .withColumn("status_code", code.cast("int"))
        .withColumn("rows_loaded", F.when(F.col("outcome") == "loaded", F.col("period_count")).otherwise(F.lit(0)))
    )
    return out.drop("parsed", "_valid", "period_count")


def file_outcomes_frame(parsed: DataFrame) -> DataFrame:
    """One row per file version: status code, outcome, records parsed and rows loaded."""
    return parsed.select(
        "path", "modification_time", "status_code", "outcome",
        F.col("record_count").cast("bigint").alias("records"),
        F.col("rows_loaded").cast("bigint"),
    )


def flatten_record(record: Column) -> list[Column]:
    """The 24 flat columns of one record."""
    cols = []
    for name, keys, kind_name in FLAT_FIELDS:
        if kind_name == "string":
            cols.append(text_leaf(record, keys).alias(name))
        else:
            cols.append(int_leaf(record, keys, kind_name).alias(name))
    return cols


def records_in_layout(parsed: DataFrame, layout: str | None, *keep: str) -> DataFrame:
    """Records (as compact JSON text) of files that load and were read in ``layout``, or in any if it is None.

    The layout test sits inside the generator, like every file-level
    condition here, so it is never pushed below the spreading shuffle.
    """
    indexed = F.transform(
        "records", lambda r, i: F.struct(i.alias("record_index"), F.to_json(r).alias("record"))
    )
    return parsed.select(*keep, F.inline(indexed if layout is None else F.when(F.col("layout") == layout, indexed)))


def exploded_records(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per record of every file that doesn't fail: kept columns, record_index, record.

    Failed files carry a NULL array, which explodes to no rows. File-level
    conditions are kept inside the generator on purpose: a filter on a parsed
    column would be pushed below the spreading shuffle and parse every file a
    second time in the scan's task. ``inline`` over an indexed ``transform``
    is used rather than ``posexplode``, which measured an order of magnitude
    slower on arrays of variants.
    """
    indexed = F.transform("records", lambda r, i: F.struct(i.alias("record_index"), r.alias("record")))
    return parsed.select(*keep, F.inline(indexed))


def flatten_records(parsed: DataFrame, *keep: str) -> DataFrame:
    """Kept columns, record_index and the 24 flat columns, for every record of files that don't fail."""
    rows = exploded_records(parsed, *keep)
    return rows.select(*keep, F.col("record_index").cast("int"), *flatten_record(F.col("record")))


def loaded_rows(parsed: DataFrame, *keep: str) -> DataFrame:
    """The rows a load appends: records with both year and month, from files that don't fail."""
    flat = flatten_records(parsed, *keep)
    return flat.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(*keep, *FLAT_COLUMNS)


def enable_parsing(spark: SparkSession) -> None:
    """A repeated key keeps its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
