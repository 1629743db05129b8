"""The flat delay table: column names, their JSON paths in a raw record, and types.

Everything that needs the 24 columns (the flattener, the table DDL, the
readers, the profile and de-duplication jobs) derives them from ``FLAT_FIELDS``
so the layout is declared once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name, path of JSON keys inside one raw record, and Spark type, in table order.
FLAT_FIELDS: list[tuple[str, tuple[str, ...], str]] = [
    ("airport_code", ("Airport", "Code"), "string"),
    ("airport_name", ("Airport", "Name"), "string"),
    ("time_label", ("Time", "Label"), "string"),
    ("year", ("Time", "Year"), "int"),
    ("month", ("Time", "Month"), "int"),
    ("month_name", ("Time", "Month Name"), "string"),
    ("delay_carrier_count", ("Statistics", "# of Delays", "Carrier"), "int"),
    ("delay_late_aircraft_count", ("Statistics", "# of Delays", "Late Aircraft"), "int"),
    ("delay_national_system_count", ("Statistics", "# of Delays", "National Aviation System"), "int"),
    ("delay_security_count", ("Statistics", "# of Delays", "Security"), "int"),
    ("delay_weather_count", ("Statistics", "# of Delays", "Weather"), "int"),
    ("carriers_names", ("Statistics", "Carriers", "Names"), "string"),
    ("carriers_total", ("Statistics", "Carriers", "Total"), "int"),
    ("flights_cancelled", ("Statistics", "Flights", "Cancelled"), "int"),
    ("flights_delayed", ("Statistics", "Flights", "Delayed"), "int"),
    ("flights_diverted", ("Statistics", "Flights", "Diverted"), "int"),
    ("flights_on_time", ("Statistics", "Flights", "On Time"), "int"),
    ("flights_total", ("Statistics", "Flights", "Total"), "int"),
    ("minutes_carrier", ("Statistics", "Minutes Delayed", "Carrier"), "bigint"),
    ("minutes_late_aircraft", ("Statistics", "Minutes Delayed", "Late Aircraft"), "bigint"),
    ("minutes_national_system", ("Statistics", "Minutes Delayed", "National Aviation System"), "bigint"),
    ("minutes_security", ("Statistics", "Minutes Delayed", "Security"), "bigint"),
    ("minutes_total", ("Statistics", "Minutes Delayed", "Total"), "bigint"),
    ("minutes_weather", ("Statistics", "Minutes Delayed", "Weather"), "bigint"),
]

FLAT_COLUMNS: list[str] = [name for name, _, _ in FLAT_FIELDS]

INTEGER_COLUMNS: list[str] = [name for name, _, kind in FLAT_FIELDS if kind in ("int", "bigint")]

TEXT_COLUMNS: list[str] = [name for name, _, kind in FLAT_FIELDS if kind == "string"]

# The 18 columns that come from the Statistics group.
STATISTICS_COLUMNS: list[str] = [name for name, path, _ in FLAT_FIELDS if path[0] == "Statistics"]

# Groups whose value must be an object, or one of the empty values, for a file to load.
RECORD_GROUPS: list[tuple[str, ...]] = [
    ("Airport",),
    ("Time",),
    ("Statistics",),
    ("Statistics", "# of Delays"),
    ("Statistics", "Carriers"),
    ("Statistics", "Flights"),
    ("Statistics", "Minutes Delayed"),
]

PARTITION_COLUMNS = ["year", "month"]

# Data columns in catalog order: partition keys move to the end.
TABLE_DATA_COLUMNS: list[str] = [c for c in FLAT_COLUMNS if c not in PARTITION_COLUMNS]

# Where a stored row came from. A table has these columns if it was created to keep them; its
# readers see the 24 flat columns either way.
ORIGIN_COLUMNS = {"source_file": "string", "source_time": "timestamp"}

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}

FLAT_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind], True) for name, _, kind in FLAT_FIELDS])


def flat_ddl() -> str:
    """The flat schema as a DDL string, in flatten order."""
    return ", ".join(f"`{name}` {kind}" for name, _, kind in FLAT_FIELDS)


def table_ddl_columns(origin: bool = False) -> str:
    """Column list for CREATE TABLE: data columns first, then the row's origin if kept, partition keys last."""
    kinds = {name: kind for name, _, kind in FLAT_FIELDS} | ORIGIN_COLUMNS
    return ", ".join(f"`{c}` {kinds[c]}" for c in [*TABLE_DATA_COLUMNS, *(ORIGIN_COLUMNS if origin else []), *PARTITION_COLUMNS])


def json_path(keys: tuple[str, ...]) -> str:
    """A variant path such as $['Statistics']['# of Delays']['Carrier']."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)
