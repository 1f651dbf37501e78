"""Decoding and validation of storage records.

A record is rejected with the first rule that it fails:

====  ==========================================================================
A0    It isn't a JSON object, or a label or metric is invalid.
A1    ``identifier`` or ``capacity_gb`` is missing.
A2    ``organization_id`` is missing.
A3    A live storage of the organization has the identifier, and it isn't exempt.
A4    ``capacity_gb`` doesn't match the unsigned number pattern.
A5    ``used_gb`` is present and doesn't match that pattern.
A6    A size matches the pattern but can't be parsed (``1,5``) or is too large.
====  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions import json_records, json_text
from stowline.functions.numbers import gb_to_bytes, is_decimal
from stowline.functions.rules import first_failure
from stowline.operators.columns import with_columns_evaluated_once
from stowline.operators.labels import Labels, is_undeclared

# The allowed enum labels of each column, in order. "Tape, Object" is a single label.
DEFAULT_LABELS: Labels = {
    "storage_type": ("SAN", "NAS", "Object"),
    "media_type": ("HDD", "SSD", "Tape, Object"),
    "capacity_type": ("Raw", "Usable"),
    "raid_level": ("0", "1", "5", "6", "10"),
}

# The JSON keys of a record, in validation order. Column names are the lowercased keys.
PAYLOAD_KEYS = (
    "organization_id",
    "identifier",
    "storage_type",
    "capacity_gb",
    "used_gb",
    "LUN",
    "pool",
    "raid_level",
    "label",
    "description",
    "mean_disk_latency",
    "peak_disk_latency",
    "media_type",
    "used_for",
    "file_system",
    "mean_throughput",
    "peak_throughput",
    "mean_iops",
    "peak_iops",
    "access_frequency",
    "dns_name",
    "capacity_type",
)
METRIC_KEYS = tuple(key for key in PAYLOAD_KEYS if key.startswith(("mean_", "peak_")))
# The fields persisted for an accepted record, with sizes in bytes.
STORED_FIELDS = tuple(key.lower().replace("_gb", "_bytes") for key in PAYLOAD_KEYS)

# The unit written to stored usage documents for each metric.
DEFAULT_UNITS = {"iops": "ps", "throughput": "ms", "disk_latency": "bps"}

# The required size format: digits, optionally followed by any one character and more digits.
_SIZE_PATTERN = r"(?s)\A[0-9]++(?:.[0-9]++)?\z"


def decode(
    records: DataFrame, labels: Labels, payload_col: str = "payload"
) -> DataFrame:
    """Parse a JSON column into 22 typed columns and add ``bad_field``.

    ``bad_field`` names the first field that fails conversion, or is ``'payload'`` if the text is
    not a JSON object. All the fields of such a record are null.
    """
    parsed = with_columns_evaluated_once(
        records, _texts=json_records.texts(payload_col, PAYLOAD_KEYS)
    )
    return decode_text_fields(parsed, labels, "_texts").drop("_texts")


def decode_text_fields(
    records: DataFrame, labels: Labels, struct_col: str
) -> DataFrame:
    """Like :func:`decode`, for records already parsed into a struct of string fields."""
    failure_conditions = {"payload": F.isnull(struct_col)}
    for key in PAYLOAD_KEYS:
        if key in labels:
            failure_conditions[key] = is_undeclared(
                F.col(f"{struct_col}.{key}"), labels[key]
            )
        elif key in METRIC_KEYS:
            failure_conditions[key] = ~is_decimal(f"{struct_col}.{key}")
    cast_exprs = [
        f"CAST(_sound.{key} AS {'double' if key in METRIC_KEYS else 'string'}) AS {key.lower()}"
        for key in PAYLOAD_KEYS
    ]
    return (
        with_columns_evaluated_once(
            records, bad_field=first_failure(failure_conditions)
        )
        .withColumn("_sound", F.expr(f"if(bad_field IS NULL, {struct_col}, NULL)"))
        .selectExpr("* EXCEPT (_sound)", *cast_exprs)
    )


def check(decoded: DataFrame) -> DataFrame:
    """Apply the validation rules that depend only on the record and its ``excluded_name``.

    Adds ``own_rule`` (the first failed rule other than A3), the sizes ``capacity_bytes`` and
    ``used_bytes``, and ``exempt``, which is true if the identifier skips the uniqueness check.
    """
    own_rule = first_failure(
        {
            "A0": F.isnotnull("bad_field"),
            "A1": F.expr("identifier IS NULL OR capacity_gb IS NULL"),
            "A2": F.isnull("organization_id"),
            "A4": ~F.col("capacity_gb").rlike(_SIZE_PATTERN),
            "A5": ~F.col("used_gb").rlike(_SIZE_PATTERN),
            "A6": F.expr(
                "capacity_bytes IS NULL OR used_gb IS NOT NULL AND used_bytes IS NULL"
            ),
        }
    )
    with_sizes = decoded.withColumns(
        {
            "capacity_bytes": gb_to_bytes(F.col("capacity_gb")),
            "used_bytes": gb_to_bytes(F.col("used_gb")),
            "exempt": is_exempt(),
        }
    )
    return with_sizes.withColumn("own_rule", own_rule)


def is_exempt() -> Column:
    """Whether ``identifier`` equals ``excluded_name``, treating a null ``excluded_name`` as ''."""
    return F.expr("identifier <=> coalesce(excluded_name, '')")


def resolve_failed_rule(name_taken: Column) -> Column:
    """Return a record's first failed rule, combining ``own_rule`` with the uniqueness check (A3)."""
    return F.least("own_rule", F.when(name_taken & ~F.col("exempt"), "A3"))


def status_from_rule(rule: Column | str) -> Column:
    return F.when(F.isnull(rule), "Success").otherwise("Failed")


def build_usage_document(units: Mapping[str, str] = DEFAULT_UNITS) -> Column:
    """Serialize a decoded record's metrics and access frequency as one nested JSON document."""
    metric_structs = [
        F.struct(
            F.expr(f"mean_{metric} AS mean_value"),
            F.expr("CAST(NULL AS string) AS acceptability"),
            F.expr(f"peak_{metric} AS peak_value"),
            F.lit(unit).alias("unit"),
        ).alias(metric)
        for metric, unit in units.items()
    ]
    frequency = F.expr("struct(access_frequency AS acceptability) AS access_frequency")
    return json_text.document(*metric_structs, frequency)
