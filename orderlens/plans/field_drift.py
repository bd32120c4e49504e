"""Which fields payment files really hold, compared with the fixed payment schema.

The file reader turns renamed or retyped fields into NULLs without a word.  This
report finds them in the raw lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from orderlens import tables
from orderlens.functions.feed_lines import one_json_value
from orderlens.schemas import PAYMENT_FILE_SCHEMA
from orderlens.session import setting


def known_fields(schema: StructType, prefix: str = "") -> dict[str, str]:
    """JSON type of every field of a file schema; inner fields follow the outer name and a dot."""
    found = {}
    for field in schema.fields:
        name, kind = prefix + field.name, field.dataType
        if isinstance(kind, StructType):
            found |= {name: "object", **known_fields(kind, f"{name}.")}
        else:
            found[name] = "string" if isinstance(kind, StringType) else "boolean" if isinstance(kind, BooleanType) else "number"
    return found


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT that was parsed from JSON."""
    kind = F.schema_of_variant(value)
    named = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}
    plain = reduce(lambda case, name: case.when(kind == name, F.lit(named[name])), named, F.when(kind.startswith("OBJECT"), F.lit("object")))
    return plain.when(kind.startswith("ARRAY"), F.lit("array")).otherwise(F.lit("number"))


def payment_objects(lines: DataFrame) -> DataFrame:
    """Payments of the lines that hold one JSON object or an array of objects, as VARIANT column ``object``."""
    elements = F.try_variant_get("json", "$", "array<variant>")
    payments = F.when(json_type(F.col("json")) == "object", F.array("json")).when(F.forall(elements, lambda e: json_type(e) == "object"), elements)
    parsed = lines.select("file_name", "arrived_at", one_json_value("line").alias("json")).where("json is not null")
    return parsed.select("file_name", "arrived_at", F.explode(payments).alias("object"))


def _fields(objects: DataFrame, known: dict[str, str]) -> DataFrame:
    # One row per field of each object, and one per known field that it lacks.
    entries = F.map_entries(F.try_variant_get("object", "$", "map<string,variant>"))
    held = F.transform(entries, lambda e: F.struct(F.concat("prefix", e["key"]).alias("field"), json_type(e["value"]).alias("json_type"), e["value"].alias("value")))
    here = F.filter(F.array(*map(F.lit, known)), lambda name: F.regexp_extract(name, r"^(.*\.)?", 0) == F.col("prefix"))
    lacking = F.array_except(here, F.transform(entries, lambda e: F.concat("prefix", e["key"])))
    missing = F.transform(lacking, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type"), F.lit(None).cast("variant").alias("value")))
    return objects.select("file_name", "arrived_at", F.inline(F.concat(held, missing)))


def field_drift(lines: DataFrame, schema: StructType = PAYMENT_FILE_SCHEMA) -> DataFrame:
    """One row per field and JSON type found in the payments of the lines of payment files.

    ``finding`` is ``unknown_field``, ``wrong_type`` or ``expected``.  JSON null and
    absent fields (type ``missing``) are expected.  Inner fields count as missing only
    where their object exists.  Lines that are not one JSON value, or neither an object
    nor an array of objects, are left out.  If an object repeats a key, its last value counts.

    Objects are opened level by level, as deep as they go; each level is counted
    per file in every task before anything is shuffled.  The session needs a checkpoint folder.
    """
    known = known_fields(schema)
    per_file = ["field", "json_type", "file_name"]
    with setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        objects, levels = payment_objects(lines).withColumn("prefix", F.lit("")), []
        while not levels or not objects.isEmpty():
            fields = _fields(objects, known)
            levels.append(fields.groupBy(*per_file).agg(F.count("*").alias("payments"), F.min("arrived_at").alias("first_arrived_at")))
            inner = fields.where("json_type = 'object'")
            objects = inner.select("file_name", "arrived_at", F.col("value").alias("object"), F.concat("field", F.lit(".")).alias("prefix")).checkpoint()
        found = reduce(DataFrame.unionByName, levels).groupBy("field", "json_type")
        found = found.agg(F.sum("payments").alias("payments"), F.count_distinct("file_name").alias("files"), F.min("first_arrived_at").alias("first_arrived_at")).checkpoint()
    own_type = F.create_map(*(F.lit(text) for pair in known.items() for text in pair))[F.col("field")]
    finding = F.when(own_type.isNull(), "unknown_field").when(F.col("json_type").isin("null", "missing") | (F.col("json_type") == own_type), "expected")
    return found.select("field", "json_type", finding.otherwise("wrong_type").alias("finding"), "payments", "files", "first_arrived_at")


def payment_feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the newly arrived payment files that the payment schema doesn't know or types otherwise."""
    return field_drift(tables.payment_feed_lines(spark, tables_dir))
