"""Reverse-geocoder responses: business areas and points of interest from JSON documents.

Bodies are parsed once into Spark's VARIANT type and navigated with JVM-side path
expressions, so a malformed document, a failed status, a missing level or an element of the
wrong kind is skipped row by row instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _vget(v: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(v, path, kind)


END_MARK = "end of document"


def _is_object(v: Column) -> Column:
    return _vget(v, "$", "map<string,variant>").isNotNull()


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def with_object(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``object``: the text as a VARIANT, null when it is not a single JSON object. Of a repeated member the last counts.

    Each step is a projection of its own that uses the one before it more than once, so Spark keeps them apart and parses
    a body once.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the first of exactly two array elements, the text must be one whole JSON value, whatever white space is around it.
    both, whole = F.col("_both"), F.col("_whole")
    return (responses
            .withColumn("_both", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARK}"]'))))
            .withColumn("_whole", F.when((_vget(both, "$[1]", "string") == END_MARK) & _vget(both, "$[2]").isNull(), _vget(both, "$[0]")))
            .withColumn("object", F.when(_is_object(whole), whole))
            .drop("_both", "_whole"))


def with_document(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc``: the document as a VARIANT, null when the text is not a single JSON object.

    A document whose only member is ``response`` holding an object is unwrapped.
    """
    obj, inner = F.col("object"), F.col("_inner")
    only_member = F.map_keys(_vget(obj, "$", "map<string,variant>")) == F.array(F.lit("response"))
    return (with_object(responses, body)
            .withColumn("_inner", F.when(only_member, _vget(obj, "$.response")))
            .withColumn("doc", F.when(_is_object(inner), inner).otherwise(obj))
            .drop("object", "_inner"))


def status_ok(doc: Column) -> Column:
    """Status is a number or digit text with a nonzero integer value; missing or other fails."""
    s = _vget(doc, "$.status")
    kind = _kind(s)
    text = _vget(doc, "$.status", "string")
    numeric = ((kind == "STRING") & text.rlike("^[0-9]+\\z")) | kind.isin(*INTEGER_KINDS) | kind.rlike(
        "^DECIMAL\\([0-9]+,0\\)$")
    value = text.try_cast("decimal(38,0)")
    return F.coalesce(numeric & value.isNotNull() & (value != 0), F.lit(False))


def regeocode(doc: Column) -> Column:
    r = _vget(doc, "$.regeocode")
    return F.when(_is_object(r), r)


def member_text(obj: Column, name: str) -> Column:
    """A member's string value, or the JSON text of any other value; null when missing."""
    m = _vget(obj, f"$.{name}")
    return F.when(_kind(m) == "STRING", _vget(m, "$", "string")).otherwise(F.to_json(m))


def with_areas(responses: DataFrame) -> DataFrame:
    """Add ``areas``: names of the objects in regeocode.addressComponent.businessAreas that have a string name.

    Empty (never null) when the document fails or any level is missing or of another kind.
    """
    doc = F.col("doc")
    comp = _vget(regeocode(doc), "$.addressComponent")
    elems = _vget(F.when(_is_object(comp), comp), "$.businessAreas", "array<variant>")
    named = F.filter(elems, lambda e: _is_object(e) & (_kind(_vget(e, "$.name")) == "STRING"))
    names = F.transform(named, lambda e: _vget(e, "$.name", "string"))
    return with_document(responses).withColumn(
        "areas", F.coalesce(F.when(status_ok(doc), names), F.array().cast("array<string>"))).drop("doc")


def response_business_areas(responses: DataFrame) -> DataFrame:
    return with_areas(responses).select("resp_id", "areas")


def geocode_pois(responses: DataFrame) -> DataFrame:
    """One row per POI object of every successful response, with its businessarea and type text."""
    doc = F.col("doc")
    objs = F.filter(_vget(regeocode(doc), "$.pois", "array<variant>"), _is_object)
    rows = with_document(responses).select("resp_id", F.explode(F.when(status_ok(doc), objs)).alias("poi"))
    return rows.select("resp_id", member_text(F.col("poi"), "businessarea").alias("businessarea"),
                       member_text(F.col("poi"), "type").alias("type"))


def bad_responses(responses: DataFrame) -> DataFrame:
    """Responses the area and POI jobs skip, with the reason: malformed, failed or incomplete."""
    doc = F.col("doc")
    reason = (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(~status_ok(doc), F.lit("failed"))
        .when(regeocode(doc).isNull(), F.lit("incomplete"))
    )
    return with_document(responses).select("resp_id", "geohash", reason.alias("reason")).where(F.col("reason").isNotNull())


def poi_business_area_counts(pois: DataFrame) -> DataFrame:
    """POIs per business-area name; a comma-joined text counts once per name, '[]' is dropped."""
    names = pois.select(F.explode(F.split(F.col("businessarea"), ",", -1)).alias("businessarea"))
    kept = names.where((F.col("businessarea") != "") & (F.col("businessarea") != "[]"))
    return kept.groupBy("businessarea").agg(F.count(F.lit(1)).alias("n"))


def poi_type_counts(pois: DataFrame) -> DataFrame:
    """Type tokens split at commas and semicolons (a pipe is not a separator; '[]' is kept)."""
    tokens = pois.select(F.explode(F.split(F.col("type"), "[,;]", -1)).alias("type"))
    return tokens.where(F.col("type") != "").groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def inferred_schema(documents: DataFrame, path: str) -> StructType:
    """The nested schema that fits all JSON documents in the one text column; ``path`` is a new folder for their text."""
    # Outside strings a line break is white space, and inside them JSON allows none.
    documents.select(F.translate(documents.columns[0], "\r\n", "  ")).write.text(path)
    return documents.sparkSession.read.json(path).schema


def regeocode_projection(responses: DataFrame, schema: StructType) -> DataFrame:
    """Each document read with a nested schema: its status as text and the regeocode member as JSON."""
    doc = F.from_json("body", schema)
    member = lambda name: doc[name] if name in schema.names else F.lit(None).cast("string")
    place = member("regeocode")
    nested = "regeocode" in schema.names and isinstance(schema["regeocode"].dataType, (StructType, ArrayType))
    return responses.select("resp_id", member("status").cast("string").alias("status"),
                            (F.to_json(place) if nested else place.cast("string")).alias("regeocode"))


# Kinds of a JSON value by how its VARIANT kind begins; all other kinds are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def schema_profile(responses: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every field path of the documents with the types found there: path, type, n (values), bodies (documents with one).

    Members are joined by dots, and ``[]`` stands for the elements of an array. The documents are walked level by level: each
    step opens all objects and arrays of one depth, and ``store`` keeps its rows (by writing a table, say), so a body is parsed once.
    """
    level = with_object(responses).where("object IS NOT NULL").select("resp_id", F.lit("").alias("path"), F.col("object").alias("value"))
    counts = None
    while True:
        value, members = F.col("value"), F.map_entries(_vget(F.col("value"), "$", "map<string,variant>"))
        dot = F.when(F.col("path") == "", "").otherwise(".")
        children = F.coalesce(
            F.transform(members, lambda m: F.struct(F.concat("path", dot, m["key"]).alias("path"), m["value"].alias("value"))),
            F.transform(_vget(value, "$", "array<variant>"), lambda v: F.struct(F.concat("path", F.lit("[]")).alias("path"), v.alias("value"))))
        kind = _kind(F.col("value"))
        named = F.coalesce(*[F.when(kind.startswith(k), F.lit(t)) for k, t in JSON_TYPES.items()], F.when(F.col("value").isNull(), "null"), F.lit("number"))
        level = store(level.select("resp_id", F.inline(children)).withColumn("type", named))
        found = level.groupBy("path", "type", "resp_id").agg(F.count("*").alias("n")).groupBy("path", "type").agg(
            F.sum("n").alias("n"), F.count("*").alias("bodies"))
        counts = found if counts is None else counts.unionAll(found)
        level = level.where("type IN ('object', 'array')")
        if level.isEmpty():
            return counts.groupBy("path", "type").agg(F.sum("n").alias("n"), F.sum("bodies").alias("bodies"))
