"""Parsing raw write-command bodies.

A body is judged the way the application decodes JSON: one object, known
field names (matched ignoring case), values of the declared JSON type (null
fits any field), nothing but white space after the object, at most 1 MiB.
The checks use Spark's variant parser: ``try_parse_json`` reads the first
value. A body holds nothing else exactly if ``[body]`` has one element and
``[body,0]`` has two. Where a field name is repeated, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BODY_BYTES = 1_048_576

S, I, N, B = "string", "integer", "number", "boolean"

_BOOK = {"title": S, "isbn": S, "author_uuid": S, "category_uuid": S, "summary": S,
         "language": S, "year": I, "copies_total": I, "price": N}
_AUTHOR = {"last_name": S, "first_name": S, "nationality": S, "birth_date": S, "biography": S}
_CATEGORY = {"name": S, "description": S}

# Allowed fields and their JSON types per (entity, method).
FIELDS: dict[tuple[str, str], dict[str, str]] = {
    **{("books", m): _BOOK for m in ("POST", "PUT", "PATCH")},
    **{("authors", m): _AUTHOR for m in ("POST", "PUT", "PATCH")},
    **{("categories", m): _CATEGORY for m in ("POST", "PUT", "PATCH")},
    ("members", "POST"): {"email": S, "password_hash": S, "last_name": S, "first_name": S, "role": S},
    ("members", "PUT"): {"last_name": S, "first_name": S},
    ("members", "PATCH"): {"last_name": S, "first_name": S, "role": S, "active": B},
}

# Variant types accepted for each declared JSON type (VOID is JSON null).
_TYPES = {
    S: ("STRING",),
    I: ("TINYINT", "SMALLINT", "INT", "BIGINT"),
    N: ("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT", "DECIMAL"),
    B: ("BOOLEAN",),
}


def _type_map() -> Column:
    """map('<entity> <method> <field>' -> json type) over every allowed field."""
    kv: list[Column] = []
    for (entity, method), fields in FIELDS.items():
        for name, typ in fields.items():
            kv += [F.lit(f"{entity} {method} {name}"), F.lit(typ)]
    return F.create_map(*kv)


def _accepts(typ: Column, vtype: Column) -> Column:
    base = F.regexp_extract(vtype, r"^([A-Z]+)", 1)
    cond = base == F.lit("VOID")
    for t, names in _TYPES.items():
        cond = cond | ((typ == F.lit(t)) & base.isin(*names))
    return cond


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted), ``accepted``, ``one_object`` (whether the
    body is one JSON object and nothing else) and ``fields`` (array of (lower-case
    name, variant value)). Lets the session's JSON parser accept repeated names."""
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    v = F.try_parse_json(body)

    def elements(*more: str) -> Column:
        text = F.concat(F.lit("["), body, *map(F.lit, more), F.lit("]"))
        return F.coalesce(F.array_size(F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")), F.lit(0))

    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    fields = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    prefix = F.concat(F.col("entity"), F.lit(" "), F.col("method"), F.lit(" "))
    tmap = _type_map()
    d = requests.withColumn("fields", fields)

    def typ_of(f: Column) -> Column:
        return F.try_element_at(tmap, F.concat(prefix, f["name"]))

    unknown = F.exists("fields", lambda f: typ_of(f).isNull())
    wrong = F.exists("fields", lambda f: ~_accepts(typ_of(f), F.schema_of_variant(f["value"])))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    trailing = (elements() != 1) | (elements(",0") != 2)
    reason = (F.when(F.col("method") == "DELETE", F.lit(None))
              .when(F.octet_length(body) > MAX_BODY_BYTES, F.lit("too_large"))
              .when(body.isNull() | body.rlike(r"^[\s\p{Z}\x{0085}]*\z"), F.lit("empty"))
              .when(~is_object, F.lit("malformed"))
              .when(unknown, F.lit("unknown_field"))
              .when(wrong, F.lit("wrong_type"))
              .when(trailing, F.lit("trailing")))
    d = d.withColumn("one_object", is_object & ~trailing)
    d = d.withColumn("reason", reason.cast("string")).withColumn("accepted", F.col("reason").isNull())
    # a single parse is kept for extraction (the variant column)
    return d.withColumn("_v", F.when(F.col("accepted"), v))


def field(name: str, typ: str = "string") -> Column:
    """Value of a body field (last occurrence, names ignoring case) as a Spark
    type; null when absent or JSON null. Works on ``parse_bodies`` output."""
    hits = F.filter("fields", lambda f: f["name"] == F.lit(name))
    val = F.try_element_at(hits, F.lit(-1))["value"]
    return F.try_variant_get(val, "$", typ)


def has_field(name: str) -> Column:
    return F.exists("fields", lambda f: f["name"] == F.lit(name))


def ingest(requests: DataFrame) -> DataFrame:
    """(seq, entity, method, accepted, reason) for every write request."""
    return parse_bodies(requests).select("seq", "entity", "method", "accepted", "reason")


def typed(parsed: DataFrame, entity: str) -> DataFrame:
    """Accepted, non-DELETE commands of one entity with typed fields (every
    field of the entity, null when absent)."""
    names: dict[str, str] = {}
    for (e, _), fields in FIELDS.items():
        if e == entity:
            names.update(fields)
    spark_type = {S: "string", I: "bigint", N: "double", B: "boolean"}
    cols = [field(n, spark_type[t]).alias(n) for n, t in names.items()]
    return (parsed.filter((F.col("entity") == entity) & F.col("accepted") & (F.col("method") != "DELETE"))
            .select("seq", "received_at", "actor_uuid", "method", "target_uuid", *cols))
