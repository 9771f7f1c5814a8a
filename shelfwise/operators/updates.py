"""Full (PUT) and partial (PATCH) updates of catalogue and member rows.

Commands are first judged by themselves: a PUT supplies every editable field, '' or 0 when
omitted, a PATCH only its non-null ones, and only supplied fields are checked. Which of them
are accepted is settled with all other write commands (``writes``). Accepted commands apply
in ``seq`` order: each field ends with the value of the latest one that supplies it.
That is one ``max_by`` aggregate per target row, then one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.checks import clean_isbn
from shelfwise.functions.text import trim_space
from shelfwise.operators.catalog import MAX_PRICE, first_outcome
from shelfwise.operators.lookups import match_uuids
from shelfwise.operators.validation import first_errors, rules_for

# Editable fields per entity and their Spark types in typed commands.
EDITABLE: dict[str, dict[str, str]] = {
    "books": {"title": "string", "isbn": "string", "author_uuid": "string", "category_uuid": "string",
              "year": "bigint", "copies_total": "bigint", "summary": "string", "price": "double",
              "language": "string"},
    "authors": {"last_name": "string", "first_name": "string", "nationality": "string",
                "birth_date": "string", "biography": "string"},
    "categories": {"name": "string", "description": "string"},
    "members": {"last_name": "string", "first_name": "string", "role": "string", "active": "boolean"},
}
PUT_MEMBER_FIELDS = ("last_name", "first_name")
TOMBSTONED = ("books", "members")


def _put_defaults(entity: str) -> dict[str, Column]:
    out = {}
    for f, t in EDITABLE[entity].items():
        if entity == "members" and f not in PUT_MEMBER_FIELDS:
            continue
        zero = F.lit("") if t == "string" else F.lit(0).cast(t) if t != "boolean" else None
        if zero is not None:
            out[f] = F.when(F.col("method") == "PUT", F.coalesce(F.col(f), zero)).otherwise(F.col(f))
    return out


def _resolve_id(d: DataFrame, table: DataFrame, uuid_col: str, out: str) -> DataFrame:
    idx = match_uuids(table, d, uuid_col).groupBy(F.col("_u").alias(f"_{out}_u")).agg(F.min("id").alias(out))
    return d.join(idx, F.lower(F.col(uuid_col)) == F.col(f"_{out}_u"), "left").drop(f"_{out}_u")


def judged_updates(entity: str, table: DataFrame, cmds: DataFrame, refs: dict[str, DataFrame]) -> DataFrame:
    """Typed PUT and PATCH commands with the row they name (``target_id``, null if there is no
    live one), clean values and the outcome that they lead to by themselves, null if none.
    ``refs`` holds authors and categories for book references."""
    live = table.filter(F.col("deleted_at").isNull()) if entity in TOMBSTONED else table
    d = cmds.withColumns(_put_defaults(entity))
    if entity == "categories":
        d = d.withColumns({"name": trim_space("name"), "description": trim_space("description")})
    d = _resolve_id(d, live, "target_uuid", "target_id")
    full, part = rules_for(entity), rules_for(entity, partial=True)
    if entity == "members":
        full = {k: v for k, v in full.items() if k in PUT_MEMBER_FIELDS}
        part = {k: v for k, v in part.items() if k in EDITABLE["members"]}
    errs = F.when(F.col("method") == "PATCH", first_errors(part)).otherwise(first_errors(full))
    d = d.withColumn("_nerr", F.size(errs))
    ref_missing = F.lit(False)
    if entity == "books":
        d = d.withColumn("isbn", clean_isbn("isbn"))
        d = _resolve_id(d, refs["authors"], "author_uuid", "author_id")
        d = _resolve_id(d, refs["categories"], "category_uuid", "category_id")
        ref_missing = ((F.col("author_uuid").isNotNull() & F.col("author_id").isNull())
                       | (F.col("category_uuid").isNotNull() & F.col("category_id").isNull()))
    invalid = F.col("_nerr") > 0
    if entity == "books":  # the table cannot hold a larger price
        invalid = invalid | F.coalesce(F.col("price") > MAX_PRICE, F.lit(False))
    short = F.lit(False)
    if entity == "books":
        lent = table.select(F.col("id").alias("target_id"), (F.col("copies_total") - F.col("copies_available")).alias("_lent"))
        d = d.join(lent, "target_id", "left")
        short = F.col("copies_total") < F.col("_lent")
    return d.withColumn("outcome", first_outcome((invalid, "invalid"), (ref_missing, "not_found"), (short, "conflict")))


def updated(entity: str, table: DataFrame, ok: DataFrame) -> DataFrame:
    """The next table after accepted, judged commands."""
    fields = [f for f in EDITABLE[entity] if f not in ("author_uuid", "category_uuid")]
    if entity == "books":
        fields += ["author_id", "category_id"]
    latest = ok.groupBy("target_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_n_{f}") for f in fields],
        F.max("received_at").alias("_at"))
    j = table.join(latest, table["id"] == latest["target_id"], "left")
    new_vals = {}
    for f in fields:
        v = F.col(f"_n_{f}")
        if entity == "authors" and f == "birth_date":
            v = F.when(v == "", F.lit(None).cast("date")).otherwise(F.try_to_date(v, "yyyy-MM-dd"))
            new_vals[f] = F.when(F.col("_n_birth_date").isNotNull(), v).otherwise(F.col(f))
            continue
        new_vals[f] = F.coalesce(v.cast(table.schema[f].dataType), F.col(f))
    if entity == "books":
        lent = F.col("copies_total") - F.col("copies_available")
        new_vals["copies_available"] = F.when(F.col("_n_copies_total").isNotNull(),
                                              F.col("_n_copies_total") - lent).otherwise(F.col("copies_available"))
    exprs = {c: new_vals.get(c, F.col(c)) for c in table.columns}
    changed = None
    for c in new_vals:
        diff = ~exprs[c].eqNullSafe(F.col(c))
        changed = diff if changed is None else (changed | diff)
    # an update that changes nothing is ok but leaves updated_at alone
    exprs["updated_at"] = F.when(changed, F.col("_at")).otherwise(F.col("updated_at"))
    return j.select(*[exprs[c].alias(c) for c in table.columns])
