"""Write commands settled as if they had been applied one by one.

Whether a command is accepted can depend on earlier ones: they delete the row it names or
refers to, take or free the unique value it asks for, or add and move the books that keep an
author from being deleted. What doesn't depend on others is judged before, for all commands
at once. The rest share something: a row, a unique value, a reference. Commands linked that
way form families that can't influence each other, so families are settled in parallel and
only the commands within one in order. Authors and categories that a book nobody touches
refers to can't be deleted and so link nobody.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One command: what it does, the outcome its own fields lead to (null: none yet), the row it
# names, the unique value it asks for and how many rows hold that at the start, the value and
# references of the named row at the start, its own references, and how many rows refer to
# the one it deletes.
CASE = ("seq long, kind string, rule string, target string, value string, holders long, had string, "
        "author string, category string, had_author string, had_category string, children long")
_SHARED = ("target", "value", "had", "author", "category", "had_author", "had_category")
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


def families(cases: DataFrame, shared: tuple[str, ...] = _SHARED) -> DataFrame:
    """seq and family of all commands; those that share anything in the columns ``shared``,
    also through others, are in one family. Each round hands the smallest number on, and what
    that number's own command has got to, until none changes: a chain of commands takes as
    many rounds as its length has binary digits."""
    links = cases.select("seq", F.explode(F.array_compact(F.array(*shared))).alias("shared"))
    common = links.groupBy("shared").agg(F.count_distinct("seq").alias("n")).filter("n > 1").select("shared")
    links = links.join(common, "shared").distinct().checkpoint()
    known = cases.select("seq", F.col("seq").alias("family")).checkpoint()
    before = None
    while True:
        least = links.join(known, "seq").groupBy("shared").agg(F.min("family").alias("least"))
        new = links.join(least, "shared").groupBy("seq").agg(F.min("least").alias("least"))
        nearer = known.join(new, "seq", "left").select("seq", F.least("family", "least").alias("near"))
        known = nearer.join(known.toDF("near", "beyond"), "near") \
            .select("seq", F.least("near", "beyond").alias("family")).checkpoint()
        total = known.agg(F.sum("family").cast("string")).first()[0]
        if total == before:
            return known
        before = total


def _settle(case: dict, gone: set, current: dict, change: Counter) -> str:
    """The outcome of one command, whose effects are kept in the last three arguments."""
    target, kind, rule = case["target"], case["kind"], case["rule"]
    if kind != "insert" and (target is None or target in gone):
        return "not_found"
    if rule == "invalid":
        return rule
    if rule == "not_found" or case["author"] in gone or case["category"] in gone:
        return "not_found"
    before = current.get(target, (case["had"], case["had_author"], case["had_category"])) if target else (None,) * 3
    asked = case["value"]
    if rule == "conflict" or asked and case["holders"] + change[asked] > (asked == before[0]):
        return "conflict"
    if kind == "delete" and case["children"] + change[target] > 0:
        return "conflict"
    after = before
    if kind == "insert" or kind == "update":
        after = tuple(new or old for new, old in zip((asked, case["author"], case["category"]), before))
        current[target] = after
    elif kind == "delete":
        after = (None,) * 3
    if kind in ("delete", "soft delete"):
        gone.add(target)
    change.subtract(before)
    change.update(after)
    return "ok"


def one_by_one(cases: DataFrame, shared: tuple[str, ...], start: Callable[[], tuple],
               settle_one: Callable[..., tuple], result: str) -> DataFrame:
    """seq and the columns ``result`` (long or string) of every case, as ``settle_one`` returns
    them when given the cases in order of seq. Each family (see ``families``) passes through
    its task in order, with a state of its own that ``start`` makes; only that is held."""
    schema = f"seq long, {result}"
    names, types = zip(*(column.split() for column in schema.split(", ")))

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, state = None, start()
        for batch in batches:
            rows = []
            for case in batch.to_pylist():
                if case["family"] != family:
                    family, state = case["family"], start()
                rows.append((case["seq"], *settle_one(case, *state)))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, _ARROW_TYPES[kind]) for column, kind in zip(columns, types)], names=list(names))

    return cases.join(families(cases, shared), "seq").repartition("family").sortWithinPartitions("family", "seq") \
        .mapInArrow(in_order, schema)


def settle(cases: DataFrame) -> DataFrame:
    """seq and outcome of every command (see ``CASE``), equal to settling them one by one in
    order of seq."""
    return one_by_one(cases, _SHARED, lambda: (set(), {}, Counter()),
                      lambda case, *state: (_settle(case, *state),), "outcome string")


def with_holders(cases: DataFrame, table: DataFrame, held: str, name: str, alike: callable = F.col) -> DataFrame:
    """``cases`` with ``value`` and ``had`` as names that are equal exactly if the values are
    alike, and in ``holders`` how many rows of ``table`` hold the value in ``held``."""
    raw = cases.select(F.explode(F.array("value", "had")).alias("raw")).filter("raw is not null")
    names = raw.groupBy(alike("raw").alias("_v")).agg(F.concat(F.lit(f"{name} "), F.min("raw")).alias("_name"))
    count = table.select(alike(held).alias("_v")).join(names.select("_v"), "_v", "left_semi").groupBy("_v") \
        .agg(F.count("*").alias("_n"))
    names = names.join(count, "_v", "left").checkpoint()
    value, had = names.toDF("_v1", "_value", "_holders"), names.drop("_n").toDF("_v2", "_had")
    return cases.join(value, alike("value") == F.col("_v1"), "left").join(had, alike("had") == F.col("_v2"), "left") \
        .withColumns({"value": F.col("_value"), "had": F.col("_had"), "holders": F.coalesce("_holders", F.lit(0))}) \
        .drop("_v1", "_v2", "_value", "_had", "_holders")


def row_key(entity: str, column: str) -> Column:
    return F.concat(F.lit(f"{entity} "), F.col(column))


def contested(cases: DataFrame, books: DataFrame) -> DataFrame:
    """``cases`` of all entities, where deletes of authors and categories that an untouched
    book refers to are refused beforehand, and references to those are left out."""
    deletes = cases.filter("kind = 'delete'").select("target").distinct()
    touched = cases.filter("kind = 'update'").select(F.col("target").alias("book")).distinct().withColumn("moves", F.lit(1))
    refs = books.select(row_key("books", "id").alias("book"), F.explode(
        F.array(row_key("authors", "author_id"), row_key("categories", "category_id"))).alias("target"))
    counts = refs.join(deletes, "target", "left_semi").join(touched, "book", "left").groupBy("target").agg(
        F.count("*").alias("_children"), F.count("moves").alias("_moving"))
    counts = deletes.join(counts, "target", "left").na.fill(0).checkpoint()
    fixed = (F.col("kind") == "delete") & (F.col("_children") > F.col("_moving"))
    cases = cases.join(counts, "target", "left").withColumns({
        "children": F.coalesce("_children", F.lit(0)),
        "rule": F.when(fixed, F.lit("conflict")).otherwise(F.col("rule"))}).drop("_children", "_moving")
    open_ = counts.filter("_children = _moving").select("target")
    for name in ("author", "category", "had_author", "had_category"):
        cases = cases.join(open_.toDF("_open"), F.col(name) == F.col("_open"), "left") \
            .withColumn(name, F.col("_open")).drop("_open")
    return cases
