"""Field rules for parsed write commands.

A rule set maps each field to an ordered list of (error, failing condition).
For every row the first failing rule of each field is its error; a row with
any error is rejected and reported with one (field, error) pair per failing
field. The whole check is one projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.checks import clean_email, clean_isbn, is_email, is_isbn13, is_iso_date, is_uuid
from shelfwise.functions.text import is_blank
from shelfwise.schemas import ROLES

Rules = dict[str, list[tuple[str, Column]]]


def _c(name: str) -> Column:
    return F.col(name)


def required(f):
    return ("required", is_blank(f))


def max_len(f, n):
    return ("max_length", F.coalesce(F.char_length(f) > n, F.lit(False)))


def in_range(f, lo, hi):
    return ("range", ~F.coalesce(F.col(f).between(lo, hi), F.lit(False)))


def optional_range(f, lo, hi):
    return ("range", F.col(f).isNotNull() & ~F.col(f).between(lo, hi))


def rules_for(entity: str, partial: bool = False) -> Rules:
    """Rules of an entity. In a partial update (PATCH) only supplied fields
    are checked: a null field means "leave alone"."""
    if entity == "books":
        r: Rules = {
            "title": [required("title"), max_len("title", 255)],
            "isbn": [required("isbn"), ("isbn", ~is_isbn13(clean_isbn("isbn")))],
            "author_uuid": [required("author_uuid"), ("uuid", ~is_uuid("author_uuid"))],
            "category_uuid": [required("category_uuid"), ("uuid", ~is_uuid("category_uuid"))],
            "year": [in_range("year", 1400, 2200)],
            "copies_total": [in_range("copies_total", 1, 100000)],
            "price": [("min", F.coalesce(_c("price") < 0, F.lit(False)))],
            "language": [max_len("language", 50)],
        }
    elif entity == "authors":
        bd = _c("birth_date")
        r = {"last_name": [required("last_name"), max_len("last_name", 100)],
             "first_name": [max_len("first_name", 100)],
             "nationality": [max_len("nationality", 100)],
             "birth_date": [("date", bd.isNotNull() & (bd != "") & ~is_iso_date(bd))]}
    elif entity == "categories":
        r = {"name": [required("name"), max_len("name", 100)],
             "description": [max_len("description", 500)]}
    elif entity == "members":
        r = {"email": [required("email"), ("email", ~is_email(clean_email("email")))],
             "last_name": [required("last_name"), max_len("last_name", 100)],
             "first_name": [required("first_name"), max_len("first_name", 100)],
             "role": [("one_of", ~is_blank("role") & ~F.coalesce(_c("role").isin(*ROLES), F.lit(False)))]}
    else:
        raise ValueError(entity)
    if partial:
        r = {f: [(e, _c(f).isNotNull() & cond) for e, cond in rs] for f, rs in r.items()}
    return r


def first_errors(rules: Rules) -> Column:
    """Array of (field, error) for every field whose rules fail, with that
    field's first failing rule."""
    items = []
    for f, rs in rules.items():
        err = None
        for name, cond in rs:
            c = F.coalesce(cond, F.lit(False))
            err = F.when(c, F.lit(name)) if err is None else err.when(c, F.lit(name))
        items.append(F.struct(F.lit(f).alias("field"), err.alias("error")))
    return F.filter(F.array(*items), lambda s: s["error"].isNotNull())


def validate(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects as seq, field, error)."""
    d = df.withColumn("_errors", first_errors(rules))
    valid = d.filter(F.size("_errors") == 0).drop("_errors")
    rejects = d.filter(F.size("_errors") > 0).select("seq", F.inline("_errors"))
    return valid, rejects
