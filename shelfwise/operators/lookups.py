"""Key lookups, availability, token validity, command screening and
referential checks.

uuid keys compare ignoring case: both sides are lower-cased and joined with a
plain equi-join, so the join stays a hash or sort-merge join on one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import collated, trim_space
from shelfwise.schemas import STAFF_ROLES


def live_rows(members: DataFrame, books: DataFrame) -> DataFrame:
    """Members and books that are not tombstoned, tagged by entity."""
    m = members.filter(F.col("deleted_at").isNull()).select(F.lit("members").alias("entity"), "id", "uuid")
    b = books.filter(F.col("deleted_at").isNull()).select(F.lit("books").alias("entity"), "id", "uuid")
    return m.unionByName(b)


def match_uuids(table: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``table`` whose uuid equals, ignoring case, a value of
    ``keys[key_col]``, with that lower-case value as ``_u``. The key set is
    usually far smaller than the table: joining it first lets AQE broadcast it
    and only matched rows are aggregated afterwards."""
    ku = keys.select(F.lower(F.col(key_col)).alias("_u")).filter(F.col("_u").isNotNull()).distinct()
    return table.join(ku, F.lower(table["uuid"]) == ku["_u"])


def uuid_index(table: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """(lower-case uuid -> smallest id) of the table rows named by the keys."""
    return match_uuids(table, keys, key_col).groupBy("_u").agg(F.min("id").alias("id"))


def lookup(keys: DataFrame, table: DataFrame, entity: str) -> DataFrame:
    """Resolve a one-column table of keys (``key``) to ids of ``table`` by uuid,
    ignoring case. One row per distinct key: entity, key, found, id."""
    k = keys.filter(F.col("key").isNotNull()).distinct()
    idx = uuid_index(table, k, "key")
    out = k.join(idx, F.lower(k["key"]) == idx["_u"], "left")
    return out.select(F.lit(entity).alias("entity"), "key",
                      F.col("id").isNotNull().alias("found"), "id")


def book_availability(keys: DataFrame, books: DataFrame) -> DataFrame:
    """For each requested book uuid (``book_uuid``): can a copy be lent now?
    Missing and tombstoned books are never available."""
    k = keys.filter(F.col("book_uuid").isNotNull()).select("book_uuid").distinct()
    live = (match_uuids(books.filter(F.col("deleted_at").isNull()), k, "book_uuid")
            .groupBy("_u").agg(F.max(F.col("copies_available") > 0).alias("avail")))
    out = k.join(live, F.lower(k["book_uuid"]) == live["_u"], "left")
    return out.select("book_uuid", F.coalesce("avail", F.lit(False)).alias("available"))


def live_active_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("deleted_at").isNull() & F.col("active"))


def valid_tokens(tokens: DataFrame, members: DataFrame, now: dt.datetime) -> DataFrame:
    """Usable tokens (not revoked, expiring strictly after ``now``) and
    whether their owner is a live, active member."""
    t = tokens.filter(~F.col("revoked") & (F.col("expires_at") > F.lit(now)))
    owners = live_active_members(members).select(F.col("id").alias("_mid"), F.lit(True).alias("_live"))
    out = t.join(owners, t["member_id"] == owners["_mid"], "left")
    return out.select("token_hash", "member_id", F.coalesce("_live", F.lit(False)).alias("owner_live"))


def actors(members: DataFrame, commands: DataFrame, col: str = "actor_uuid") -> DataFrame:
    """Live, active members named by ``commands[col]``, by lower-case uuid,
    with their role."""
    return (match_uuids(live_active_members(members), commands, col).groupBy(F.col("_u").alias("_actor"))
            .agg(F.max("role").alias("actor_role")))


def screen_commands(write_requests: DataFrame, loan_requests: DataFrame,
                    members: DataFrame) -> DataFrame:
    """Split write and loan commands into allowed and denied by the sender's
    role. Catalogue writes need staff, member writes need an admin, borrowing
    for someone else needs staff; an unknown, deleted or inactive sender is
    unauthenticated."""
    staff = F.col("actor_role").isin(*STAFF_ROLES)
    w = write_requests.select(
        F.lit("write_requests").alias("source"), "seq", "actor_uuid",
        F.when(F.col("entity").isin("books", "authors", "categories"), F.lit("staff"))
        .when(F.col("entity") == "members", F.lit("admin")).otherwise(F.lit("any")).alias("needs"))
    other = (F.col("kind") == "checkout") & F.col("member_uuid").isNotNull() \
        & (F.lower("member_uuid") != F.lower("actor_uuid"))
    l = loan_requests.select(F.lit("loan_requests").alias("source"), "seq", "actor_uuid",
                             F.when(other, F.lit("staff")).otherwise(F.lit("any")).alias("needs"))
    cmds = w.unionByName(l)
    a = actors(members, cmds)
    j = cmds.join(a, F.lower(cmds["actor_uuid"]) == a["_actor"], "left")
    permitted = (F.when(F.col("needs") == "staff", staff)
                 .when(F.col("needs") == "admin", F.col("actor_role") == "admin")
                 .otherwise(F.lit(True)))
    reason = (F.when(F.col("_actor").isNull(), F.lit("unauthenticated"))
              .when(~F.coalesce(permitted, F.lit(False)), F.lit("forbidden")))
    return j.select("source", "seq", reason.isNull().alias("allowed"), reason.alias("reason"))


# (child table, column, parent table, constraint name) of the five foreign keys
FOREIGN_KEYS = (
    ("books", "author_id", "authors", "author"),
    ("books", "category_id", "categories", "category"),
    ("loans", "member_id", "members", "member"),
    ("loans", "book_id", "books", "book"),
    ("tokens", "member_id", "members", "token_member"),
)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key names no parent row (a tombstoned parent counts
    as present): one anti join per key, unioned."""
    parts = []
    for child, col, parent, name in FOREIGN_KEYS:
        c = tables[child].select(F.col("id").alias("child_id"), F.col(col).alias("missing_id"))
        p = tables[parent].select(F.col("id").alias("_pid"))
        o = c.join(p, c["missing_id"] == p["_pid"], "left_anti")
        parts.append(o.select(F.lit(child).alias("child_table"), F.lit(name).alias("constraint"),
                              "child_id", "missing_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visible_loans(loans: DataFrame, members: DataFrame, viewer_uuid: str) -> DataFrame:
    """Loans one viewer may see: every loan for a live, active admin or
    librarian; their own loans for a member; none for an unknown, deleted or
    inactive viewer. Where several accounts carry the uuid, what any of them may see."""
    me = live_active_members(members).filter(F.lower("uuid") == F.lit(viewer_uuid.lower()))
    staff = me.select(F.coalesce(F.max(F.col("role").isin(*STAFF_ROLES)), F.lit(False))).scalar()
    own = me.select(F.col("id").alias("member_id"))
    return loans.filter(staff).unionByName(
        loans.filter(~staff).join(own, "member_id", "left_semi").select(loans.columns))


def busiest_member(loans: DataFrame, members: DataFrame) -> str | None:
    """The uuid of the live, active member with the most loans; the smallest id on ties."""
    plain = live_active_members(members).filter(F.col("role") == "member").select("id", "uuid")
    counts = loans.groupBy(F.col("member_id").alias("id")).agg(F.count("*").alias("n"))
    row = plain.join(counts, "id").orderBy(F.desc("n"), "id").first()
    return row.uuid if row else None


def find_members(members: DataFrame, tokens: DataFrame) -> DataFrame:
    """The live accounts behind each login email and each token owner id, one row per
    request and account; a request that leads to none has a null member_id. Emails compare
    as the store does: ignoring case, accents and trailing blanks."""
    live = members.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("member_id"), "active", "email")
    emails = members.select(F.lower(trim_space(F.col("email"))).alias("key")).filter("key is not null").distinct()
    by_email = emails.join(live, collated("key") == collated("email"), "left")
    ids = tokens.select("member_id").filter("member_id is not null").distinct().toDF("_id")
    by_id = ids.join(live, F.col("_id") == F.col("member_id"), "left")
    return by_email.select(F.lit("email").alias("by"), "key", "member_id", "active").unionByName(
        by_id.select(F.lit("id").alias("by"), F.col("_id").cast("string").alias("key"), "member_id", "active"))
