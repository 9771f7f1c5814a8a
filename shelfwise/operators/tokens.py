"""Refresh-token records: registration, revocation and rotation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.lookups import live_active_members
from shelfwise.operators.quality import assign_keys
from shelfwise.operators.settlement import one_by_one

TOKEN_HOURS = 168


def register_tokens(tokens: DataFrame, rows: DataFrame, now: dt.datetime,
                    hours: int = TOKEN_HOURS) -> tuple[DataFrame, DataFrame]:
    """Append tokens for ``rows`` (seq, member_id, raw): stored as lower-case
    hex SHA-256 of the UTF-8 text, expiring ``hours`` after ``now``. A hash
    already present, or taken by an earlier row, is a conflict. Returns
    (report: member_id, token_hash, expires_at, outcome; next tokens)."""
    ts = F.lit(now).cast("timestamp")
    d = rows.withColumn("token_hash", F.sha2(F.col("raw"), 256)).withColumn(
        "expires_at", ts + F.make_interval(hours=F.lit(hours)))
    held = (tokens.select(F.col("token_hash").alias("_h"))
            .join(d.select(F.col("token_hash").alias("_h")), "_h", "left_semi")
            .distinct().withColumn("_held", F.lit(True)))
    first = d.groupBy("token_hash").agg(F.min("seq").alias("_first"))
    d = d.join(first, "token_hash").join(held, d["token_hash"] == held["_h"], "left")
    ok = F.col("_held").isNull() & (F.col("seq") == F.col("_first"))
    d = d.withColumn("outcome", F.when(ok, "ok").otherwise("conflict"))
    new = d.filter(F.col("outcome") == "ok")
    keys = assign_keys(new.select("seq"), tokens, "tokens")
    added = new.join(keys, "seq").select("id", "member_id", "token_hash", "expires_at",
                                         F.lit(False).alias("revoked"), ts.alias("created_at"))
    return (d.select("member_id", "token_hash", "expires_at", "outcome"),
            tokens.unionByName(added.select(tokens.columns)))


def revoke_tokens(tokens: DataFrame, members: DataFrame | None = None,
                  hashes: DataFrame | None = None) -> DataFrame:
    """Revoke every token of the given members (``members``: id) and the
    tokens with the given hashes (``hashes``: token_hash). Unmatched keys are
    not errors. Returns the next tokens."""
    hit = F.lit(False)
    d = tokens
    if members is not None:
        m = members.select(F.col("id").alias("_m")).distinct()
        d = d.join(m, d["member_id"] == m["_m"], "left")
        hit = hit | F.col("_m").isNotNull()
    if hashes is not None:
        h = hashes.select(F.col("token_hash").alias("_h")).distinct()
        d = d.join(h, d["token_hash"] == h["_h"], "left")
        hit = hit | F.col("_h").isNotNull()
    return d.withColumn("revoked", F.col("revoked") | hit).select(tokens.columns)


def _exchange(pair: dict, issued: dict, spent: set) -> tuple[str, int | None]:
    """Outcome and owner of one exchange. ``issued`` holds the owners of tokens handed out by
    earlier ones, ``spent`` the tokens that those took in."""
    old, new = pair["old_hash"], pair["new_hash"]
    owner = issued.get(old, pair["owner"])
    if old in spent:
        return "reused", owner
    if pair["rule"] and old not in issued:
        return pair["rule"], owner
    if new is None:
        return "invalid", owner
    if pair["held"] or new in issued:
        return "conflict", owner
    spent.add(old)
    issued[new] = owner
    return "ok", owner


def rotate_tokens(tokens: DataFrame, members: DataFrame, pairs: DataFrame, now: dt.datetime,
                  hours: int = TOKEN_HOURS) -> tuple[DataFrame, DataFrame]:
    """Exchange old tokens for new ones, as if one by one in order of seq, so that a token
    handed out by one pair can be exchanged by a later one. ``pairs``: seq (unique), old_hash,
    new_raw.

    Outcomes: not_found (no such token yet), reused (revoked before or already exchanged: a
    sign of theft), unauthenticated (expired, or its owner is not live and active), invalid
    (no new token given), conflict (the new token exists already), ok. Only ok changes
    anything: the old token is revoked and the new one registered. Returns (outcomes: seq,
    outcome, member_id of the old token's owner, new_hash if ok; next tokens)."""
    asked = pairs.select("seq", "old_hash", "new_raw", F.sha2("new_raw", 256).alias("new_hash")).checkpoint()
    owners = live_active_members(members).select(F.col("id").alias("_owner")).distinct()
    named = asked.select(F.explode(F.array("old_hash", "new_hash")).alias("token_hash"))
    usable = ~F.col("revoked") & (F.col("expires_at") > F.lit(now)) & F.col("_owner").isNotNull()
    known = (tokens.join(named, "token_hash", "left_semi").join(owners, F.col("member_id") == F.col("_owner"), "left")
             .groupBy("token_hash").agg(
                 F.coalesce(F.min(F.when(usable, F.col("member_id"))), F.min("member_id")).alias("owner"),
                 F.when(F.bool_or(usable), "").when(F.bool_or("revoked"), "reused")
                 .otherwise("unauthenticated").alias("rule")))
    cases = (asked.drop("new_raw").join(known.withColumnRenamed("token_hash", "old_hash"), "old_hash", "left")
             .join(known.select(F.col("token_hash").alias("new_hash"), F.lit(1).alias("held")), "new_hash", "left")
             .withColumn("rule", F.coalesce("rule", F.lit("not_found"))).checkpoint())
    settled = one_by_one(cases, ("old_hash", "new_hash"), lambda: ({}, set()), _exchange,
                         "outcome string, member_id long").checkpoint()
    done = asked.join(settled, "seq")
    ok = done.filter("outcome = 'ok'")
    _, grown = register_tokens(tokens, ok.select("seq", "member_id", F.col("new_raw").alias("raw")), now, hours)
    outcomes = done.select("seq", "outcome", "member_id", F.when(F.col("outcome") == "ok", F.col("new_hash")).alias("new_hash"))
    return outcomes, revoke_tokens(grown, hashes=ok.select(F.col("old_hash").alias("token_hash")))
