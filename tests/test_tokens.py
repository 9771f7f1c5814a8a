"""Token exchange against a model that handles one pair after another."""

import datetime as dt
import hashlib
import random

from shelfwise.operators.tokens import rotate_tokens
from shelfwise.schemas import TABLES
from shelfwise.sources.tables import load

NOW = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _hash(raw):
    return hashlib.sha256(raw.encode()).hexdigest()


def _model(tokens, live, pairs):
    """tokens: hash -> [member, expires, revoked], changed in place."""
    out = {}
    for seq, old, raw in sorted(pairs):
        token = tokens.get(old)
        new = None if raw is None else _hash(raw)
        if token is None:
            outcome = "not_found"
        elif token[2]:
            outcome = "reused"
        elif token[1] <= NOW or token[0] not in live:
            outcome = "unauthenticated"
        elif new is None:
            outcome = "invalid"
        elif new in tokens:
            outcome = "conflict"
        else:
            outcome = "ok"
            token[2] = True
            tokens[new] = [token[0], NOW + dt.timedelta(hours=168), False]
        out[seq] = (outcome, token and token[0], new if outcome == "ok" else None)
    return out


def test_exchanges_equal_one_after_another(spark, small):
    members = load(spark, small, "members")
    everyone = members.select("id", "active", "deleted_at").collect()
    live = {m.id for m in everyone if m.active and m.deleted_at is None}
    rng = random.Random(5)
    # Made-up tokens: a small pool of names, so that chains, replays and clashes are frequent.
    names = [f"made-up-{i}" for i in range(60)]
    tokens = {_hash(n): [rng.choice(everyone).id, NOW + dt.timedelta(hours=rng.choice([-1, 0, 5, 9])), rng.random() < 0.2]
              for n in names[:25]}
    pairs = [(seq, rng.choice([None, *map(_hash, names)]), rng.choice([None, *names])) for seq in range(150)]
    chain = [f"made-up-chain-{i}" for i in range(40)]
    tokens[_hash(chain[0])] = [min(live), NOW + dt.timedelta(hours=1), False]
    pairs += [(200 + i, _hash(a), b) for i, (a, b) in enumerate(zip(chain, chain[1:]))]
    tokens[_hash("made-up-lone")] = [min(live), NOW + dt.timedelta(hours=1), False]
    pairs += [(300, _hash("made-up-lone"), None), (301, _hash("made-up-lone"), "made-up-next")]

    table = spark.createDataFrame([(i, m, h, e, r, NOW) for i, (h, (m, e, r)) in enumerate(tokens.items(), 1)],
                                  "id long, member_id long, token_hash string, expires_at timestamp, revoked boolean, "
                                  "created_at timestamp").select(TABLES["tokens"].fieldNames())
    asked = spark.createDataFrame(pairs, "seq long, old_hash string, new_raw string")
    outcomes, after = rotate_tokens(table, members, asked, NOW)
    expected = _model(tokens, live, pairs)
    assert {r.seq: (r.outcome, r.member_id, r.new_hash) for r in outcomes.collect()} == expected
    assert {o for o, _, _ in expected.values()} == {"ok", "not_found", "reused", "unauthenticated", "invalid", "conflict"}
    rows = after.collect()
    assert {r.token_hash: (r.member_id, r.revoked) for r in rows} == {h: (m, r) for h, (m, _, r) in tokens.items()}
    assert len({r.id for r in rows}) == len(rows) == len(tokens)
