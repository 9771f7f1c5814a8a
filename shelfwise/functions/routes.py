"""Route patterns of the lending API, for classifying logged request paths.

A logged path is matched exactly and case-sensitively against the patterns of
its method; ``{id}`` stands for one non-empty path segment.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# (methods, pattern) of every route the API serves.
ROUTES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("GET", "POST"), "/api/v1/livres"),
    (("GET", "POST"), "/api/v1/auteurs"),
    (("GET", "POST"), "/api/v1/categories"),
    (("GET", "POST"), "/api/v1/utilisateurs"),
    (("GET", "POST"), "/api/v1/emprunts"),
    (("GET", "PUT", "PATCH", "DELETE"), "/api/v1/livres/{id}"),
    (("GET", "PUT", "PATCH", "DELETE"), "/api/v1/auteurs/{id}"),
    (("GET", "PUT", "PATCH", "DELETE"), "/api/v1/categories/{id}"),
    (("GET", "PUT", "PATCH", "DELETE"), "/api/v1/utilisateurs/{id}"),
    (("GET",), "/api/v1/emprunts/{id}"),
    (("POST",), "/api/v1/emprunts/{id}/retour"),
    (("GET",), "/api/v1/moi"),
    (("GET",), "/api/v1/moi/emprunts"),
    (("GET",), "/api/v1/moi/statistiques"),
    (("PATCH",), "/api/v1/moi"),
    (("POST",), "/api/v1/auth/inscription"),
    (("POST",), "/api/v1/auth/connexion"),
    (("POST",), "/api/v1/auth/rafraichir"),
    (("POST",), "/api/v1/auth/deconnexion"),
    (("GET",), "/health"),
    (("GET",), "/ready"),
    (("GET",), "/metrics"),
)

UNKNOWN = "unknown"


def _regex(pattern: str) -> str:
    parts = [re.escape(p) if p != "{id}" else "[^/]+" for p in pattern.split("/")]
    return "^" + "/".join(parts) + r"\z"


def route_of(method: Column | str = "method", path: Column | str = "path") -> Column:
    """Route pattern of a logged request, else ``unknown``. Fixed routes are a
    map lookup on ``METHOD path``; routes with ``{id}`` a regex per method."""
    m = F.col(method) if isinstance(method, str) else method
    p = F.col(path) if isinstance(path, str) else path
    kv: list[Column] = []
    chain = None
    for methods, pattern in ROUTES:
        for verb in methods:
            if "{id}" in pattern:
                cond = (m == F.lit(verb)) & p.rlike(_regex(pattern))
                chain = F.when(cond, F.lit(pattern)) if chain is None else chain.when(cond, F.lit(pattern))
            else:
                kv += [F.lit(f"{verb} {pattern}"), F.lit(pattern)]
    fixed = F.try_element_at(F.create_map(*kv), F.concat(m, F.lit(" "), p))
    return F.coalesce(fixed, chain, F.lit(UNKNOWN))


def effective_status(status: Column | str = "status") -> Column:
    """Status as metrics read it: 0 (no response written) counts as 200."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == 0, F.lit(200)).otherwise(s)


def severity(status: Column) -> Column:
    return (F.when(status >= 500, F.lit("error"))
            .when(status >= 400, F.lit("warn")).otherwise(F.lit("info")))
