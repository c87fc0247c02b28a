"""User permission arrays kept inside JSON metadata documents.

Metadata is a JSON object; its ``permissions`` key holds an array of role
names. Rewrites go through ``map<string, variant>`` so that every other key,
nested values included, survives unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# roles that may review profiles
ADMIN_ROLE = "admin"
CLEANER_ROLE = "profile_cleaner"
REVIEWER_ROLES = [ADMIN_ROLE, CLEANER_ROLE]


def permissions_of(meta: Column) -> Column:
    """``array<string>`` at key ``permissions``; NULL when the document is NULL,
    the key is missing or holds JSON null."""
    return F.from_json(meta, "permissions array<string>").getField("permissions")


def claim_permissions(claims: Column) -> Column:
    """Roles in a token's claims at ``app_metadata.permissions`` (NULL when absent)."""
    return F.from_json(claims, "app_metadata struct<permissions: array<string>>") \
        .getField("app_metadata").getField("permissions")


def has_role(perms: Column, role: str) -> Column:
    """Whether the array holds ``role`` (exact text); never NULL."""
    return F.coalesce(F.array_contains(perms, F.lit(role)), F.lit(False))


def has_any_role(perms: Column, roles: list[str] = REVIEWER_ROLES) -> Column:
    """Whether the array holds any of ``roles``; never NULL."""
    return F.coalesce(F.arrays_overlap(perms, F.array(*[F.lit(r) for r in roles])), F.lit(False))


def with_permissions(meta: Column, perms: Column) -> Column:
    """The metadata document with ``permissions`` set to ``perms``, other keys kept.

    A NULL document becomes an object holding only the permissions.
    """
    entries = F.try_variant_get(F.parse_json(meta), "$", "map<string,variant>")
    others = F.map_filter(F.coalesce(entries, F.create_map().cast("map<string,variant>")),
                          lambda k, v: k != "permissions")
    replaced = F.map_concat(others, F.create_map(F.lit("permissions"), F.to_variant_object(perms)))
    return F.to_json(replaced)
