"""Masked and role-based user views for least-privilege access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.masking import (
    mask_after_initial,
    mask_digits,
    mask_email,
    pseudonymize,
)
from martwright.functions.text import normalize_key
from martwright.operators.access import Role, mask_columns, role_view
from martwright.operators.joins import enrich, lookup_normalized
from martwright.operators.rows import union_all
from martwright.plans.users.erased import apply_stored_erasures
from martwright.plans.users.profiles import (
    RECORD_ORDER,
    SIDE_FIELDS,
    api_users,
    side_records,
)
from martwright.plans.users.staging import read_payloads
from martwright.sources.catalog import publish_view, quoted, register_view
from martwright.warehouse import Warehouse

MASKED_TABLE = "published.masked_users"
CONTACTS_TABLE = "marts.user_contacts"

TOKEN_SECRET_SETTING = "spark.martwright.token.secret"

MASKS = {
    "first_name": mask_after_initial,
    "last_name": mask_after_initial,
    "email": mask_email,
    "phone": mask_digits,
}

CONTACT_COLUMNS = ("user_id", "email", "phone", "city", "country")
ROLES = (
    Role("steward", CONTACT_COLUMNS),
    Role("analyst", ("user_id", "city", "country")),
    Role("marketer", ("user_id", "email", "country"), row_filter="newsletter_opt_in"),
)


def masked_user_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Store users with masked PII and a token shared by matching emails, and publish the ``masked_users`` view.

    The view reads only the stored rows, so its query plan exposes neither raw data nor the secret.
    If ``spark.martwright.token.secret`` is set, the token is a stable keyed hash of the email.
    Otherwise it is a hash of the lowest user id with that email, which prevents dictionary attacks
    on the email but changes when that user's email does. Passing a ``namespace`` makes the view
    persistent and requires the secret.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    secret = spark.conf.get(TOKEN_SECRET_SETTING, "")
    if namespace and not secret:
        raise ValueError(
            f"set {TOKEN_SECRET_SETTING} before publishing lasting email tokens"
        )
    name_cols = [
        F.col("name.first").alias("first_name"),
        F.col("name.last").alias("last_name"),
    ]
    users = apply_stored_erasures(
        warehouse,
        api_users(spark, data_dir, *name_cols, "email", "phone", "location.country"),
    )
    email_key = normalize_key("email").alias("email_key")
    if secret:
        tokenized_users = users.withColumn(
            "email_token", pseudonymize(email_key, secret)
        )
    else:
        tokens = users.groupBy(email_key).agg(
            F.sha2(F.min("user_id").cast("string"), 256).alias("email_token")
        )
        probe = read_payloads(spark, data_dir).select(email_key)
        tokenized_users = enrich(
            users.select("*", email_key), tokens, ["email_key"], probe=probe
        ).drop("email_key")
    masked_users = warehouse.store(MASKED_TABLE, mask_columns(tokenized_users, MASKS))
    if namespace:
        warehouse.register(MASKED_TABLE, f"{namespace}.masked_users")
    return publish_view(masked_users, "masked_users")


def role_based_views(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[Role] = ROLES,
    warehouse_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a ``users_for_<role>`` view per role and return their union, with restricted columns as null.

    A role's row filter may reference the contact columns and the user's notification preferences.
    With a ``namespace``, the views are persistent and select from an ``all_contacts`` view, which
    should not be granted to any role.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    contacts = api_users(
        spark, data_dir, "email", "phone", "location.city", "location.country"
    )
    contacts = apply_stored_erasures(warehouse, contacts)
    preferences = side_records(spark, data_dir, ["preferences"])
    payloads = read_payloads(spark, data_dir)
    users = warehouse.store(
        CONTACTS_TABLE,
        lookup_normalized(
            contacts,
            preferences,
            "email",
            RECORD_ORDER,
            SIDE_FIELDS["preferences"],
            probe=payloads,
        ),
    )
    if namespace:
        warehouse.register(CONTACTS_TABLE, base_view := f"{namespace}.all_contacts")
        for role in roles:
            query = f"SELECT {', '.join(map(quoted, role.columns))} FROM {quoted(base_view)} WHERE {role.row_filter}"
            register_view(spark, f"{namespace}.users_for_{role.name}", query)
    views = [
        publish_view(role_view(users, role), f"users_for_{role.name}").withColumn(
            "role_name", F.lit(role.name)
        )
        for role in roles
    ]
    return union_all([contacts.limit(0), *views]).select("role_name", *CONTACT_COLUMNS)
