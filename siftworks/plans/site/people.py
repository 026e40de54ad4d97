"""Contact forms and user accounts.

Each job stores its table in ``output_dir`` and runs incrementally, applying only new actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.operators.claims import with_grants
from siftworks.operators.frames import ObservedMetrics
from siftworks.operators.ordered import with_running_minima
from siftworks.plans.site.replay import (
    DEFAULT_BATCHES,
    StoredTables,
    position,
    read_actions,
    replay,
)
from siftworks.session import run_concurrently, materialize
from siftworks.sources.commits import CommitMetadata
from siftworks.sources.keyed_tables import KeyedTable
from siftworks.sources.output import Output

_FORM_FIELDS = ("person_name", "email", "subject", "message")
_POSITION_TYPE = "struct<ts: timestamp_ntz, action_id: bigint>"
_FORMS_SCHEMA = f"""
    form_id bigint,
    submission struct<position: {_POSITION_TYPE}, person_name: string, email: string, subject: string, message: string>,
    answer struct<position: {_POSITION_TYPE}, message: string>"""
_ACCOUNTS_SCHEMA = "phone string, person_name string, email_hash string, action_id bigint, registered_at timestamp_ntz"


def _is_action_type(action_type: str) -> Column:
    return F.col("action_type") == action_type


def _forms_table(tables: StoredTables) -> KeyedTable:
    return tables.table("forms", _FORMS_SCHEMA, "form_id")


def _accounts_table(tables: StoredTables) -> KeyedTable:
    return tables.table("accounts", _ACCOUNTS_SCHEMA, "action_id")


def _merge_forms(
    tables: StoredTables, batch: DataFrame, output: Output
) -> CommitMetadata:
    event_position = position().alias("position")
    changes = batch.select(
        "form_id",
        F.when(
            _is_action_type("submit_form"), F.struct(event_position, *_FORM_FIELDS)
        ).alias("submission"),
        F.when(
            _is_action_type("answer_form") & F.col("message").isNotNull(),
            F.struct(event_position, "message"),
        ).alias("answer"),
    )
    table = _forms_table(tables)
    existing_forms = table.matching(batch.select("form_id"))
    # Keep the earliest submission and the latest answer, ignoring answers that precede the submission.
    first_submission = F.min("submission")
    last_answer = F.max("answer")
    forms = (
        existing_forms.unionByName(changes)
        .groupBy("form_id")
        .agg(
            first_submission.alias("submission"),
            F.when(last_answer.position > first_submission.position, last_answer).alias(
                "answer"
            ),
        )
        .filter(F.col("submission").isNotNull())
    )
    metrics = {
        "forms": F.count("form_id"),
        "pending_forms": F.count_if(F.col("answer").isNull()),
    }
    before = existing_forms.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).first()
    after = ObservedMetrics(forms, **metrics)
    table.write(output, after.frame)
    return {
        name: tables.facts.get(name, 0) - before[name] + after.result()[name]
        for name in metrics
    }


@job
def contact_form_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the table of contact forms with their answers, and report how many are pending."""
    action_types = ["submit_form", "answer_form"]
    actions = read_actions(
        spark, data_dir, action_types, "form_id", *_FORM_FIELDS
    ).dropna(subset="form_id")
    tables = replay(
        actions,
        Output(spark, output_dir, "contact-forms").folder,
        _merge_forms,
        batches,
    )
    return (
        _forms_table(tables)
        .read()
        .select(
            "form_id",
            *[f"submission.{name}" for name in _FORM_FIELDS],
            F.col("answer.message").alias("answer"),
            F.col("answer.position.ts").alias("answered_at"),
            F.col("answer").isNull().alias("pending"),
        )
    )


def email_hash(email: Column) -> Column:
    """Return the SHA-256 hash that the account table stores instead of the e-mail address."""
    return F.sha2(email, 256)


def _with_deletion_time(registrations: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add ``freed_at``: the position of the next deletion with the same e-mail as the registration."""
    events = registrations.withColumn("is_deletion", F.lit(False)).unionByName(
        deletions.withColumn("is_deletion", F.lit(True)), allowMissingColumns=True
    )
    next_deletion = {"freed_at": F.when(F.col("is_deletion"), F.col("position"))}
    return with_running_minima(
        events, ["email_hash"], [F.desc("position")], next_deletion
    ).filter(~F.col("is_deletion"))


def _merge_accounts(
    tables: StoredTables, batch: DataFrame, output: Output
) -> CommitMetadata:
    batch = batch.withColumn("registered_at", F.col("ts"))
    table = _accounts_table(tables)
    deletions = batch.filter(_is_action_type("delete_profile"))
    existing = table.matching(
        batch.filter(_is_action_type("register")).select("phone"),
        deletions.select("email_hash"),
    )
    # Treat existing accounts as the earliest registrations for their phone numbers.
    candidates = existing.unionByName(
        batch.filter(_is_action_type("register")).select(existing.columns)
    )
    registrations = materialize(
        _with_deletion_time(
            candidates.withColumn("position", position("registered_at")),
            deletions.select("email_hash", position().alias("position")),
        )
    )
    resolved = materialize(with_grants(registrations, "phone", "action_id"))
    active = resolved.filter(F.col("granted") & F.col("freed_at").isNull())
    refused = ObservedMetrics(
        resolved.filter(~F.col("granted")).select("action_id", "phone", "registered_at")
    )
    run_concurrently(
        output.spark,
        [
            lambda: table.write(
                output,
                active,
                instead_of=existing.select("action_id", "phone", "email_hash"),
            ),
            lambda: output.parquet(refused.frame, "refused"),
        ],
    )
    return {
        "refused_registrations": tables.facts.get("refused_registrations", 0)
        + refused.result()["rows"]
    }


@job
def account_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the account table, with one account per phone number and deletions matched by hashed e-mail.

    Registrations for a phone number that is already in use are reported as refused.
    """
    actions = read_actions(
        spark, data_dir, ["register", "delete_profile"], "person_name", "email", "phone"
    ).filter(
        F.col("email").isNotNull()
        & (_is_action_type("delete_profile") | F.col("phone").isNotNull())
    )
    hashed = actions.withColumn("email_hash", email_hash(F.col("email"))).drop("email")
    tables = replay(
        hashed, Output(spark, output_dir, "accounts").folder, _merge_accounts, batches
    )
    return _accounts_table(tables).read()


@job
def account_lookup(spark: SparkSession, accounts_dir: str, *, email: str) -> DataFrame:
    """Look up names and phone numbers by e-mail in the table maintained by :func:`account_merge`."""
    tables = StoredTables.read(spark, accounts_dir)
    tables.store.require_facts("account table")
    accounts = _accounts_table(tables).read()
    return accounts.filter(F.col("email_hash") == email_hash(F.lit(email))).select(
        "person_name", "phone"
    )
