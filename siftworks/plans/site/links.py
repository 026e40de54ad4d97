"""Jobs for the domain allowlist, link verification and moderation lists.

Jobs that maintain tables store them in ``output_dir`` and are incremental: a rerun applies only new actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.urls import site_root
from siftworks.operators.frames import ObservedMetrics, union_all
from siftworks.operators.lookups import join_lookup
from siftworks.operators.ordered import with_running_sums
from siftworks.plans.site.replay import (
    DEFAULT_BATCHES,
    StoredTables,
    position,
    read_actions,
    replay,
)
from siftworks.session import run_concurrently, map_concurrently, materialize
from siftworks.sources.commits import CommitMetadata
from siftworks.sources.database import read_database_table
from siftworks.sources.keyed_tables import KeyedTable
from siftworks.sources.output import Output

_ALLOWLIST_SCHEMA = "url string, added_by bigint, added_at timestamp_ntz"
_ENTRIES_SCHEMA = "action_id bigint, url string, ts timestamp_ntz"
_APPENDING_ACTIONS = {"blacklist": "blacklist_url", "verified": "add_news"}


def _allowlist_table(tables: StoredTables) -> KeyedTable:
    return tables.table("allowlist", _ALLOWLIST_SCHEMA, "url")


def _queue_table(tables: StoredTables) -> KeyedTable:
    return tables.table("queue", _ENTRIES_SCHEMA, "action_id")


def _merge_allowlist(
    tables: StoredTables, batch: DataFrame, output: Output
) -> CommitMetadata:
    allowlist = _allowlist_table(tables)
    matched = allowlist.matching(batch.select("url"))
    existing = matched.select(
        "url",
        position("added_at", "added_by").alias("position"),
        F.lit(False).alias("is_removal"),
    )
    is_removal = F.col("action_type") == "remove_domain"
    changes = batch.select(
        "url", position().alias("position"), is_removal.alias("is_removal")
    )
    # Removals split a domain's history into segments. In each, the first addition is inserted
    # and the rest are rejected as duplicates.
    segments = with_running_sums(
        existing.unionByName(changes),
        ["url"],
        ["position"],
        {"removals": F.col("is_removal").cast("int")},
        totals=True,
    )
    insertions = materialize(
        segments.filter(~F.col("is_removal"))
        .groupBy("url", "removals", "removals_total")
        .agg(F.min("position").alias("first"), (F.count("*") - 1).alias("n_refused"))
    )
    active = insertions.filter(F.col("removals") == F.col("removals_total")).select(
        "url",
        F.col("first.action_id").alias("added_by"),
        F.col("first.ts").alias("added_at"),
    )
    rejected = ObservedMetrics(
        insertions.filter(F.col("n_refused") > 0).select(
            "url", F.col("first.ts").alias("listed_since"), "n_refused"
        ),
        refused=F.sum("n_refused"),
    )
    run_concurrently(
        output.spark,
        [
            lambda: allowlist.write(output, active, instead_of=matched.select("url")),
            lambda: output.parquet(rejected.frame, "refused"),
        ],
    )
    return {
        "refused_additions": tables.facts.get("refused_additions", 0)
        + rejected.result()["refused"]
    }


@job
def allowlist_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge new actions into the stored domain allowlist; duplicate additions are rejected and reported."""
    actions = read_actions(
        spark, data_dir, ["add_domain", "remove_domain"], "url"
    ).dropna(subset="url")
    folder = Output(spark, output_dir, "allowlist").folder
    return _allowlist_table(replay(actions, folder, _merge_allowlist, batches)).read()


def with_trusted_flag(links: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add each link's ``domain`` and a ``trusted`` flag that is true if it matches an allowlist ``url``.

    The allowlist must be unique on ``url``; it may come from any source, such as a database table.
    """
    trusted_domains = allowlist.select(
        F.col("url").alias("domain"), F.lit(True).alias("trusted")
    )
    links_with_domain = links.withColumn("domain", site_root(F.col("url")))
    return join_lookup(links_with_domain, trusted_domains, "domain", "left").fillna(
        {"trusted": False}
    )


@job
def link_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    allowlist_dir: str | None = None,
    database_url: str | None = None,
    database_table: str = "allowlist",
) -> DataFrame:
    """Check each submitted link's domain against the stored allowlist.

    The allowlist is read from ``allowlist_dir``, as written by :func:`allowlist_merge`, or from the ``url``
    column of a table at the JDBC URL ``database_url``. If neither is given, it is built first.
    """
    if allowlist_dir:
        tables = StoredTables.read(spark, allowlist_dir)
        tables.store.require_facts("list of trusted domains")
        allowlist = _allowlist_table(tables).read()
    elif database_url:
        allowlist = (
            read_database_table(spark, database_url, database_table)
            .select("url")
            .distinct()
        )
    else:
        allowlist = allowlist_merge(spark, data_dir, batches=1)
    links = read_actions(spark, data_dir, ["check_link"], "url")
    return with_trusted_flag(links, allowlist).select("action_id", "domain", "trusted")


def _merge_moderation(
    tables: StoredTables, batch: DataFrame, output: Output
) -> CommitMetadata:
    def select_actions(*action_types: str) -> DataFrame:
        return batch.filter(F.col("action_type").isin(*action_types)).select(
            "action_id", "url", "ts"
        )

    cleared = (
        select_actions("dismiss_url", "blacklist_url")
        .groupBy("url")
        .agg(F.max(position()).alias("cleared_at"))
    )
    queue = _queue_table(tables)
    matched = queue.matching(cleared.select("url"))
    pending = (
        join_lookup(
            matched.unionByName(select_actions("report_url")), cleared, "url", "left"
        )
        .filter(F.col("cleared_at").isNull() | (position() > F.col("cleared_at")))
        .select("action_id", "url", "ts")
    )
    queue.write(output, pending, instead_of=matched)
    map_concurrently(
        output.spark,
        lambda name: output.parquet(select_actions(_APPENDING_ACTIONS[name]), name),
        _APPENDING_ACTIONS,
    )
    return {}


@job
def moderation_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the queue of reported links, the blacklist and the list of verified news.

    All three tables are updated in one commit, so moving a link to the blacklist is atomic.
    """
    action_types = ["report_url", "dismiss_url", *_APPENDING_ACTIONS.values()]
    actions = read_actions(spark, data_dir, action_types, "url").dropna(subset="url")
    tables = replay(
        actions,
        Output(spark, output_dir, "moderation").folder,
        _merge_moderation,
        batches,
    )
    lists = {name: tables.log(name, _ENTRIES_SCHEMA) for name in _APPENDING_ACTIONS}
    lists["queue"] = _queue_table(tables).read()
    entries = union_all(
        df.withColumn("list_name", F.lit(name)) for name, df in lists.items()
    )
    return entries.select("action_id", "list_name", "url", "ts")
