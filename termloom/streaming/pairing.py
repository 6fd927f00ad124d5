"""Time-range join of streaming text changes with dialect member changes.

A stream-stream outer join requires a watermark, which would drop late data. Instead, edits are
stored partitioned by day, and each batch reads only the partitions near its own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.codes import decode_codes
from termloom.functions.dates import SECONDS_PER_DAY
from termloom.functions.literals import is_in
from termloom.functions.tables import source_table_matches, is_english, is_text
from termloom.model import MEMBERS
from termloom.operators.joins import anti_join, semi_join, union_tables
from termloom.operators.pairs import tiled_join
from termloom.operators.staging import stage
from termloom.plans.resolve import filter_active
from termloom.sources.keyed import KeyedTable
from termloom.sources.store import TableStore
from termloom.streaming.runner import StreamRunner, deduplicate_changes

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
# Including the day in the join key limits fan-out: a frequently edited text only joins nearby days.
_JOIN_KEYS = ["english", "text_id", "day"]
_NEARBY_DAYS = "explode(array(day - 1, day, day + 1)) AS day"


def pair_text_with_members(changes: DataFrame, runner: StreamRunner) -> DataFrame:
    """Left join active text changes to active member changes that reference them within 24 hours.

    Results are upserted into the ``pairs`` table. An unmatched text change has a single row with
    null member columns until a match arrives.
    """
    pairs_table = KeyedTable(runner.store, "pairs", ["text_delta_id"])
    edit_log = runner.store.within("log")

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        prior_edits = stage(_read_nearby_edits(edit_log, batch, batch_number))
        new_member_keys = batch.filter(~is_text()).selectExpr(
            "english", "text_id", _NEARBY_DAYS
        )
        affected_edits = semi_join(prior_edits, new_member_keys, _JOIN_KEYS)
        texts = stage(batch.unionByName(affected_edits).filter(is_text()))
        members = batch.unionByName(prior_edits).filter(~is_text())
        edit_log.append(
            {"edits": batch.hint("rebalance", "day")},
            batch_number,
            partition_by=["day"],
        )
        pairs_table.upsert(_join_members(texts, members), batch_number)

    runner.run(deduplicate_changes(_active_edits(changes)), process_batch)
    return pairs_table.read()


def _read_nearby_edits(
    edit_log: TableStore, batch: DataFrame, batch_number: int
) -> DataFrame:
    """Read prior edits within two days of the batch.

    One day covers direct matches; the second covers the other members of any affected text.
    """
    prior_versions = edit_log.versions(before=batch_number)
    if not prior_versions:
        return batch.limit(0)
    # Safe to collect: one row per calendar day, regardless of batch size.
    days = batch.selectExpr("explode(sequence(day - 2, day + 2))").distinct().collect()
    return edit_log.read("edits", prior_versions[-1]).filter(
        is_in("day", [day for (day,) in days])
    )


def _active_edits(changes: DataFrame) -> DataFrame:
    """Return active text and member changes, with their own or referenced ``text_id``."""
    edits = filter_active(changes).filter(
        is_text() | source_table_matches(family=MEMBERS)
    )
    return decode_codes(edits, MEMBERS).select(
        "delta_id",
        "source_table",
        is_english().alias("english"),
        F.when(is_text(), F.col("id"))
        .otherwise(F.col("referenced_component_id"))
        .alias("text_id"),
        "concept_id",
        "acceptability_id",
        F.unix_micros("changed_at").alias("time"),
        F.expr(f"unix_micros(changed_at) DIV {_MICROS_PER_DAY} AS day"),
    )


def _join_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    text_columns = ["text_delta_id", "text_id", "concept_id"]
    texts = texts.withColumnRenamed("delta_id", "text_delta_id")
    exploded_texts = texts.selectExpr(
        *text_columns, "english", _NEARBY_DAYS, "time AS text_time"
    )
    pairs = stage(
        tiled_join(exploded_texts, members.drop("concept_id"), _JOIN_KEYS)
        .filter(f"abs(time - text_time) <= {_MICROS_PER_DAY}")
        .selectExpr(
            *text_columns,
            "delta_id AS member_delta_id",
            "source_table AS member_table",
            "acceptability_id",
        )
    )
    unmatched = anti_join(
        texts.select(*text_columns), pairs.select("text_delta_id"), "text_delta_id"
    )
    return union_tables([pairs, unmatched])
