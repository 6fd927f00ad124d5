"""Tests that physical plans scale to large releases."""

import re
from collections import Counter
from fractions import Fraction
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from termloom.lexicon.translation import build_bilingual_glossary
from termloom.operators import pairs
from termloom.operators.joins import (
    anti_join,
    skew_safe_left_join,
    flag_matches,
    semi_join,
    with_group_aggregates,
)
from termloom.operators.ranking import top_per_group
from termloom.operators.similarity import best_matches
from tests.support import small_release
from tests.support.small_release import PREF, US
from tests.support.tables import add_part, column_values, settings, write_data_folder

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Small thresholds, so that a few thousand rows count as a skewed partition.
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "40",
}


def explain_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write the small release with one hot key each in language members and relationships."""
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("lopsided"), small_release.build_tables()
    )
    member = {
        "source_table": "language_en_int",
        "active": 1,
        "referenced_component_id": "e1",
    }
    member |= {"refset_id": US, "acceptability_id": PREF}
    relationship = {
        "source_table": "relationship_int",
        "active": 1,
        "destination_id": "10",
    }
    for _ in range(4):
        keys = [uuid4().hex for _ in range(2000)]
        add_part(data_dir, "language_members", [{**member, "id": key} for key in keys])
        add_part(
            data_dir,
            "relationships",
            [{**relationship, "id": key, "source_id": key} for key in keys],
        )
    return data_dir


def test_pairs_of_a_skewed_concept_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 20)
    terms_df = spark.range(404).selectExpr(
        "string(id div 400) AS concept_id",
        "string(id) AS term",
        "if(id % 2 = 0, 'nb', 'en-GB') AS lc",
        "'synonym' AS type_id",
        "'akseptabel' AS acceptability_id",
    )
    glossary = (
        build_bilingual_glossary(terms_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        len(glossary)
        == len({(row.term_no, row.term_en) for row in glossary})
        == 200 * 200 + 4
    )
    assert max(Counter(row.task for row in glossary).values()) < len(glossary) / 3


def test_best_matches_handles_many_long_near_duplicate_names(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 20)
    names_df = spark.range(200).selectExpr(
        "id", "sort_array(split('a b c d e f g h i j k x' || id % 100, ' ')) AS words"
    )
    matches_df = best_matches(
        names_df.filter("id >= 100"), names_df.filter("id < 100"), Fraction(3, 5)
    )
    assert (
        column_values(matches_df.selectExpr("id - match_id AS apart"), "apart")
        == [100] * 100
    )


@pytest.mark.parametrize(
    "combine",
    [
        lambda skewed_df, keys_df: semi_join(skewed_df, keys_df, "key"),
        lambda skewed_df, keys_df: anti_join(skewed_df, keys_df, "key"),
        lambda skewed_df, keys_df: flag_matches(skewed_df, keys_df, "key", "found"),
        lambda skewed_df, keys_df: skew_safe_left_join(keys_df, skewed_df, "key"),
        lambda skewed_df, keys_df: with_group_aggregates(
            skewed_df, "key", F.count("*").alias("size")
        ),
    ],
    ids=["semi", "anti", "mark", "hot right side", "group totals"],
)
def test_aqe_splits_skewed_join_partition(spark, capsys, combine):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = combine(skewed_df, spark.range(10_000).selectExpr("id * 2 AS key"))
    # With a plain join, aggregating on the join key prevents AQE from splitting skewed partitions.
    summary_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    with settings(spark, SKEW_JOIN_CONF):
        summary_df.collect()
    assert "skew=true" in explain_plan(summary_df, capsys)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    plan = explain_plan(top_per_group(df, ["key"], ["id"], 5), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)
