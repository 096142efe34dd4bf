"""Tests for source mixing: per-source targets, curricula and training order."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tripmart.errors import ConfigError
from tripmart.llm.mixing import Curriculum, apply_mix, plan_mix
from tripmart.llm.queries import SCHEDULES, source_mix, standard_mix
from tripmart.llm.sql import SOURCE_TARGETS_SQL
from tripmart.sources.spines import create_local_table
from tripmart.sources.workspace import get_persisted_names


def table(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, text string, source string")


def make_parquet_df(spark, rows, output_dir):
    path = str(output_dir / "documents.parquet")
    table(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


def test_standard_schedules_vary_and_integrate_to_expected_weights():
    curriculum = Curriculum.in_rotation(SCHEDULES)
    assert [curriculum.integrals(schedule)[-1] for schedule in SCHEDULES] == [5, 2, 1]
    assert all(len(set(schedule)) > 1 for schedule in SCHEDULES)


def test_source_mix_meets_reference_sql_targets(spark, sample_source):
    plan_df = source_mix(spark, sample_source)
    targets_df = plan_df.select("source", "source_size", "target").distinct()
    assert_matches_sql(targets_df, SOURCE_TARGETS_SQL, sample_source)
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2


def test_source_mix_ranks_every_copy_in_training_order(new_session, tmp_path):
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, generate_text(n, 1 + n % 7), ["x", "y", None][n % 3]) for n in range(90)
    ]
    rows += [rows[2]] * 20 + [
        (None, "a b", "x"),
        (1, "c", "y"),
        (90, None, "x"),
        (91, " ", "y"),
    ]
    docs = make_parquet_df(new_session, rows, tmp_path)
    persisted_before = get_persisted_names(new_session)
    result_df = source_mix(new_session, str(tmp_path))
    assert len(get_persisted_names(new_session) - persisted_before) == 1

    plan_df = standard_mix(docs)
    result_rows = result_df.collect()
    mixed_rows = apply_mix(docs, plan_df, position_col="position").collect()
    copies = [
        (rank, row.doc_id, position)
        for row in result_rows
        for rank, position in zip(row.ranks, row.positions, strict=True)
    ]
    assert sorted(copies) == [
        (rank, row.doc_id, row.position) for rank, row in enumerate(mixed_rows)
    ]
    assert {len(row.ranks) for row in result_rows} == {0, 1, 2}
    columns = ["doc_id", "size", "source_size", "target", "taken", "source"]
    assert result_df.columns == [*columns, "positions", "ranks"]
    assert collect_sorted_rows(result_df, *columns) == collect_sorted_rows(
        plan_df, *columns
    )


def test_source_mix_counts_words_in_mixed_output(spark, tmp_path, monkeypatch):
    def patched_apply_mix(*args, **kwargs):
        return (
            apply_mix(*args, **kwargs).filter("doc_id != 1").replace("c d", "c", "text")
        )

    make_parquet_df(
        spark,
        [(1, "a b", "x"), (2, "c d", "x"), (3, generate_text(3, 20), "y")],
        tmp_path,
    )
    monkeypatch.setattr("tripmart.llm.mixing.apply_mix", patched_apply_mix)
    assert collect_sorted_rows(source_mix(spark, str(tmp_path)), "doc_id", "taken") == [
        (1, 0),
        (2, 2),
        (3, 20),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "x"), (1, None, "x"), (2, "", None)]])
def test_source_mix_keeps_all_rows_when_mix_is_empty(spark, tmp_path, rows):
    make_parquet_df(spark, rows, tmp_path)
    result_rows = source_mix(spark, str(tmp_path)).collect()
    assert [(row.taken, row.positions, row.ranks) for row in result_rows] == [
        (0, [], [])
    ] * len(rows)


def test_positions_follow_schedules_regardless_of_partitioning(spark):
    sources = ["falling", "rising", "late", "unused"]
    docs = table(
        spark, [(n, generate_text(n, 10), sources[n % 4]) for n in range(1_600)]
    )
    schedules = {"falling": (2, 1, 0), "rising": (0, 1, 2), "late": (0, 0, 4)}
    curriculum = Curriculum.by_name(schedules, others=(0, 0, 0))
    plan_df = plan_mix(docs, curriculum, budget=0.75, max_epochs=1)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs.repartition(5), curriculum, 0.75, 1)
    )

    mixed_rows = apply_mix(docs, plan_df, position_col="position").collect()
    midpoints = (end_offset - 5 for end_offset in accumulate([10] * len(mixed_rows)))
    assert all(
        abs(row.position - midpoint) <= 15
        for row, midpoint in zip(mixed_rows, midpoints, strict=True)
    )
    assert Counter(row.source for row in mixed_rows) == {
        "falling": 400,
        "rising": 400,
        "late": 400,
    }
    # Halfway through the schedule, 75% of the falling source and 25% of the rising one are consumed.
    assert Counter(row.source for row in mixed_rows[:400]) == {
        "falling": 300,
        "rising": 100,
    }


def test_mixes_edge_case_rows_as_separate_documents(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "a b", "B"),
        (1, "a b", "B"),
        (None, "c\xa0d\x0be", "B"),
        (1, "a b", "é"),
    ]
    rows += [(2, None, "a"), (3, " ", "a"), (4, long_text, None)]
    docs = with_conflicting_columns(table(spark, rows))
    plan_df = standard_mix(docs)
    assert collect_sorted_rows(
        plan_df, "source", "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 4, 100_000, 100_000, pytest.approx(1.5 * 100_008 - 16), 100_000),
        ("B", None, 2, 6, 12.0, 4),
        ("B", 1, 2, 6, 12.0, 4),
        ("B", 1, 2, 6, 12.0, 4),
        ("a", 2, 0, 0, 0.0, 0),
        ("a", 3, 0, 0, 0.0, 0),
        ("é", 1, 2, 2, 4.0, 4),
    ]
    mixed_df = apply_mix(docs, plan_df)
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and conflicting_columns_preserved(
        mixed_rows
    )
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows[:4] * 2 + rows[-1:])


def test_empty_input_yields_empty_mix(spark):
    docs = table(spark, [])
    assert apply_mix(docs, standard_mix(docs)).collect() == []


@pytest.mark.parametrize("schedules", [[], [(1,)], [(1, 2), (1, 2, 3)], [(1, -1)]])
def test_rejects_malformed_schedules(schedules):
    with pytest.raises(ConfigError):
        Curriculum.in_rotation(schedules)
