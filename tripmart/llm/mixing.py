"""Mix data sources according to a curriculum that varies their weights during training.

A source's *schedule* lists its weight at evenly spaced knots from the start of training (time 0)
to the end (time 1), with linear interpolation. Its integral is the source's overall weight, which
sets its target word count. Scaled to that target, the cumulative integral is the source's *demand*:
the words it must have supplied by a given time. Each source is shuffled with a seed and repeated
for multiple epochs if needed. A document is scheduled when the demand reaches its midpoint.

Only DataFrame functions are used. Running totals are computed within small buckets of a source and
then shifted by per-bucket offsets, so a source of any size is distributed across many tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.errors import ConfigError
from tripmart.functions.names import quote_identifier
from tripmart.llm.cluster import save, save_with_count
from tripmart.llm.frames import (
    document_key,
    uniform,
    unique_column_name,
    with_row_position,
)
from tripmart.sources.workspace import (
    broadcast_if_small,
    prepare_lookup_table,
    temporary_tables,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_PER_BUCKET = 100_000
_MIN_BUCKETS = 64

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Equal-length weight schedules and a function that maps a source to its schedule's index."""

    schedules: Sequence[Schedule]
    choose: Callable[[Column], Column]

    def __post_init__(self) -> None:
        weights = [weight for schedule in self.schedules for weight in schedule]
        if (
            len({len(schedule) for schedule in self.schedules}) != 1
            or not self.steps > 0
        ):
            raise ConfigError(
                "expected schedules of one length, with two weights or more"
            )
        if not all(0 <= weight < math.inf for weight in weights):
            raise ConfigError("expected finite weights of zero or more")

    @classmethod
    def by_name(
        cls, schedules: Mapping[str, Schedule], others: Schedule
    ) -> "Curriculum":
        """Assign schedules by source name. Unlisted and null sources default to `others`."""
        names = F.lit(list(schedules)).cast("array<string>")
        return cls(
            [others, *schedules.values()],
            lambda source: F.coalesce(F.array_position(names, source), F.lit(0)),
        )

    @classmethod
    def in_rotation(cls, schedules: Sequence[Schedule]) -> "Curriculum":
        """Assign schedules round-robin to the sources, sorted by code point with nulls last."""

        def assign_round_robin(source: Column) -> Column:
            row_number = F.row_number().over(Window.orderBy(source.asc_nulls_last()))
            return (row_number - 1) % len(schedules)

        return cls(schedules, assign_round_robin)

    @property
    def steps(self) -> int:
        return len(self.schedules[0]) - 1

    def integrals(self, schedule: Schedule) -> list[float]:
        """Return the cumulative integral of a schedule at each knot."""
        areas = [
            (a + b) / 2 / self.steps
            for a, b in zip(schedule, schedule[1:], strict=False)
        ]
        return [math.fsum(areas[:knot]) for knot in range(len(schedule))]


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled and at which positions in the training order.

    A total of `budget` times the corpus word count is allocated to sources by overall weight. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed.
    Documents are never split, so a source misses its target by at most half its longest document.

    Returns each row's id, `size` in words, `source_size`, source `target`, sampled words (`taken`),
    `source`, `positions` (the approximate word offset in the mix of each copy's midpoint), and the
    `key` and `copy` columns required by `apply_mix`. A null source is treated as a separate
    source. Null texts and texts without words have size 0 and no positions. Duplicate rows and
    rows with a null id count as separate documents.
    """
    if not (0 <= budget < math.inf and 0 < max_epochs < math.inf):
        raise ConfigError(
            "expected a budget of zero or more and a positive number of epochs"
        )
    sizes = docs.select(
        F.col(id_col).alias("id"),
        _row_key(docs, id_col, text_col).alias("key"),
        F.col(source_col).cast("string").alias("source"),
        _word_count(text_col).alias("size"),
    )
    with temporary_tables() as scope:
        # Collapse duplicate rows into a count before sorting, so that they cannot skew a bucket.
        sizes, row_count = save_with_count(
            sizes.groupBy(*sizes.columns).count(), "sizes"
        )
        sizes = sizes.withColumn("group", F.array("source"))
        sources, source_count = save_with_count(
            _targets(sizes, curriculum, budget, max_epochs), "targets"
        )
        offsets = _compute_word_offsets(
            sizes, max(_MIN_BUCKETS, row_count // _ROWS_PER_BUCKET), seed
        )
        plan = offsets.join(
            broadcast_if_small(sources, source_count), "group"
        ).withColumn(
            "positions",
            _mix_positions(
                curriculum, _total_schedule(sources, curriculum), max_epochs
            ),
        )
        taken = (F.col("size") * F.size("positions")).alias("taken")
        columns = [
            "size",
            "source_size",
            "target",
            taken,
            "source",
            "positions",
            "key",
            "copy",
        ]
        return scope.keep(save(plan.select(F.col("id").alias(id_col), *columns), "mix"))


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    position_col: str | None = None,
    origin_col: str | None = None,
) -> DataFrame:
    """Resample the rows of `docs` according to `plan` and return them in training order.

    Rows are range-partitioned and sorted by position, so output files preserve that order.
    The result has the columns of `docs`. If set, `position_col` adds the position, and
    `origin_col` adds a struct with the `key` and `copy` of the matching plan row.
    """
    key_col, copy_col, sort_col = (
        unique_column_name(docs, f"row_{name}") for name in ("key", "copy", "position")
    )
    positions = plan.select("key", "copy", F.explode("positions")).toDF(
        key_col, copy_col, sort_col
    )
    keyed_docs = docs.withColumn(key_col, _row_key(docs, id_col, text_col))
    # Deduplicate on the join key: the plan already lists the positions of every duplicate row.
    if not plan.filter("copy > 0").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    mix = keyed_docs.join(positions, key_col).orderBy(sort_col, key_col)
    if position_col:
        mix = mix.withColumn(position_col, F.col(sort_col))
    if origin_col:
        origin = F.struct(F.col(key_col).alias("key"), F.col(copy_col).alias("copy"))
        mix = mix.withColumn(origin_col, origin)
    return mix.drop(key_col, copy_col, sort_col)


def measure_mix(
    mix: DataFrame,
    plan: DataFrame,
    *,
    text_col: str = "text",
    position_col: str = "position",
    origin_col: str = "origin",
) -> DataFrame:
    """Compute per-document statistics from `apply_mix` output that includes positions and origins.

    Returns every row of `plan` with the actual word count (`taken`) and `positions` from `mix`,
    plus `ranks`: the zero-based row index of each copy in training order. Rows that are absent
    from the mix have `taken` = 0 and empty `positions` and `ranks`.
    """
    copies = mix.select(
        F.col(origin_col)["key"].alias("key"),
        F.col(origin_col)["copy"].alias("copy"),
        F.col(position_col).alias("position"),
        _word_count(text_col).alias("words"),
    )
    with temporary_tables() as scope:
        # Ranks come from the written order, as Spark drops a sort that only feeds an aggregation.
        ranked = with_row_position(save(copies, "copies"), "rank")
        stats = ranked.groupBy("key", "copy").agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("rank", "position"))).alias("places"),
        )
        stat_columns = {
            "taken": F.coalesce(stats["taken"], F.lit(0)),
            "positions": F.coalesce(stats["places"]["position"], F.array()),
            "ranks": F.coalesce(stats["places"]["rank"], F.array()),
        }
        columns = {
            name: plan[quote_identifier(name)] for name in plan.columns
        } | stat_columns
        measured = plan.join(stats, ["key", "copy"], "left").select(
            *(column.alias(name) for name, column in columns.items())
        )
        return scope.keep(save(measured, "measured"))


def _word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a join key from all columns, so that only exact duplicate rows share a key."""
    other_cols = [
        F.col(quote_identifier(name)) for name in docs.columns if name != text_col
    ]
    values = [
        expr
        for column in other_cols
        for expr in (column.isNull(), column.cast("string"))
    ]
    return document_key(id_col, text_col).withField("rest", F.xxhash64(*values))


def _targets(
    df: DataFrame, curriculum: Curriculum, budget: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with its size, target, schedule and cumulative integrals."""

    def select_for_source(options: Sequence[Sequence[float]]) -> Column:
        return F.array(*(F.lit([float(x) for x in values]) for values in options))[
            F.col("choice")
        ]

    sources = (
        df.groupBy("group")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .withColumn("choice", curriculum.choose(F.col("group")[0]).cast("int"))
        .withColumn("schedule", select_for_source(curriculum.schedules))
        .withColumn(
            "integrals",
            select_for_source(list(map(curriculum.integrals, curriculum.schedules))),
        )
        .withColumn("weight", F.element_at("integrals", -1))
    )
    # Water-filling: sources saturate in order of cap / weight. Assuming all preceding sources are
    # capped gives a lower bound on the words per unit weight, and the largest bound is exact.
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "group")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words_left = budget * F.sum("source_size").over(unbounded) - (
        F.sum(cap).over(cumulative) - cap
    )
    weight_left = F.sum(weight).over(unbounded) - (
        F.sum(weight).over(cumulative) - weight
    )
    bounded = sources.withColumn(
        "bound", F.when(weight > 0, F.try_divide(words_left, weight_left))
    )
    scale = F.coalesce(F.max("bound").over(unbounded), F.lit(0.0))
    return bounded.withColumn("target", F.least(cap, scale * weight)).drop(
        "bound", "choice"
    )


def _total_schedule(sources: DataFrame, curriculum: Curriculum) -> list[float]:
    """Return the combined demand rate of all sources at each knot, in words per unit time."""
    scale = F.try_divide("target", "weight")
    sums = (
        F.sum(F.col("schedule")[knot] * scale) for knot in range(curriculum.steps + 1)
    )
    return [rate or 0.0 for rate in sources.agg(*sums).first()]


def _compute_word_offsets(df: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Return one row per document with its word offset (`before`) in the shuffled source."""
    df = df.withColumn("draw", uniform(seed, "key.digest"))
    df = df.withColumn("stretch", F.floor(F.col("draw") * num_buckets))
    df = df.withColumn("words", F.col("size") * F.col("count"))
    totals = df.groupBy("group", "stretch").agg(F.sum("words").alias("words"))
    offset = F.sum("words").over(
        Window.partitionBy("group").orderBy("stretch")
    ) - F.col("words")
    offsets = prepare_lookup_table(
        totals.select("group", "stretch", offset.alias("offset")), "offsets"
    )
    bucket_window = Window.partitionBy("group", "stretch").orderBy("draw", "key")
    return (
        df.withColumn("local", F.sum("words").over(bucket_window) - F.col("words"))
        .join(offsets, ["group", "stretch"])
        .withColumn("lot", F.explode(F.expr("sequence(0, count - 1, 65536)")))
        .withColumn(
            "copy", F.explode(F.expr("sequence(lot, least(lot + 65536, count) - 1)"))
        )
        .withColumn("before", F.expr("offset + local + copy * size"))
    )


def _mix_positions(
    curriculum: Curriculum, total_schedule: Schedule, max_epochs: float
) -> Column:
    """Return the mix position of each copy of a row, given the combined schedule of all sources."""
    steps = curriculum.steps
    schedule = F.col("schedule")
    integrals = F.col("integrals")

    def to_mix_position(source_offset: Column) -> Column:
        # Invert the source's demand: find the step, then solve a quadratic for the elapsed fraction.
        area = source_offset / F.col("target") * F.col("weight")
        step = F.size(
            F.filter(F.slice(integrals, 2, steps - 1), lambda integral: integral < area)
        )
        residual = (area - integrals[step]) * steps
        start = schedule[step]
        slope = schedule[step + 1] - schedule[step]
        fraction = (
            2
            * residual
            / (
                start
                + F.sqrt(F.greatest(start * start + 2 * slope * residual, F.lit(0.0)))
            )
        )
        # The position is the combined demand of all sources at that time.
        rate = F.lit(total_schedule)[step]
        next_rate = F.lit(total_schedule)[step + 1]
        offset_in_step = fraction * (rate + (next_rate - rate) * fraction / 2) / steps
        return F.lit(curriculum.integrals(total_schedule))[step] + offset_in_step

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    selected = F.filter(
        midpoints, lambda mid: (mid < F.col("target")) & (F.col("size") > 0)
    )
    return F.transform(selected, to_mix_position)
