"""Array expressions that run in near-linear time, so they scale to very long texts."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

NEIGHBOURS = 4


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element recomputation in lambdas."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive, reused column in a single-row generator so it is evaluated only once.

    The optimizer inlines an expression into every filter that references it, but not across a generator.
    """
    return F.explode(F.array(value))


def start_positions(lengths: Column) -> Column:
    """Return the zero-based start offsets (exclusive prefix sums) of an array of positive lengths.

    The up-sweep sums groups of ``NEIGHBOURS`` adjacent elements, level by level, until one group
    remains. The down-sweep then accumulates each group's elements from the group's offset. A
    sequential running sum would copy the result array once per element.
    """

    def group_start_indices(level: Column) -> Column:
        return F.sequence(
            F.lit(0), F.greatest(F.size(level) - 1, F.lit(0)), F.lit(NEIGHBOURS)
        )

    def get_group(level: Column, start_index: Column) -> list[Column]:
        return [
            F.get(level, start_index + i if i else start_index)
            for i in range(NEIGHBOURS)
        ]

    def up_sweep(levels: Column, _: Column) -> Column:
        # An incomplete last group sums to null, which is safe because no offset depends on it.
        top_level = levels[0]
        group_sums = F.transform(
            group_start_indices(top_level),
            lambda i: reduce(operator.add, get_group(top_level, i)),
        )
        return F.concat(F.array(group_sums), levels)

    def down_sweep(offsets: Column, level: Column) -> Column:
        def element_offsets(start_index: Column, group_offset: Column) -> Column:
            return F.array(
                *accumulate(get_group(level, start_index)[:-1], initial=group_offset)
            )

        return F.slice(
            F.flatten(F.zip_with(group_start_indices(level), offsets, element_offsets)),
            1,
            F.size(level),
        )

    def prefix_sum(lengths: Column) -> Column:
        depth = F.length(F.conv(F.array_size(lengths).cast("string"), 10, NEIGHBOURS))
        levels = F.aggregate(
            F.array_repeat(F.lit(0), depth - 1), F.array(lengths), up_sweep
        )
        return F.aggregate(levels, F.array(F.lit(0)), down_sweep)

    return bind(lengths, prefix_sum)


def partition_point(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching ``predicate`` by binary search; all matches must come first."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.pow(2, bit).cast("int")
        is_match = (candidate <= F.size(values)) & predicate(
            F.get(values, candidate - 1)
        )
        return F.when(is_match, candidate).otherwise(count)

    highest_bit = F.length(F.bin(F.size(values))) - 1
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def split_into_runs(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into non-empty runs wherever ``is_boundary`` is true for adjacent elements."""

    def split(values: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            return (index == 0) | is_boundary(
                F.get(values, index - 1), F.get(values, index)
            )

        def split_at(starts: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(values))
                return F.slice(values, start + 1, end - start)

            return F.transform(starts, slice_run)

        return bind(
            F.filter(F.transform(values, lambda _, index: index), is_run_start),
            split_at,
        )

    return bind(values, split)


def tally(values: Column) -> Column:
    """Count each distinct element, returning ``value`` and ``count`` structs in ascending value order."""
    return F.transform(
        split_into_runs(F.sort_array(values), lambda a, b: a != b),
        lambda run: F.struct(
            run[0].alias("value"), F.size(run).cast("bigint").alias("count")
        ),
    )


def collect_in_order(
    value: Column, position: Column, where: Column | None = None
) -> Column:
    """Collect a group's values sorted by ``position``; ``collect_list`` alone does not guarantee order."""
    entry = F.struct(position.alias("position"), value.alias("value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]
