"""Assign unique file names: in order, each request gets the first available of ``slug.csv``, ``slug_1.csv``, ...

The rule is defined sequentially, but mostly reduces to ranking: the nth request for a slug gets the nth name available
to that slug. Requests and names are therefore numbered in parallel and joined on row number, which scales to any
number of requests per slug.

Different slugs can collide in only one way. ``x_2.csv`` is both the unsuffixed name of the slug ``x_2`` and a suffixed
name of the slug ``x``, which makes ``x_2`` a *conflicting slug* (``_rival``) of the base slug ``x``. The name goes to
whichever comes first: the first request for ``x_2``, or the request for ``x`` that reaches that suffix. Only these
conflicts are resolved sequentially, as a sorted stream with one row per conflicting slug.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    rtrim,
    struct,
    substring,
    when,
)

from forecourt.functions.paths import CSV
from forecourt.operators.sequences import add_row_number, add_running_total
from forecourt.workspace import materialize, materialize_with_count

_SLUG_KEYS = ["folder", "slug"]
_NUMBER_SUFFIX = r"_[1-9][0-9]{0,17}\z"
_NAMES_PER_RUN = 10_000


def assign_unique_file_names(
    requests: DataFrame, existing_files: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a unique ``file_name`` to ``requests``, which have a ``folder`` and ``slug``, prioritized by ``order_by``.

    ``existing_files`` lists the ``folder`` and ``file_name`` of the files that already exist.
    """
    keyed_requests = materialize(requests.withColumn("_time", struct(*order_by)))
    slugs = keyed_requests.groupBy(*_SLUG_KEYS).agg(
        count("*").alias("n_requests"), F.min("_time").alias("_time")
    )
    conflicts, n_conflicts = materialize_with_count(_find_conflicting_slugs(slugs))
    candidates = add_row_number(
        _generate_candidate_names(slugs, conflicts, existing_files),
        _SLUG_KEYS,
        ["number"],
        "_turn",
    )

    # Conflict rows add 0 to the running total, so their _turn is the number of requests that precede them.
    combined = keyed_requests.unionByName(conflicts, allowMissingColumns=True)
    ranked = add_running_total(
        combined, _SLUG_KEYS, ["_time"], isnull("_rival").cast("int"), "_turn"
    )
    if n_conflicts:
        lost_names = _find_lost_conflicts(
            ranked.filter("_rival IS NOT NULL"), candidates
        )
        available_names = candidates.drop("_turn").join(
            lost_names, [*_SLUG_KEYS, "number"], "left_anti"
        )
        candidates = add_row_number(available_names, _SLUG_KEYS, ["number"], "_turn")

    file_names = candidates.select(
        *_SLUG_KEYS, "_turn", concat("stem", lit(CSV)).alias("file_name")
    )
    return (
        ranked.filter("_rival IS NULL")
        .join(file_names, [*_SLUG_KEYS, "_turn"])
        .select(*requests.columns, "file_name")
    )


def _strip_number_suffix(stem_col: str) -> Column:
    """Strip the numeric suffix (``x_2`` becomes ``x``), or return null if there is none."""
    return when(
        col(stem_col).rlike(_NUMBER_SUFFIX),
        regexp_replace(stem_col, _NUMBER_SUFFIX, ""),
    )


def _find_conflicting_slugs(slugs: DataFrame) -> DataFrame:
    """Return each slug (``_rival``) that conflicts with a requested ``slug``, with its first request's ``_time``."""
    with_base_slug = slugs.select(
        "folder",
        _strip_number_suffix("slug").alias("slug"),
        col("slug").alias("_rival"),
        "_time",
    )
    return with_base_slug.join(slugs, _SLUG_KEYS, "left_semi")


def _generate_candidate_names(
    slugs: DataFrame, conflicts: DataFrame, existing_files: DataFrame
) -> DataFrame:
    """Generate enough unused names (``number`` and ``stem``) for each slug, even if it loses every conflict."""
    stem = substring("file_name", 1, length("file_name") - len(CSV))
    existing_stems = existing_files.filter(col("file_name").endswith(CSV)).select(
        "folder", stem.alias("stem")
    )
    existing_slugs = existing_stems.select(
        "folder", explode(array("stem", _strip_number_suffix("stem"))).alias("slug")
    )
    potential_collisions = existing_slugs.union(conflicts.select(*_SLUG_KEYS))
    max_suffixes = (
        slugs.select(*_SLUG_KEYS, "n_requests")
        .unionByName(potential_collisions, allowMissingColumns=True)
        .groupBy(*_SLUG_KEYS)
        .agg(expr("sum(n_requests) + count_if(n_requests IS NULL) AS last"))
        .filter("last IS NOT NULL")
    )
    # Generate suffixes in chunks to distribute a hot slug across many tasks.
    chunks = max_suffixes.selectExpr(
        "*", f"explode(sequence(0, last, {_NAMES_PER_RUN})) AS first"
    ).repartition(*_SLUG_KEYS, "first")
    suffixes = chunks.selectExpr(
        *_SLUG_KEYS,
        f"explode(sequence(first, least(first + {_NAMES_PER_RUN - 1}, last))) AS number",
    )
    candidates = suffixes.withColumn(
        "stem", expr("IF(number = 0, slug, concat(slug, '_', number))")
    )
    return candidates.join(existing_stems, ["folder", "stem"], "left_anti")


def _find_lost_conflicts(
    ranked_conflicts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the losing ``slug`` of each name conflict, and the name's suffix ``number`` for that slug."""
    conflicting_stems = ranked_conflicts.selectExpr(
        *_SLUG_KEYS, "_rival AS stem", "_turn AS n_earlier_requests"
    )
    conflicts = conflicting_stems.join(candidates, [*_SLUG_KEYS, "stem"]).selectExpr(
        *_SLUG_KEYS,
        "stem AS rival",
        "number",
        "_turn - n_earlier_requests AS shortfall",
    )
    root_prefix = rtrim("rival", lit("_0123456789"))
    natural_sort_key = expr(
        "transform(split(rival, '_'), part -> struct(length(part), part))"
    )
    sorted_conflicts = conflicts.repartition("folder", root_prefix).withColumn(
        "order", natural_sort_key
    )
    sorted_conflicts = sorted_conflicts.sortWithinPartitions("folder", "order").drop(
        "order"
    )
    return sorted_conflicts.mapInArrow(
        _resolve_name_conflicts, "folder string, slug string, number bigint"
    )


@dataclass
class _SlugConflictState:
    """Tracks how many name conflicts a slug has lost so far."""

    folder: str
    slug: str
    n_lost: int = 0

    def is_ancestor_of(self, folder: str, slug: str) -> bool:
        return folder == self.folder and slug.startswith(f"{self.slug}_")


def _resolve_name_conflicts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve conflicts sorted depth-first (``x_1``, ``x_1_1``, ``x_2``), keeping only a stack of ancestor slugs.

    ``shortfall`` is the disputed name's rank minus the number of base slug requests that precede the conflicting slug.
    Each name the base slug has already lost shifts those requests forward by one.
    """
    ancestors: list[_SlugConflictState] = []
    for batch in batches:
        lost_names = []
        for folder, slug, conflicting_slug, number, shortfall in zip(
            *batch.to_pydict().values()
        ):
            while ancestors and not ancestors[-1].is_ancestor_of(
                folder, conflicting_slug
            ):
                ancestors.pop()
            if not ancestors or ancestors[-1].slug != slug:
                ancestors.append(_SlugConflictState(folder, slug))

            parent = ancestors[-1]
            child = _SlugConflictState(folder, conflicting_slug)
            loser, lost_number = (
                (parent, number) if parent.n_lost < shortfall else (child, 0)
            )
            loser.n_lost += 1
            lost_names.append(
                {"folder": folder, "slug": loser.slug, "number": lost_number}
            )
            ancestors.append(child)
        yield pa.RecordBatch.from_pylist(lost_names)
