"""Type-2 slowly changing dimension merge and version checks.

A dimension row is one version of a key, valid on ``[start_date, end_date)``;
the open version has ``end_date = 2100-01-01`` and a key's first version
starts on ``1900-01-01``. A load row for a key is compared with the key's
open version on the tracked columns, null-safely (a value turning into null
or back is a change).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import FIRST_START, OPEN_END, date_lit, midnight_ntz
from ridgeline.sources.tables import materialize


class DuplicateVersionError(ValueError):
    """A key has two versions with the same end date; the load is refused."""


def _changed(tracked: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    return cond


def scd2_merge(dim: DataFrame, load: DataFrame, key: str, tracked: Sequence[str],
               run_date: dt.date | str, run_ts=None) -> DataFrame:
    """Apply one load to a versioned dimension and return the next dimension.

    * key without an open version: insert, ``start_date`` 1900-01-01;
    * tracked values differ: close the open version (``end_date`` = run
      date, ``upd_ts`` = run timestamp) and insert a version starting on the
      run date;
    * equal, or key absent from the load: nothing changes.

    Only open versions take part in the join; closed history is passed
    through untouched. Each key yields zero, one or two rows from a single
    pass over the join (no second scan of the joined data).
    """
    run_date_c = date_lit(run_date)
    run_ts_c = midnight_ntz(run_date) if run_ts is None else run_ts
    open_end, first_start = date_lit(OPEN_END), date_lit(FIRST_START)
    cols = [key, "end_date", *tracked, "start_date", "ins_ts", "upd_ts"]
    is_open = F.col("end_date") == open_end
    history = dim.where(~is_open).select(*cols)
    current = dim.where(is_open).select(*cols)
    j = current.alias("o").join(load.select(key, *tracked).alias("n"),
                                F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_old, has_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    changed = has_old & has_new & _changed(tracked)
    old_version = F.when(has_old, F.struct(
        F.col(f"o.{key}").alias(key),
        F.when(changed, run_date_c).otherwise(F.col("o.end_date")).alias("end_date"),
        *[F.col(f"o.{c}").alias(c) for c in tracked],
        F.col("o.start_date").alias("start_date"),
        F.col("o.ins_ts").alias("ins_ts"),
        F.when(changed, run_ts_c).otherwise(F.col("o.upd_ts")).alias("upd_ts")))
    new_version = F.when(has_new & (~has_old | changed), F.struct(
        F.col(f"n.{key}").alias(key),
        open_end.alias("end_date"),
        *[F.col(f"n.{c}").alias(c) for c in tracked],
        F.when(has_old, run_date_c).otherwise(first_start).alias("start_date"),
        run_ts_c.alias("ins_ts"),
        run_ts_c.alias("upd_ts")))
    merged = j.select(F.inline(F.filter(F.array(old_version, new_version), lambda v: v.isNotNull())))
    return history.unionByName(merged)


def classify_load(dim: DataFrame, load: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Classify each key of a load, or of the dimension's open versions, as
    ``new``, ``changed``, ``unchanged`` or ``absent`` (open but not loaded)."""
    current = dim.where(F.col("end_date") == date_lit(OPEN_END)).select(key, *tracked)
    j = current.alias("o").join(load.select(key, *tracked).alias("n"),
                                F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_old, has_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    change = (F.when(~has_old, "new").when(~has_new, "absent")
              .when(_changed(tracked), "changed").otherwise("unchanged"))
    return j.select(F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key), change.alias("change"))


def duplicate_versions(dim: DataFrame, key: str) -> DataFrame:
    """(key, end_date) pairs held by more than one row."""
    return dim.groupBy(key, "end_date").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def assert_unique_versions(dim: DataFrame, key: str) -> None:
    """Raise before publishing when a (key, end_date) pair repeats.

    Repeats arise when one load carries two different rows for a key, or a
    key changes twice on one run date.
    """
    bad = duplicate_versions(dim, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"({r[key]!r}, {r['end_date']})" for r in bad)
        raise DuplicateVersionError(f"refusing to publish: ({key}, end_date) repeats: {sample}")


def version_continuity(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Summary of a dimension: keys, versions, open versions and broken keys.

    A key is broken unless its versions, ordered by start date, begin on
    1900-01-01, end on 2100-01-01 and each end where the next starts. The
    check is a grouped aggregate over the sorted version list of each key,
    which holds only that key's versions.
    """
    open_end, first_start = date_lit(OPEN_END), date_lit(FIRST_START)
    per_key = dim.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("start_date", "end_date"))).alias("v"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("end_date") == open_end, 1)).alias("open_versions"))
    n = F.size("v")
    contiguous = F.forall(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                          lambda i: (n == 1) | (F.element_at("v", i)["end_date"] == F.element_at("v", i + 1)["start_date"]))
    ok = ((F.element_at("v", 1)["start_date"] == first_start) & (F.element_at("v", -1)["end_date"] == open_end)
          & contiguous)
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("versions").cast("bigint").alias("versions"),
        F.sum("open_versions").cast("bigint").alias("open_versions"),
        F.count(F.when(~ok, 1)).alias("broken_keys"))


def scd2_backfill(loads: DataFrame, key: str, tracked: Sequence[str], load_date: str = "load_date",
                  with_changes: bool = False):
    """Build a versioned dimension from many loads at once, as if they had been
    merged one by one in date order into an empty dimension.

    ``loads`` holds at most one row per (key, load date). A key's load opens a
    new version when it is the key's first load or differs (null-safely) from
    the key's previous load; dates where the key is absent change nothing. The
    window is partitioned by key and holds one row per load of that key, so
    no partition grows with the number of keys. With ``with_changes`` the
    classification of every load row (``new``, ``changed``, ``unchanged``) is
    returned as well.
    """
    w = Window.partitionBy(key).orderBy(load_date)
    first = F.lag(load_date).over(w).isNull()
    # Two load rows for one key on one date cannot be versioned: fail the job.
    repeated = F.coalesce(F.lag(load_date).over(w) == F.col(load_date), F.lit(False))
    guard = F.when(repeated, F.raise_error(F.concat(
        F.lit(f"refusing to load: several different rows for one {key} on one date: "), F.col(key).cast("string"))))
    diff = F.lit(False)
    for c in tracked:
        diff = diff | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = loads.select(key, load_date, *tracked, first.alias("__first"), diff.alias("__diff"),
                          guard.alias("__guard"))
    marked = marked.where(F.col("__guard").isNull()).drop("__guard")
    versions = marked.where(F.col("__first") | F.col("__diff"))
    nxt = F.lead(load_date).over(Window.partitionBy(key).orderBy(load_date))
    dim = versions.select(
        key, F.coalesce(nxt, date_lit(OPEN_END)).alias("end_date"), *tracked,
        F.when(F.col("__first"), date_lit(FIRST_START)).otherwise(F.col(load_date)).alias("start_date"),
        F.col(load_date).cast("timestamp_ntz").alias("ins_ts"),
        F.coalesce(nxt, F.col(load_date)).cast("timestamp_ntz").alias("upd_ts"))
    if not with_changes:
        return dim
    change = F.when(F.col("__first"), "new").when(F.col("__diff"), "changed").otherwise("unchanged")
    return dim, marked.select(F.col(load_date), key, change.alias("change"))


def scd2_replace_load(dim: DataFrame, seen: DataFrame, load: DataFrame, key: str, tracked: Sequence[str],
                      load_date: dt.date | str, path: str) -> DataFrame:
    """The dimension as it would be if ``load`` were the load of ``load_date``, with later loads already merged.

    Serves loads that arrive late, corrected loads and, with an empty ``load``,
    loads to withdraw. ``seen`` has one row (key, ``load_date``) for every load
    row so far. Together with the versions it tells what each load held, since
    versions only record changes: a key that was loaded again unchanged after
    ``load_date`` must return to its old values on that day.

    Only keys whose versions change are rebuilt (:func:`scd2_backfill`); all
    other rows pass through. The list of those keys is stored at ``path``.
    """
    day, opened = date_lit(load_date), F.to_date("ins_ts").alias("load_date")
    valid = dim.where((F.col("start_date") <= day) & (day < F.col("end_date"))).select(key, *tracked, opened)
    j = valid.alias("o").join(load.select(key, *tracked).alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_old, has_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    # The version valid on that day was opened later if the key's first load came later.
    gains = has_new & (~has_old | _changed(tracked) | (F.col("o.load_date") > day))
    loses = ~has_new & (F.col("o.load_date") == day)
    touched = materialize(j.where(gains | loses).select(F.coalesce(f"o.{key}", f"n.{key}").alias(key)).distinct(), path)

    opening = dim.join(touched, key, "left_semi").select(key, opened, F.struct(*tracked).alias("held"))
    since = Window.partitionBy(key).orderBy("load_date")
    held = (seen.select(key, "load_date").join(touched, key, "left_semi").join(opening, [key, "load_date"], "left")
            .select(key, "load_date", F.last("held", ignorenulls=True).over(since).alias("held")))
    others = held.where(F.col("load_date") != day).select(key, "load_date", *[F.col("held")[c].alias(c) for c in tracked])
    own = load.join(touched, key, "left_semi").select(key, day.alias("load_date"), *tracked)
    rebuilt = scd2_backfill(others.unionByName(own), key, tracked)
    return dim.join(touched, key, "left_anti").unionByName(rebuilt)
