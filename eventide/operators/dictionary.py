"""The code dictionary: polls of a file, its changes and its versions over time.

A poll re-reads the whole dictionary file.  Its content is its lines in
``line_no`` order; a poll is *changed* when it is the first or its content
differs from the poll just before it.  Lines parse as ``<code> <name>
[ignored]``; a line takes effect at its poll's ``loaded_at`` and later lines
win in ``(loaded_at, snapshot_no, line_no)`` order.  Codes are never deleted.

The dictionary file is one bounded copy however large the event data grows;
the comparisons here are still joins and grouped aggregates, never a
collection of a poll on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ingest import valid_dict_lines

LINE_ORDER = ["loaded_at", "snapshot_no", "line_no"]


def _poll_neighbours(snapshots: DataFrame) -> DataFrame:
    """``snapshot_no, prev_no, next_no`` for every poll (one row per poll)."""
    polls = snapshots.select("snapshot_no").distinct()
    w = Window.orderBy("snapshot_no")
    return polls.select(
        "snapshot_no",
        F.lag("snapshot_no").over(w).alias("prev_no"),
        F.lead("snapshot_no").over(w).alias("next_no"),
    )


def changed_polls(snapshots: DataFrame) -> DataFrame:
    """``snapshot_no`` of every changed poll.

    Each line of poll ``p`` is compared, by ``line_no``, with the line of the
    poll before ``p`` through a full outer join; any difference, or a line
    present on one side only, marks ``p`` changed.  The comparison is exact.
    """
    nb = _poll_neighbours(snapshots)
    cur = snapshots.select(F.col("snapshot_no").alias("p"), "line_no", "line")
    prev = snapshots.join(nb.select("snapshot_no", "next_no"), "snapshot_no").select(
        F.col("next_no").alias("p"), "line_no", F.col("line").alias("prev_line")
    ).where(F.col("p").isNotNull())
    diffs = (
        cur.join(prev, ["p", "line_no"], "full_outer")
        .where(~F.col("line").eqNullSafe(F.col("prev_line")))
        .select(F.col("p").alias("snapshot_no"))
    )
    first = nb.where(F.col("prev_no").isNull()).select("snapshot_no")
    return diffs.unionByName(first).distinct()


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Every line of every changed poll: ``snapshot_no, loaded_at, line_no, line``."""
    changed = changed_polls(snapshots)
    return snapshots.join(changed, "snapshot_no", "left_semi").select("snapshot_no", "loaded_at", "line_no", "line")


def current_dictionary(snapshots: DataFrame) -> DataFrame:
    """``code, name, snapshot_no, line_no``: each code's name after all polls."""
    lines = valid_dict_lines(snapshots)
    latest = F.max_by(F.struct("name", "snapshot_no", "line_no"), F.struct(*LINE_ORDER))
    return lines.groupBy("code").agg(latest.alias("w")).select(
        "code", F.col("w.name").alias("name"), F.col("w.snapshot_no").alias("snapshot_no"), F.col("w.line_no").alias("line_no")
    )


def name_versions(snapshots: DataFrame) -> DataFrame:
    """``code, name, valid_from, valid_to``: when each name of a code holds.

    Consecutive lines of a code with the same name collapse into one version;
    ``valid_to`` is the next version's ``loaded_at`` (null for the current
    one).  Lines loaded at the same instant give empty ranges except the last,
    so the later line wins.
    """
    return _name_periods(valid_dict_lines(snapshots), LINE_ORDER)


def name_history(snapshots: DataFrame) -> DataFrame:
    """``code, name, valid_from, valid_to``: each code's longest periods with one name.

    Like :func:`name_versions` without its empty ranges: of lines loaded at the
    same instant only the last one holds.
    """
    last = F.max_by("name", F.struct("snapshot_no", "line_no")).alias("name")
    return _name_periods(valid_dict_lines(snapshots).groupBy("code", "loaded_at").agg(last), ["loaded_at"])


def _name_periods(lines: DataFrame, order: list[str]) -> DataFrame:
    w = Window.partitionBy("code").orderBy(*order)
    changes = (
        lines.withColumn("_prev", F.lag("name").over(w))
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) | (F.col("_prev") != F.col("name")))
    )
    return changes.select(
        "code",
        "name",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    )


def version_starts(snapshots: DataFrame) -> DataFrame:
    """The rows of ``snapshots`` that give their code a new name (valid lines only).

    ``name_versions`` of these rows equals ``name_versions`` of all rows, and
    so does that of these rows plus any later lines, so a continuous lookup
    keeps only these as its dictionary state.
    """
    lines = valid_dict_lines(snapshots)
    w = Window.partitionBy("code").orderBy(*LINE_ORDER)
    return (
        lines.withColumn("_prev", F.lag("name").over(w))
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) | (F.col("_prev") != F.col("name")))
        .select("line_id", "snapshot_no", "loaded_at", "line_no", "line")
    )


def poll_maps(snapshots: DataFrame) -> DataFrame:
    """``snapshot_no, code, name``: each poll's own map (larger line_no wins)."""
    lines = valid_dict_lines(snapshots)
    return lines.groupBy("snapshot_no", "code").agg(F.max_by("name", "line_no").alias("name"))


def version_diff(snapshots: DataFrame) -> DataFrame:
    """Codes added, removed or renamed by each changed poll after the first.

    ``snapshot_no, code, change, old_name, new_name``.  The new map is compared
    with the map of the poll just before, by a full outer join on code.
    """
    nb = _poll_neighbours(snapshots)
    changed = changed_polls(snapshots)
    targets = changed.join(nb, "snapshot_no").where(F.col("prev_no").isNotNull()).select("snapshot_no", "prev_no")
    maps = poll_maps(snapshots)
    new = maps.join(targets.select("snapshot_no"), "snapshot_no", "left_semi").select(
        "snapshot_no", "code", F.col("name").alias("new_name")
    )
    old = maps.join(targets, maps.snapshot_no == targets.prev_no).select(
        targets.snapshot_no.alias("snapshot_no"), maps.code.alias("code"), maps.name.alias("old_name")
    )
    joined = new.join(old, ["snapshot_no", "code"], "full_outer")
    change = (
        F.when(F.col("old_name").isNull(), "added")
        .when(F.col("new_name").isNull(), "removed")
        .when(F.col("old_name") != F.col("new_name"), "renamed")
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "snapshot_no", "code", "change", "old_name", "new_name"
    )


# ---------------------------------------------------------------------------
# Merged dictionary table


def poll_finals(lines: DataFrame) -> DataFrame:
    """``code, snapshot_no, loaded_at, name``: a code's name after each poll holding it."""
    return lines.groupBy("code", "snapshot_no", "loaded_at").agg(F.max_by("name", "line_no").alias("name"))


def fold_polls(entries: DataFrame) -> DataFrame:
    """Fold per-poll names into merged rows ``code, name, first_snapshot_no, changed_snapshot_no``.

    ``entries`` has ``code, snapshot_no, loaded_at, name`` and may carry
    ``first_snapshot_no, changed_snapshot_no`` from an existing table row
    placed before every new poll.  Per code: the final name, the first poll,
    and the earliest poll from which the name never differs from the final
    one (a rename and rename back counts from the rename back).  Groups are
    one row per code and poll of a bounded dictionary.
    """
    if "first_snapshot_no" not in entries.columns:
        entries = entries.withColumn("first_snapshot_no", F.col("snapshot_no")).withColumn(
            "changed_snapshot_no", F.col("snapshot_no")
        )
    w = Window.partitionBy("code").orderBy("loaded_at", "snapshot_no")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    e = entries.withColumn("_next", F.lead("snapshot_no").over(w)).withColumn("_final", F.last("name").over(w_all))
    order = F.struct("loaded_at", "snapshot_no")
    agg = e.groupBy("code").agg(
        F.max_by("name", order).alias("name"),
        F.min_by("first_snapshot_no", order).alias("first_snapshot_no"),
        F.max_by("_next", F.when(F.col("name") != F.col("_final"), order)).alias("_after_diff"),
        F.min_by("changed_snapshot_no", order).alias("_first_changed"),
    )
    changed = F.coalesce(F.col("_after_diff"), F.col("_first_changed"))
    return agg.select("code", "name", "first_snapshot_no", changed.alias("changed_snapshot_no"))


def merged_dictionary(snapshots: DataFrame) -> DataFrame:
    """The merged table after every poll: ``code, name, first_snapshot_no, changed_snapshot_no``."""
    return fold_polls(poll_finals(valid_dict_lines(snapshots)))
