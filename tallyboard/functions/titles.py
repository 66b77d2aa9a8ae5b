"""Registry titles: preview variants per branch and parsing them back.

A dashboard published from a branch gets the title '<title>:<branch> (Preview)'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_SUFFIX = " (Preview)"


def normalized_branch(branch: Column) -> Column:
    """NULL and empty branch both mean 'no branch' (NULL)."""
    return F.when(F.length(branch) > 0, branch)


def variant_title(title: Column, branch: Column) -> Column:
    """The title a deploy publishes under: the title, or its preview for a branch."""
    return F.when(
        F.length(branch) > 0, F.concat(title, F.lit(":"), branch, F.lit(PREVIEW_SUFFIX))
    ).otherwise(title)


def preview_suffix(branch: Column) -> Column:
    """The title ending that marks a preview of ``branch``."""
    return F.concat(F.lit(":"), branch, F.lit(PREVIEW_SUFFIX))


def is_preview(title: Column) -> Column:
    return title.contains(":") & title.endswith(PREVIEW_SUFFIX)


def preview_base_title(title: Column) -> Column:
    """Text before the first ':'."""
    return F.substring_index(title, ":", 1)


def preview_branch(title: Column) -> Column:
    """Text between the first ':' and the final ' (Preview)' (may itself hold ':')."""
    start = F.instr(title, ":") + 1
    length = F.length(title) - F.lit(len(PREVIEW_SUFFIX)) - start + 1
    return title.substr(start, length)


def deletion_branches(title: Column) -> Column:
    """Every branch B whose deletion removes this title, i.e. the title ends with
    ':' + B + ' (Preview)'.

    One candidate per ':' before the suffix, so 'A:team:x (Preview)' is removed by
    deleting 'team:x' or 'x'.  Empty array for titles that are not previews.  Joining
    these candidates to deleted branches on equality replaces a suffix match against
    every deleted branch (which would be a cross join).
    """
    stem = title.substr(F.lit(1), F.length(title) - F.lit(len(PREVIEW_SUFFIX)))
    parts = F.split(stem, ":")
    n = F.size(parts)
    return F.when(
        title.endswith(PREVIEW_SUFFIX) & (n > 1),
        F.transform(
            F.sequence(F.lit(2), n),
            lambda j: F.array_join(F.slice(parts, j, n - j + 1), ":"),
        ),
    ).otherwise(F.array().cast("array<string>"))

