"""Traversal of the folder trees formed by listing pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.errors import fail_if_any
from plumbline.functions.arrays import string_array_literal
from plumbline.operators.joins import Lookup, join_lookup
from plumbline.operators.listings import current_pages, entries
from plumbline.scratch import materialize

# A site's root folder, and its subfolders that hold the releases of the four regions.
ROOT_SUFFIX = "/pub/"
REGION_FOLDERS = (
    "Midwest Region/",
    "Northeast Region/",
    "South Region/",
    "West Region/",
)


def _count_slashes(url: Column) -> Column:
    return F.length(url) - F.length(F.replace(url, F.lit("/")))


def _ancestor_url(url: Column, levels: Column | int) -> Column:
    return F.concat(
        F.call_function(
            "substring_index", url, F.lit("/"), _count_slashes(url) - levels
        ),
        F.lit("/"),
    )


def _build_ancestor_paths(subfolders_df: DataFrame) -> DataFrame:
    """Return, for each ``folder``, every ancestor ``url`` that reaches it through ``steps`` parent-child links.

    ``subfolders_df`` lists the folders that their parent links to. A folder's ancestors are the prefixes
    of its URL, up to and including the nearest one that is not itself in ``subfolders_df``.
    """
    folder, steps = F.col("folder"), F.col("steps")
    ancestors_df = subfolders_df.withColumn(
        "steps", F.explode(F.sequence(F.lit(1), _count_slashes(folder) - 1))
    )
    linked_df = subfolders_df.select(
        folder.alias("url"), F.lit(True).alias("is_linked")
    )
    flagged_df = join_lookup(
        ancestors_df.withColumn("url", _ancestor_url(folder, steps)),
        linked_df,
        ["url"],
        "left",
    )
    max_steps = F.min(F.when(F.col("is_linked").isNull(), steps)).over(
        Window.partitionBy(folder)
    )
    return (
        flagged_df.withColumn("top", max_steps)
        .filter(steps <= F.col("top"))
        .select("url", "folder", "steps")
    )


def _aggregate_min_hops(paths_df: DataFrame) -> DataFrame:
    return (
        paths_df.toDF("root_url", "url", "hops")
        .groupBy("root_url", "url")
        .agg(F.min("hops").alias("hops"))
    )


def find_reachable_urls(roots_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return every ``url`` reachable from each root via ``links_df`` (``url`` to ``folder``), with its minimum ``hops``.

    A breadth-first search would need one iteration per level of the deepest tree. Here one join follows all
    parent-child links to any depth, and another iteration is needed only when some other link (upward, lateral
    or cross-site) yields a new or shorter path. Paths only get shorter, so the loop terminates despite cycles.
    """
    folder, hops = F.col("folder"), F.col("hops")
    is_child_link = (
        folder.endswith("/")
        & (_count_slashes(folder) > 1)
        & (_ancestor_url(folder, 1) == F.col("url"))
    )
    ancestor_paths_df = materialize(
        _build_ancestor_paths(links_df.filter(is_child_link).select(folder).distinct())
    )
    frontier = Lookup(
        roots_df.select(F.col("url").alias("root_url"), "url", F.lit(0).alias("hops"))
    )
    visited_df = frontier.rows.limit(0)
    while not frontier.rows.isEmpty():
        descendants_df = ancestor_paths_df.join(frontier.join_side, "url").select(
            "root_url", folder, hops + F.col("steps")
        )
        visited_df = materialize(
            _aggregate_min_hops(descendants_df.union(frontier.rows).union(visited_df))
        )
        next_df = _aggregate_min_hops(
            visited_df.join(links_df.filter(~is_child_link), "url").select(
                "root_url", folder, hops + 1
            )
        )
        candidates_df = next_df.join(
            visited_df.withColumnRenamed("hops", "known"), ["root_url", "url"], "left"
        )
        frontier = Lookup(
            candidates_df.filter(F.coalesce(hops < F.col("known"), F.lit(True))).drop(
                "known"
            )
        )
    return visited_df


def flatten(pages_df: DataFrame, root_suffix: str = ROOT_SUFFIX) -> DataFrame:
    """Return all folders and files under each root, each with its minimum ``depth`` and the page that lists it."""
    entries_df = materialize(
        entries(current_pages(pages_df)).select("url", "file_url", "is_folder")
    )
    roots_df = (
        entries_df.filter(F.col("url").endswith(root_suffix)).select("url").distinct()
    )
    links_df = entries_df.filter("is_folder").select(
        "url", F.col("file_url").alias("folder")
    )
    shallowest_parent = F.min(
        F.struct((F.col("hops") + 1).alias("depth"), F.col("url").alias("parent_url"))
    )
    return (
        entries_df.join(find_reachable_urls(roots_df, links_df), "url")
        .groupBy("root_url", "file_url", "is_folder")
        .agg(shallowest_parent.alias("nearest"))
        .select("root_url", "file_url", "is_folder", "nearest.*")
    )


def inspect_named_subfolders(
    pages_df: DataFrame,
    folder_names: Sequence[str] = REGION_FOLDERS,
    root_suffix: str = ROOT_SUFFIX,
    strict: bool = False,
) -> DataFrame:
    """Report, per root and requested folder, whether it is listed and fetched, and its file and subfolder counts.

    Only the pages of the roots and the requested folders are parsed. With ``strict``, raise an error if a
    root does not list a requested folder.
    """
    roots_df = current_pages(pages_df.filter(F.col("url").endswith(root_suffix)))
    join_keys = ["root_url", "folder_name"]
    requested_df = roots_df.select(
        "url", F.explode(string_array_literal(dict.fromkeys(folder_names)))
    ).toDF(*join_keys)
    listed_df = entries(roots_df).filter(
        F.col("is_folder") & F.col("filename").isin(*folder_names)
    )
    folder_lookup = Lookup(
        listed_df.select("url", "filename", "file_url")
        .distinct()
        .toDF(*join_keys, "url")
    )
    if strict:
        fail_if_any(
            requested_df.join(folder_lookup.join_side, join_keys, "left_anti"),
            "folders not found",
        )

    fetched_df = current_pages(
        pages_df.join(folder_lookup.join_side, "url", "left_semi")
    )
    entry_types_df = (
        entries(fetched_df)
        .select("url", "is_folder")
        .union(fetched_df.select("url", F.lit(None)))
    )
    entry_counts_df = entry_types_df.groupBy("url").agg(
        F.count_if(~F.col("is_folder")).alias("subfiles"),
        F.count_if("is_folder").alias("subfolders"),
    )
    status = F.when(F.col("url").isNull(), "not_found").when(
        F.col("subfiles").isNull(), "not_fetched"
    )
    return (
        requested_df.join(folder_lookup.join_side, join_keys, "left")
        .join(entry_counts_df, "url", "left")
        .select(
            *join_keys, status.otherwise("ok").alias("status"), "subfiles", "subfolders"
        )
    )
