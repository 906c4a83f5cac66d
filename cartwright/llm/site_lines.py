"""Lines that a web site repeats on many of its pages: menus, notices, slogans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.storage import land

#: The host of a lower-case URL: what follows "//" and a user name, or a name with a dot at the very beginning.
_HOST = (r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?|(?=[^/?#:@\s]+\.[^/?#:@\s]+(?:[/?#]|:[0-9]|\s*$)))"
         r"(\[[^\]/?#]*\]|[^/?#:]+)")


_SPACE = " \t\r\n\v\f"


def host_of(url: str) -> Column:
    """The host of a URL column in lower case, also of URLs that aren't well-formed; null if there is none."""
    return F.nullif(F.trim(F.regexp_extract(F.lower(url), _HOST, 1)), F.lit(""))


def drop_site_lines(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", text_column: str = "text",
                    most_share: float = 0.2, least_pages: int = 3) -> DataFrame:
    """Drop the lines found on more than ``most_share`` of their host's pages.

    A line counts once per page, without the white space around it, and is never dropped
    if fewer than ``least_pages`` pages of the host have it, so that small sites keep their
    text. Returns the id, URL, remaining ``text``, ``n_lines`` and ``n_dropped`` (empty
    lines count in neither), one row per input row.

    Pages whose URL is null or has no host are returned as they are, without their empty
    lines; a null text becomes an empty one. Repeated rows count as separate pages. Other
    columns are ignored.
    """
    lines = F.filter(F.transform(F.split(F.coalesce(text_column, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_SPACE))), lambda x: x != "")
    rows = land(pages.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_column), F.col(url_column),
        host_of(url_column).alias("_host"), lines.alias("_lines")), "page_lines")
    held = land(rows.where("_host IS NOT NULL").select("_row", "_host", F.explode(F.array_distinct(
        F.transform("_lines", lambda x: F.xxhash64(x)))).alias("_line")), "lines_of_hosts")
    totals = rows.where("_host IS NOT NULL").groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    common = land(held.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_with"))
                  .where(F.col("_with") >= least_pages).join(totals, "_host")
                  .where(F.col("_with") / F.col("_pages") > most_share).select("_host", "_line"), "common_lines")
    drop = held.join(common, ["_host", "_line"]).groupBy("_row").agg(F.collect_list("_line").alias("_common"))
    kept = F.filter("_lines", lambda x: ~F.coalesce(F.array_contains("_common", F.xxhash64(x)), F.lit(False)))
    return (rows.join(drop, "_row", "left").withColumn("_kept", kept)
            .select(id_column, url_column, F.array_join("_kept", "\n").alias("text"),
                    F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size("_kept")).alias("n_dropped")))
