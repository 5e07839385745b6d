"""Line deduplication by per-host document frequency.

Menus, notices and licence lines recur on a large fraction of a site's pages, regardless of the
site's size. A line is *boilerplate* on a host if the fraction of that host's pages containing it
exceeds a threshold. It is removed from that host only.

Lines are split on ``\\n``, trimmed of whitespace and compared by 64-bit hash. Counts are partially
aggregated before the shuffle, and no step collects a host's pages or lines into one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sanitize_text,
    join_annotations,
)
from tastemill.operators.joins import broadcast_if_small, lookup

MAX_RATIO = 0.02
MIN_PAGES = 5
WHITE_SPACE = " \t\v\f\r"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if there is none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the ``host``, ``line_hash``, ``pages`` and ``host_pages`` of each boilerplate line.

    A line must also appear on at least ``min_pages`` pages, since on a small host every line
    exceeds ``max_ratio``.
    """
    pages_df = select_keyed_texts(docs, host=_as_column(host))
    host_counts_df = pages_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_lines_df = (
        pages_df.select(
            "host", F.explode(F.array_distinct(_line_hashes())).alias("line_hash")
        )
        .filter("line_hash IS NOT NULL")
        .groupBy("line_hash", "host")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_counts_df = broadcast_if_small(
        host_counts_df.filter(F.col("host_pages") >= min_pages)
    )
    return lookup(frequent_lines_df, host_counts_df, ["host"]).filter(
        F.expr("pages / host_pages") > max_ratio
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove every occurrence of each host's boilerplate lines from its documents' ``text``.

    ``count_as`` names a column to add or replace with the number of lines dropped. All other
    columns pass through unchanged, regardless of name.

    No rows are dropped, even if their text becomes empty. Every row counts as a page, including
    duplicates and rows with null or empty text. Null texts and blank lines are preserved, and rows
    with a null host are grouped as one host. A line exactly at ``max_ratio`` is kept. Runtime is
    linear in text length, and empty input produces empty output.
    """
    host = _as_column(host)
    boilerplate_df = find_boilerplate_lines(docs, host, max_ratio, min_pages).select(
        "host", "line_hash"
    )
    lines_df = (
        select_keyed_texts(docs, host=host)
        .select(
            *DOCUMENT_KEY,
            "host",
            F.posexplode(_line_hashes()).alias("position", "line_hash")
        )
        .filter("line_hash IS NOT NULL")
    )
    drop_positions_df = (
        lookup(lines_df, broadcast_if_small(boilerplate_df), ["host", "line_hash"])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        text = F.when(annotation.isNull(), F.col("text")).otherwise(
            _remove_lines_at(annotation["positions"])
        )
        dropped_count = F.coalesce(
            F.array_size(annotation["positions"]), F.lit(0)
        ).cast("long")
        return {"text": text, **({count_as: dropped_count} if count_as else {})}

    return join_annotations(docs, drop_positions_df, build_output_columns, host)


def _as_column(host: Column | str) -> Column:
    return (F.col(host) if isinstance(host, str) else host).cast("string")


def _line_hashes() -> Column:
    def hash_line(line: Column) -> Column:
        return F.nullif(
            F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))), F.xxhash64(F.lit(""))
        )

    return F.transform(F.split("text", "\n"), hash_line)


def _remove_lines_at(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    return F.transform(F.array(F.split(sanitize_text(), "\n")), join_remaining_lines)[0]
