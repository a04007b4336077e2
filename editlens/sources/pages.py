"""Read changes from saved responses of the recent-changes API."""

import itertools
import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from editlens.frames import with_materialized_column, aliased_columns
from editlens.functions.json_values import (
    JsonValue,
    parse_json_lossless,
    to_json_lossless,
    with_json,
)
from editlens.operators.hours import filter_to_windows
from editlens.operators.joins import broadcast_if_small
from editlens.runtime import (
    checkpoint_with_metrics,
    checkpoint_rows,
    park,
    repartition_if_small,
)

log = logging.getLogger(__name__)

MAX_PAGES = 20

# Outcomes of fetches that ended before reading their whole hour.
CUT_SHORT = ("capped", "failed", "looped", "missing")

# Fetches with up to this many cursors are paginated within a single row; larger ones use joins.
# Below 1,000, Spark pushes the rank filter that enforces this limit ahead of the shuffle.
MAX_CURSORS_IN_ROW = 500

RUN_COLUMNS = ("run_id", "window_start", "ingested_at")

# Initial pagination state (the ``walk`` column): the response ids read, their change count, the
# next cursor ('' at the start, null after the last page), and the reason it cannot be followed.
_WALK_START = """CAST(struct(array(), 0, '', NULL) AS
    STRUCT<responses: ARRAY<BIGINT>, changes: BIGINT, cursor: STRING, obstacle: STRING>)"""

_BODY = "struct<query: struct<recentchanges: array<{}>>, `continue`: struct<rccontinue: variant>>"


def _advance_cursor_sql(answer: str, follow_loops: bool) -> str:
    """Build SQL that advances ``walk`` by one page. ``answer`` is null if no response was saved."""
    is_visited = (
        "false"
        if follow_loops
        else f"array_contains(walk.responses, {answer}.page.response_id)"
    )
    stop_reason = f"""CASE WHEN {answer} IS NULL THEN 'missing'
                        WHEN {answer}.page IS NULL THEN 'failed'
                        WHEN {is_visited} THEN 'looped' END"""
    return f"""if({stop_reason} IS NULL,
        struct(array_append(walk.responses, {answer}.page.response_id) AS responses,
               walk.changes + {answer}.page.changes AS changes,
               {answer}.page.next_cursor AS cursor, NULL AS obstacle),
        struct(walk.responses AS responses, walk.changes AS changes,
               walk.cursor AS cursor, {stop_reason} AS obstacle))"""


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Explode each valid response into one row per change, ignoring cursors.

    ``position`` is 1-based. ``payload`` is the change as a variant, so routing need not parse it
    again, and ``payload_text`` is its JSON with numeric literals preserved exactly. Failed
    requests, truncated bodies and bodies without changes produce no rows.
    """
    successful_df = pages.filter("http_status = 200").drop("http_status")
    return _extract_changes(
        with_json(successful_df, "body", "content", _BODY.format("variant")),
        "posexplode",
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses whose body cannot be parsed as a JSON object."""
    parsed_df = with_json(
        pages.filter("http_status = 200"), "body", "content", _BODY.format("boolean")
    )
    return parsed_df.filter("content IS NULL").drop("content")


class RecentChanges:
    """Replays each fetch's cursor pagination over saved responses, as a client would.

    A response is valid if its status is 200 and its body is a complete JSON object. If a cursor has
    several, the first is used. A fetch ends at a page with no next cursor, at a cursor with no
    valid response, or after ``max_pages``. If ``max_pages`` is ``None``, it ends instead when a
    cursor repeats. ``hours`` restricts the source to those load windows.
    """

    def __init__(
        self,
        pages: DataFrame,
        hours: Iterable[datetime] | None = None,
        max_pages: int | None = MAX_PAGES,
    ):
        if max_pages is not None and max_pages < 1:
            raise ValueError("max_pages must be at least 1")
        self._pages = filter_to_windows(pages, hours)
        self._max_pages = max_pages
        # Changes are only counted here, and parsing them as booleans avoids copying them.
        self._requests = _parsed(self._pages, "boolean")

    def changes(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return one row per change on a visited page, keyed by fetch, ``page_no`` and position.

        Each body is parsed once for both its cursor and its changes, and the result is
        materialized. Use ``transform`` to process ``payload`` as a variant before that happens; it
        must preserve every row and all other columns. Without it, ``payload`` is JSON text.
        """
        exploded_df = _extract_changes(
            _parsed(repartition_if_small(self._pages), "variant"), "posexplode_outer"
        )
        text_df = exploded_df.drop("payload").withColumnRenamed(
            "payload_text", "payload"
        )
        materialized_df = park(
            transform(exploded_df) if transform else text_df, "elements"
        )
        self._requests = materialized_df.filter("position IS NULL OR position = 1")

        pagination_df, metrics = self._walked
        visits_df = pagination_df.selectExpr(
            "fetch_id", "posexplode(walk.responses) AS (visit, response_id)"
        )
        visits_df = visits_df.selectExpr(
            "fetch_id", "response_id", "visit + 1L AS page_no"
        )
        visits_df = broadcast_if_small(visits_df, 24 * metrics["visits"])
        changes_df = materialized_df.filter("position IS NOT NULL").join(
            visits_df, ["fetch_id", "response_id"]
        )
        key_columns = "fetch_id, page_no, position"
        return changes_df.selectExpr(
            *key_columns.split(", "), f"* EXCEPT ({key_columns}, cursor, page)"
        )

    def audit(self) -> DataFrame:
        """Return one row per fetch with its run, pagination counts and ``outcome``.

        The outcome is ``complete``, ``capped`` by the page limit, ``looped``, ``failed`` if every
        request for the next page failed, or ``missing`` if no request for it was saved.
        """
        response_stats_df = self._pages.groupBy("fetch_id").agg(
            *aliased_columns(
                saved_responses="count(*)",
                **{name: f"min({name})" for name in RUN_COLUMNS},
            )
        )
        pagination_df, _ = self._walked
        return pagination_df.join(response_stats_df, "fetch_id").selectExpr(
            "fetch_id",
            *RUN_COLUMNS,
            "CAST(size(walk.responses) AS BIGINT) AS pages_read",
            "walk.changes AS changes_read",
            "saved_responses",
            "saved_responses - size(array_distinct(walk.responses)) AS unused_responses",
            f"{self._outcome} AS outcome",
        )

    def report_cut_short(self) -> dict[str, int]:
        """Log and return the number of incomplete fetches by outcome."""
        _, metrics = self._walked
        counts = {
            outcome: metrics[outcome] for outcome in CUT_SHORT if metrics[outcome]
        }
        if counts:
            log.warning("fetches that returned less than their hour: %s", counts)
        return counts

    @property
    def _outcome(self) -> str:
        return f"""CASE WHEN walk.cursor IS NULL THEN 'complete'
                        WHEN size(walk.responses) = {self._max_pages or "NULL"} THEN 'capped'
                        ELSE walk.obstacle END"""

    @cached_property
    def _walked(self) -> tuple[DataFrame, dict[str, int]]:
        """The final pagination state per fetch, plus metrics. Only cursors and ids are shuffled."""
        metric_exprs = {
            "too_large": "count_if(walk IS NULL)",
            "visits": "coalesce(sum(array_size(walk.responses)), 0)",
            **{
                outcome: f"count_if({self._outcome} = '{outcome}')"
                for outcome in CUT_SHORT
            },
        }
        responses_df = _resolve_responses(self._requests)
        pagination_df, metrics = checkpoint_with_metrics(
            _paginate_with_map(responses_df, self._max_pages), **metric_exprs
        )
        if not metrics["too_large"]:
            return pagination_df, metrics
        fallback_df = _paginate_with_joins(
            pagination_df.filter("walk IS NULL"),
            checkpoint_rows(responses_df),
            self._max_pages,
        )
        return checkpoint_with_metrics(
            pagination_df.filter("walk IS NOT NULL").unionByName(fallback_df),
            **metric_exprs,
        )


def _extract_changes(parsed_df: DataFrame, explode_function: str) -> DataFrame:
    """Explode parsed responses into changes, dropping ``body`` and ``content``."""
    lossless_sql = f"try_variant_get({parse_json_lossless('body')}, '$.query.recentchanges', 'array<variant>')"
    exploded_df = with_materialized_column(parsed_df, "exact", lossless_sql).selectExpr(
        "* EXCEPT (body, content)",
        f"{explode_function}(content.query.recentchanges) AS (place, payload)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (exact, place)",
        "place + 1L AS position",
        f"{to_json_lossless('get(exact, place)')} AS exact",
    ).selectExpr(
        "* EXCEPT (exact)", "coalesce(exact, to_json(payload)) AS payload_text"
    )


def _parsed(pages: DataFrame, element_type: str) -> DataFrame:
    """Parse each response into its ``content``, request ``cursor`` and, if valid, ``page``."""
    # Prefix real cursors so that '' can represent the first request, which has no cursor.
    cursor = "coalesce('>' || request_cursor, '')"
    next_cursor = JsonValue.of("content.`continue`.rccontinue").text
    page = f"""named_struct(
        'response_id', response_id,
        'changes', coalesce(array_size(content.query.recentchanges), 0),
        'next_cursor', '>' || nullif({next_cursor}, ''))"""
    is_valid = "http_status = 200 AND content IS NOT NULL"
    return with_json(pages, "body", "content", _BODY.format(element_type)).select(
        "fetch_id",
        "response_id",
        *RUN_COLUMNS,
        "body",
        "content",
        *aliased_columns(cursor=cursor, page=f"CASE WHEN {is_valid} THEN {page} END"),
    )


def _resolve_responses(requests_df: DataFrame) -> DataFrame:
    """Deduplicate to one ``answer`` per fetch and cursor; ``page`` is null if none was valid."""
    grouped = requests_df.groupBy("fetch_id", "cursor")
    return grouped.agg(*aliased_columns(answer="named_struct('page', min(page))"))


def _paginate_with_map(answers: DataFrame, max_pages: int | None) -> DataFrame:
    """Paginate each fetch using a map of its cursors; ``walk`` is null if there are too many."""
    cursor_rank = row_number().over(Window.partitionBy("fetch_id").orderBy("cursor"))
    cursor_maps_df = (
        answers.withColumn("place", cursor_rank)
        .filter(col("place") <= MAX_CURSORS_IN_ROW + 1)
        .groupBy("fetch_id")
        .agg(
            *aliased_columns(
                answers="map_from_entries(collect_list(struct(cursor, answer)))"
            )
        )
    )
    step_sql = _advance_cursor_sql(
        "try_element_at(answers, walk.cursor)", follow_loops=bool(max_pages)
    )
    max_steps = max_pages or "size(answers) + 1"
    pagination_sql = f"aggregate(sequence(1, {max_steps}), {_WALK_START}, (walk, page_no) -> {step_sql})"
    return cursor_maps_df.selectExpr(
        "fetch_id",
        f"CASE WHEN size(answers) <= {MAX_CURSORS_IN_ROW} THEN {pagination_sql} END AS walk",
    )


def _paginate_with_joins(
    fetches_df: DataFrame, answers: DataFrame, max_pages: int | None
) -> DataFrame:
    """Paginate the given fetches with one join per page, supporting any number of cursors."""
    pagination_df = fetches_df.selectExpr("fetch_id", f"{_WALK_START} AS walk")
    step_sql = _advance_cursor_sql("answer", follow_loops=bool(max_pages))
    for page_no in itertools.islice(itertools.count(1), max_pages):
        pagination_df = (
            pagination_df.selectExpr("*", "walk.cursor AS cursor")
            .join(answers, ["fetch_id", "cursor"], "left")
            .selectExpr("fetch_id", f"{step_sql} AS walk")
        )
        if page_no % 5 == 0 or page_no == max_pages:
            pagination_df = park(pagination_df, "cursor-walk")
            if pagination_df.filter(f"size(walk.responses) = {page_no}").isEmpty():
                break
    return pagination_df
