"""Resolving place texts to points: from stored geocoder answers or a live geocoder.

Stored answers (a *gazetteer*) are a table ``(place_query, candidate_rank, lat, lng)``
with one or more candidates per text. A live geocoder is any Python callable the
caller supplies; it is only ever sent distinct texts, from a bounded number of
tasks. Its replies tell places it does not know from requests that failed, and the
answers in them can be stored in the gazetteer's shape and joined from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.places import normalized_place

GAZETTEER_COLUMNS = ("place_query", "candidate_rank", "lat", "lng")
REPLY_SCHEMA = "place_query string, status int, positions array<struct<lat: double, lng: double>>"
#: Status of a reply to a request that succeeded, whether or not it found the place.
ANSWERED = 200


def usable_candidates(gazetteer: DataFrame) -> DataFrame:
    """Stored candidates with both coordinates present."""
    return gazetteer.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def first_candidates(gazetteer: DataFrame, with_counts: bool = False) -> DataFrame:
    """One answer per place text: the usable candidate of lowest (candidate_rank, lat, lng).

    Returns ``place_query, lat, lng`` (plus ``candidates``, the number of distinct
    usable (rank, lat, lng) of the text, when ``with_counts``). The minimum over a
    struct is a plain aggregate, so Spark reduces each text's candidates map-side
    before the shuffle; a text with very many stored rows costs no more than one.
    """
    usable = usable_candidates(gazetteer)
    best = F.min(F.struct("candidate_rank", "lat", "lng")).alias("_best")
    aggs = [best]
    if with_counts:
        aggs.append(F.count_distinct("candidate_rank", "lat", "lng").alias("candidates"))
    out = usable.groupBy("place_query").agg(*aggs)
    cols = [F.col("place_query"), F.col("_best.lat").alias("lat"), F.col("_best.lng").alias("lng")]
    if with_counts:
        cols.append(F.col("candidates"))
    return out.select(*cols)


def resolve_places(places: DataFrame, gazetteer: DataFrame, place_col: str = "place_query") -> DataFrame:
    """Resolve each distinct text of ``places[place_col]`` through the stored answers.

    One row per distinct text: ``place_query, lat, lng, resolved``. Texts match
    exactly (case and spaces count). Stored answers for texts nobody asks for are
    dropped by a semi join before they are reduced, and all three steps (distinct,
    semi join, reduction) share one partitioning on the text.
    """
    wanted = places.select(F.col(place_col).alias("place_query")).distinct()
    asked = usable_candidates(gazetteer).join(wanted, "place_query", "left_semi")
    answers = first_candidates(asked)
    return (
        wanted.join(answers, "place_query", "left")
        .withColumn("resolved", F.col("lat").isNotNull())
        .select("place_query", "lat", "lng", "resolved")
    )


def rank_ties(gazetteer: DataFrame) -> DataFrame:
    """Texts whose lowest usable rank holds more than one distinct point."""
    usable = usable_candidates(gazetteer)
    per_rank = usable.groupBy("place_query", "candidate_rank").agg(
        F.count_distinct("lat", "lng").alias("candidates")
    )
    lowest = usable.groupBy("place_query").agg(F.min("candidate_rank").alias("candidate_rank"))
    return (
        per_rank.join(lowest, ["place_query", "candidate_rank"], "inner")
        .where(F.col("candidates") > 1)
        .select("place_query", "candidate_rank", "candidates")
    )


def near_miss_texts(texts: DataFrame, gazetteer: DataFrame, place_col: str = "place_query") -> DataFrame:
    """Flag texts that equal a stored, usable text once both are lower-cased and their spacing
    normalised. Returns ``place_col, near_miss``; one row per input row."""
    keys = (
        usable_candidates(gazetteer)
        .select(normalized_place("place_query").alias("_norm"))
        .distinct()
        .withColumn("near_miss", F.lit(True))
    )
    return (
        texts.withColumn("_norm", normalized_place(place_col))
        .join(keys, "_norm", "left")
        .withColumn("near_miss", F.coalesce("near_miss", F.lit(False)))
        .drop("_norm")
    )


Resolver = Callable[[str], "Iterable[tuple[float, float]] | tuple[float, float] | None"]
#: From a table of distinct texts (``place_query``) to replies, one row per text at most.
Geocoder = Callable[[DataFrame], DataFrame]


class RequestFailed(Exception):
    """Raised by a resolver whose service answered a request with an error status."""

    def __init__(self, status: int):
        super().__init__(f"geocoder request failed with status {status}")
        self.status = status


def calling(make_resolver: Callable[[], Resolver], parallelism: int = 8) -> Geocoder:
    """A geocoder that calls Python code for each text.

    ``make_resolver()`` is called once per task and returns a function from a text
    to ``None`` (no such place), one ``(lat, lng)`` pair, or a list of pairs ranked
    best first. ``parallelism`` tasks bound the number of concurrent requests. A
    request that raises does not end the job: its reply has the status of a
    :class:`RequestFailed`, or none for any other error, such as a timeout.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolve = make_resolver()

        def reply(text: str) -> tuple[int | None, list[dict]]:
            try:
                answer = resolve(text)
            except RequestFailed as failure:
                return failure.status, []
            except Exception:
                return None, []
            pairs = [answer] if isinstance(answer, tuple) and not isinstance(answer[0], tuple) else answer or []
            return ANSWERED, [{"lat": lat, "lng": lng} for lat, lng in pairs]

        for batch in batches:
            replies = [reply(text) for text in batch["place_query"]]
            yield pd.DataFrame(
                {
                    "place_query": batch["place_query"],
                    "status": pd.array([status for status, _ in replies], "Int32"),
                    "positions": [positions for _, positions in replies],
                }
            )

    return lambda texts: texts.repartition(parallelism, "place_query").mapInPandas(ask, REPLY_SCHEMA)


def recorded(replies: DataFrame) -> Geocoder:
    """A geocoder that gives the replies of an earlier run. Repeated rows of a text are copies."""
    return lambda texts: replies.join(texts, "place_query", "left_semi").dropDuplicates(["place_query"])


def ask_geocoder(places: DataFrame, geocoder: Geocoder, place_col: str = "place_query") -> DataFrame:
    """Send each distinct text of ``places[place_col]`` to a geocoder once.

    Returns ``place_query, status, positions``, one row per text the geocoder replied to. As
    requests cost money, write the result out before joining to it. A task that
    Spark has to repeat asks for its texts again.
    """
    texts = places.select(F.col(place_col).alias("place_query")).where(F.col("place_query").isNotNull()).distinct()
    return geocoder(texts).select("place_query", "status", "positions")


def answers_of(replies: DataFrame) -> DataFrame:
    """The positions of successful replies as stored answers, ranked from 1."""
    found = replies.where(F.col("status") == ANSWERED).select("place_query", F.posexplode("positions").alias("_at", "_p"))
    return found.select("place_query", (F.col("_at") + 1).alias("candidate_rank"), "_p.lat", "_p.lng")


def with_request_state(places: DataFrame, replies: DataFrame) -> DataFrame:
    """Append ``status`` and ``failed`` to rows with a ``place_query``.

    A request failed if its reply has an error status or never came (status NULL). A
    place that the geocoder looked for and did not find is no failure.
    """
    state = replies.select("place_query", "status")
    failed = ~F.col("status").eqNullSafe(F.lit(ANSWERED))
    return places.join(state, "place_query", "left").withColumn("failed", failed)


def refresh_answers(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored answers with every text present in ``fresh`` replaced by its fresh candidates.

    The replacement is by whole text: older candidates of a refreshed text are all
    dropped, texts not in ``fresh`` keep theirs.
    """
    fresh = fresh.select(*GAZETTEER_COLUMNS)
    kept = stored.select(*GAZETTEER_COLUMNS).join(
        fresh.select("place_query").distinct(), "place_query", "left_anti"
    )
    return kept.unionByName(fresh)
