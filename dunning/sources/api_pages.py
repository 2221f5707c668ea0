"""Resolving the paged API's fetch log into pages, feeds and records.

Every HTTP attempt is one row of the fetch log (``api_pages``): ``run_id``,
``flux`` (the feed asked for), ``page``, ``tentative`` (attempt number),
``fetched_at``, ``http_status``, ``body`` and ``erreur``.  A *feed request* is
one ``(run_id, flux)``.  A scan follows pages from 1 while the previous reply
says another page follows; it stops at the first page that failed, did not
parse, or has no successor.

The scan is computed without ordering pages in one task: a page is *reached*
when every page before it continued, so the stopping page of a feed is the
smallest page number that is not a continuing page but is 1 or follows one.
That is one anti-join on ``(run_id, flux, page)`` and a ``min`` aggregation,
both spread evenly however many pages a feed has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED = ["run_id", "flux"]
PAGE = FEED + ["page"]


#: A reply's own fields.  Records stay text, so that a reply may have any size and 1.0 stays apart from 1.
REPLY = "a_page_suivante variant, donnees array<string>, _invalid string"
STRICT = {"columnNameOfCorruptRecord": "_invalid", "allowSingleQuotes": "false"}


def parsed_reply(body: Column) -> Column:
    """(has_next, records) of a reply, or null if it is not a JSON object.

    Another page follows if the reply's flag is there and is not false, null, 0
    or empty.  ``records`` is null when the reply has none.
    """
    reply = F.from_json(body, REPLY, STRICT)
    # a reply whose records are no list is a JSON object all the same, but only its other fields can be read
    other_shape = F.when(reply["_invalid"].isNotNull(), F.from_json(body, "map<string,string>", STRICT).isNotNull()).otherwise(False)
    flag = F.when(other_shape, F.from_json(body, "a_page_suivante variant")["a_page_suivante"]).otherwise(reply["a_page_suivante"])
    nothing = F.to_json(flag).isin("false", "null", "0", '""', "[]", "{}") | (F.try_variant_get(flag, "$", "double") == 0) & ~F.schema_of_variant(flag).isin("STRING", "BOOLEAN")
    # the parser ignores what follows the object
    whole = F.right(body, F.lit(200)).rlike(r"(^|\})[ \t\r\n]*\z") & reply.isNotNull() & (reply["_invalid"].isNull() | other_shape)
    return F.when(whole, F.struct((flag.isNotNull() & ~F.coalesce(nothing, F.lit(False))).alias("has_next"), reply["donnees"].alias("records")))


def page_replies(attempts: DataFrame) -> DataFrame:
    """One row per requested page: its attempts, its reply and what the reply says.

    The reply is the attempt with the smallest ``tentative`` whose status is 200.
    Columns: run_id, flux, page, attempts, body, ok (reply parsed as a JSON
    object), has_next (its flag, false when missing, null unless parsed),
    n_records (length of ``donnees``, 0 when absent, null unless parsed),
    error (why the page failed: the last attempt's error, or an unparsable
    reply; null when it parsed).
    """
    replies = attempts.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("http_status") == 200, F.struct("tentative", "body"))).alias("reply"),
        F.max_by(
            F.coalesce(F.col("erreur"), F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))),
            F.col("tentative"),
        ).alias("last_error"),
    )
    body, parsed = F.col("reply.body"), F.col("parsed")
    ok = parsed.isNotNull()
    count = F.coalesce(F.array_size(parsed["records"]), F.lit(0)).cast("bigint")
    return replies.withColumn("parsed", parsed_reply(body)).select(
        *PAGE,
        "attempts",
        body.alias("body"),
        ok.alias("ok"),
        parsed["has_next"].alias("has_next"),
        F.when(ok, count).alias("n_records"),
        F.when(~ok & body.isNotNull(), F.lit("reply is not a JSON object"))
        .when(~ok, F.col("last_error"))
        .alias("error"),
    )


def scan_stops(pages: DataFrame) -> DataFrame:
    """Per feed request, the page where the scan stops (``stop_page``)."""
    continuing = pages.filter(F.col("ok") & F.col("has_next")).select(*PAGE)
    starts = pages.select(*FEED).distinct().withColumn("page", F.lit(1))
    successors = continuing.withColumn("page", F.col("page") + 1)
    candidates = starts.unionByName(successors).join(continuing, PAGE, "left_anti")
    return candidates.groupBy(*FEED).agg(F.min("page").alias("stop_page"))


def reached_pages(pages: DataFrame) -> DataFrame:
    """The pages a scan reaches, with the stopping page marked.

    A stopping page that was never fetched is reported with 0 attempts.
    Columns: page_replies' columns plus ``is_stop``.
    """
    stops = scan_stops(pages)
    present = pages.join(stops, FEED).filter((F.col("page") >= 1) & (F.col("page") <= F.col("stop_page")))
    missing = stops.join(
        pages.select(*FEED, F.col("page").alias("stop_page")), FEED + ["stop_page"], "left_anti"
    ).select(
        *FEED,
        F.col("stop_page").alias("page"),
        F.lit(0).cast("bigint").alias("attempts"),
        F.lit(None).cast("string").alias("body"),
        F.lit(False).alias("ok"),
        F.lit(None).cast("boolean").alias("has_next"),
        F.lit(None).cast("bigint").alias("n_records"),
        F.lit("page never fetched").alias("error"),
        "stop_page",
    )
    return (
        present.unionByName(missing)
        .withColumn("is_stop", F.col("page") == F.col("stop_page"))
        .drop("stop_page")
    )


def paged_api_scan(attempts: DataFrame) -> DataFrame:
    """One row per page reached by each feed request's scan."""
    return reached_pages(page_replies(attempts)).select(
        *PAGE, "attempts", "n_records", "has_next", "ok"
    )


def feed_outcomes(attempts: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per feed request: rows landed or the error, the run date and run status.

    ``pages`` are the attempts' ``page_replies``, if a caller has them stored.

    A feed succeeds when its scan ends on a parsed page with no successor.
    ``run_date`` is the UTC date of the run's earliest attempt; ``statut`` is
    'OK' when no feed of the run failed, 'PARTIEL' when some failed and some
    succeeded, 'ERREUR' when all failed.
    """
    reached = reached_pages(page_replies(attempts) if pages is None else pages)
    per_feed = reached.groupBy(*FEED).agg(
        F.sum("n_records").alias("n_records"),
        F.max(F.when(F.col("is_stop"), F.col("ok") & ~F.col("has_next"))).alias("succeeded"),
        F.max(F.when(F.col("is_stop"), F.struct("page", "error"))).alias("stop"),
    )
    failure = F.concat(
        F.lit("page "), F.col("stop.page").cast("string"), F.lit(": "),
        F.coalesce(F.col("stop.error"), F.lit("no reply")),
    )
    run_dates = attempts.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))
    feeds = per_feed.select(
        *FEED,
        F.when(F.col("succeeded"), F.col("n_records")).alias("lignes"),
        F.when(~F.col("succeeded"), failure).alias("erreur"),
        F.col("succeeded"),
    )
    runs = feeds.groupBy("run_id").agg(
        F.count_if(F.col("succeeded")).alias("nb_ok"), F.count_if(~F.col("succeeded")).alias("nb_erreur")
    )
    statut = F.when(F.col("nb_erreur") == 0, "OK").when(F.col("nb_ok") > 0, "PARTIEL").otherwise("ERREUR")
    return (
        feeds.join(run_dates, "run_id")
        .join(runs.select("run_id", statut.alias("statut")), "run_id")
        .select(*FEED, "lignes", "erreur", "run_date", "statut")
    )


def ingest_report(outcomes: DataFrame) -> DataFrame:
    """Per ingestion run: status, feeds that succeeded and failed, rows landed."""
    per_run = outcomes.groupBy("run_id").agg(
        F.count_if(F.col("erreur").isNull()).alias("nb_tables_ok"),
        F.count_if(F.col("erreur").isNotNull()).alias("nb_tables_erreur"),
        F.coalesce(F.sum("lignes"), F.lit(0).cast("bigint")).alias("lignes_total"),
    )
    statut = (
        F.when(F.col("nb_tables_erreur") == 0, "OK").when(F.col("nb_tables_ok") > 0, "PARTIEL").otherwise("ERREUR")
    )
    return per_run.select("run_id", statut.alias("statut"), "nb_tables_ok", "nb_tables_erreur", "lignes_total")


def unnest_pages(attempts: DataFrame) -> DataFrame:
    """One row per record of each succeeded feed request, in page order.

    Columns: run_id, flux, page, position (0-based within the page) and record,
    the element as JSON text.  Elements are expected to be objects or null.
    """
    pages = page_replies(attempts)
    last = pages.filter(F.col("ok") & ~F.col("has_next")).select(*FEED, F.col("page").alias("stop_page"))
    succeeded = scan_stops(pages).join(last, FEED + ["stop_page"], "left_semi")
    reached = pages.join(succeeded, FEED).filter(F.col("page").between(1, F.col("stop_page")))
    return reached.select(*PAGE, F.posexplode(parsed_reply(F.col("body"))["records"]).alias("position", "record")).select(
        *PAGE, F.col("position").cast("int").alias("position"), F.coalesce("record", F.lit("null")).alias("record")
    )


def landed_records(attempts: DataFrame) -> DataFrame:
    """Records of succeeded feed requests with their feed and run date, ready
    to land: flux, run_id, run_date, page, position, record."""
    outcomes = feed_outcomes(attempts).filter(F.col("erreur").isNull()).select(*FEED, "run_date")
    return unnest_pages(attempts).join(outcomes, FEED).select(
        "flux", "run_id", "run_date", "page", "position", "record"
    )


def json_field_types(records: DataFrame) -> DataFrame:
    """Per feed and top-level field, the type a JSON schema inference over all
    records gives it, and how often it is non-null and text.

    'bigint' when every non-null value is an integer within 64 bits; 'double'
    when all are numbers and some are not such integers; 'boolean', 'struct'
    or 'array' when all values are of that kind; otherwise 'string' (any text
    value, mixed kinds, or only nulls).
    """
    fields = records.select(
        "flux",
        F.explode(F.try_parse_json(F.col("record")).try_cast("map<string,variant>")).alias("field", "value"),
    ).select("flux", "field", F.schema_of_variant(F.col("value")).alias("kind"))
    kind = F.col("kind")
    is_int = kind == "BIGINT"
    is_num = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    is_bool = kind == "BOOLEAN"
    is_obj = kind.startswith("OBJECT")
    is_arr = kind.startswith("ARRAY")
    is_null = kind == "VOID"
    stats = fields.groupBy("flux", "field").agg(
        F.count_if(~is_null).alias("n_non_null"),
        F.count_if(kind == "STRING").alias("n_text"),
        F.count_if(is_int).alias("n_int"),
        F.count_if(is_num).alias("n_num"),
        F.count_if(is_bool).alias("n_bool"),
        F.count_if(is_obj).alias("n_obj"),
        F.count_if(is_arr).alias("n_arr"),
    )
    n = F.col("n_non_null")
    json_type = (
        F.when((n == 0) | (F.col("n_text") > 0), "string")
        .when(F.col("n_int") == n, "bigint")
        .when(F.col("n_int") + F.col("n_num") == n, "double")
        .when(F.col("n_bool") == n, "boolean")
        .when(F.col("n_obj") == n, "struct")
        .when(F.col("n_arr") == n, "array")
        .otherwise("string")
    )
    return stats.select("flux", "field", json_type.alias("json_type"), "n_non_null", "n_text")
