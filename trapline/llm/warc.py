"""Fill in web captures that only say "not modified since last time".

A crawler that gets HTTP 304 stores a revisit record without content.  Its
content is that of the latest earlier full response for the same address, if
the validators agree.  This is an as-of join by canonical URL and time.

A much-visited address can have a large share of all captures.  The latest
response is therefore found in two levels: the last one of each address and
hour is an aggregate, carried forward over hours, and only captures of the
same hour are put in order.  Contents are joined last, by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers of a stored response that a "not modified" answer may not change:
# they describe the stored content or the connection (RFC 9111, section 3.2).
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
                 "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, user, fragment, default port, ``www.`` and
    trailing slash, host in lower case, and query parts sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d*\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names given twice the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(named, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(named, lambda e: e["key"] == n), -1)["value"]))


def _agreement(revisit: Column, response: Column) -> Column:
    """Whether the stronger validator that both have is equal; null if none is."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.trim(F.get(F.array(F.try_element_at(headers, F.lit("etag"))), F.lit(0))), "^W/", "")

    def changed(headers: Column) -> Column:
        return F.trim(F.try_element_at(headers, F.lit("last-modified")))
    return F.coalesce(tag(revisit) == tag(response), changed(revisit) == changed(response))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit record with the content it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``), ``status`` (int), ``headers`` (map)
    and ``payload``; other columns are not read.  Full responses have status
    200.  Returns ``record_id``, ``url``, ``captured_at``, ``source_id`` (the
    response used), ``outcome``, ``headers`` and ``payload``.  Outcomes:

    * ``resolved``: a validator agrees;
    * ``unverified``: resolved, but the two share no validator;
    * ``changed``: the validators differ, so there is no content;
    * ``missing``: there is no earlier full response, or no URL or time.

    Resolved headers are those of the response, updated by the revisit's except
    ``FIXED_HEADERS``.  Of responses at one time, the largest ``record_id``
    counts; a response at the revisit's own time is not earlier.  Repeated
    revisit rows are all returned; a repeated response counts once.
    """
    times = captures.select("record_id", "url", "captured_at", "kind", "status",
                            canonical_url(F.col("url")).alias("site"),
                            F.unix_micros("captured_at").alias("at")) \
        .withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    is_full = (F.col("kind") == "response") & (F.col("status") == 200)
    full = F.when(is_full, F.struct("at", "record_id"))
    wanted = times.where((F.col("kind") == "revisit") | is_full)
    earlier = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = wanted.groupBy("site", "hour").agg(F.max(full).alias("last")) \
        .select("site", "hour", F.max("last").over(earlier).alias("carried"))
    same_hour = Window.partitionBy("site", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = wanted.withColumn("near", F.max(full).over(same_hour)).where("kind = 'revisit'") \
        .join(carried, ["site", "hour"], "left") \
        .select("record_id", F.coalesce("near", "carried")["record_id"].alias("source_id")).distinct()
    revisits = captures.where("kind = 'revisit'") \
        .select("record_id", "url", "captured_at", _lower_keys(F.col("headers")).alias("new")) \
        .join(found, "record_id", "left")
    sources = captures.where(is_full).select(F.col("record_id").alias("source_id"),
                                             _lower_keys(F.col("headers")).alias("old"), "payload") \
        .join(found.select("source_id").distinct(), "source_id", "left_semi").dropDuplicates(["source_id"])
    agreed = _agreement(F.col("new"), F.col("old"))
    outcome = F.when(F.col("old").isNull(), "missing").when(agreed.isNull(), "unverified") \
        .when(agreed, "resolved").otherwise("changed")
    updates = F.map_filter("new", lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter("old", lambda k, _: ~F.array_contains(F.map_keys(updates), k))
    usable = F.col("outcome").isin("resolved", "unverified")
    return revisits.join(sources, "source_id", "left").withColumn("outcome", outcome) \
        .select("record_id", "url", "captured_at", F.when(usable, F.col("source_id")).alias("source_id"), "outcome",
                F.when(usable, F.map_concat(kept, updates)).otherwise(F.col("new")).alias("headers"),
                F.when(usable, F.col("payload")).alias("payload"))
