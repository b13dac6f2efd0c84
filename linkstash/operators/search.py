"""Search: request terms, the match forms over token lists, and highlighting.

Every match form takes an index: postings, or the ``token_lists`` of bookmarks. Each search is
looked up by one of its words among the words of its user's bookmarks, and its other words are
checked on the row found, which carries all tokens. So matches are never shuffled or grouped:
a search with very many matches costs no more than writing them out. Equal searches of a user are
done once, and their matches (with marked texts, if any) given to each request at the end. Up to
``SENT_SEARCHES`` searches are sent to every task; of more, each task gets only those of a part of the
users, with the bookmarks of the same users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstash.functions.text import (escaped_pieces, highlight_markable, highlight_phrase, highlight_terms, markable, token_pieces,
                                      tokenize, unmarked)
from linkstash.operators.postings import token_lists

NEAR_DISTANCE = 10
#: At about 150 bytes each, so that a task holds no more than 150 MB of them.
SENT_SEARCHES = 1_000_000
#: The texts that searches mark their words in.
MARKED = ("title", "description", "tags")
#: Unfinished words are looked up by at most so many first letters.
STEM = 4


def search_terms(requests: DataFrame) -> DataFrame:
    """``(request_id, tokens, terms)`` for every request with a non-NULL search.

    ``tokens`` keeps order and repeats; ``terms`` keeps the first occurrence of each token.
    Empty lists mean plain listing.
    """
    with_search = requests.filter(F.col("search").isNotNull())
    tokens = tokenize(F.col("search"))
    return with_search.select("request_id", tokens.alias("tokens"),
                              F.array_distinct(tokens).alias("terms"))


def request_terms(requests: DataFrame) -> DataFrame:
    """``(request_id, user_id, tokens, terms)`` for requests whose search has a token."""
    tokens = tokenize(F.coalesce(F.col("search"), F.lit("")))
    return (requests.select("request_id", "user_id", tokens.alias("tokens"))
            .withColumn("terms", F.array_distinct("tokens"))
            .filter(F.size("terms") > 0))


def shared_searches(req_terms: DataFrame) -> DataFrame:
    """``(request_id, user_id, terms, request_ids)`` with one row for all requests of a user for the same words.

    ``request_id`` is the lowest of the ``request_ids``.
    """
    return req_terms.groupBy("user_id", F.array_sort("terms").alias("terms")).agg(
        F.min("request_id").alias("request_id"), F.collect_list("request_id").alias("request_ids"))


def _look_up(words: DataFrame, searches: DataFrame, on: str = "word") -> DataFrame:
    """``words`` of bookmarks joined with the searches of the same user that have the same ``on``.

    Requests that ask the same share a row, with their ``request_ids``.
    """
    searches = searches.groupBy(*[c for c in searches.columns if c != "request_id"]).agg(F.collect_list("request_id").alias("request_ids"))
    parts = -(-searches.count() // SENT_SEARCHES)
    if parts <= 1:
        return words.join(F.broadcast(searches), ["user_id", on])
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts))
    return reduce(DataFrame.unionByName, [
        words.filter(part == i).join(F.broadcast(searches.filter(part == i)), ["user_id", on]) for i in range(parts)])


def _longest(words: str) -> Column:
    """The longest of some words, likely a rare one, as a struct of its ``size``, index ``k`` and ``word``."""
    return F.array_max(F.transform(words, lambda w, k: F.struct(
        F.length(w).alias("size"), k.alias("k"), w.alias("word"))))


def _but_last(words: str) -> Column:
    return F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def _holds_all(held: str, wanted: str) -> Column:
    first = F.array_contains(held, F.get(wanted, F.lit(0)))
    return (F.size(wanted) == 0) | (first & ((F.size(wanted) == 1) | (F.size(F.array_except(wanted, held)) == 0)))


def _bookmark_terms(index: DataFrame, fields: list[str] | None = None, exclude_fields: list[str] | None = None) -> DataFrame:
    """The index with ``held``, the distinct tokens that a bookmark has in the fields that count."""
    texts = F.col("texts")
    if fields is not None:
        texts = F.filter(texts, lambda t: t["field"].isin(fields))
    if exclude_fields:
        texts = F.filter(texts, lambda t: ~t["field"].isin(exclude_fields))
    return token_lists(index).withColumn("held", F.array_distinct(F.flatten(F.transform(texts, lambda t: t["tokens"]))))


def _matches(rows: DataFrame, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """A row for each request of the searches found."""
    return rows.select(F.explode("request_ids").alias("request_id"), "id", *keep)


def match_all_terms(index: DataFrame, req_terms: DataFrame,
                    fields: list[str] | None = None,
                    exclude_fields: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(request_id, id)`` where every request term is a token of the bookmark.

    Terms may sit in different fields. ``fields`` limits which fields count;
    ``exclude_fields`` leaves fields out (a term found only there does not match). ``keep`` names
    further columns of the index to return.
    """
    return _matches(_holding_all(_bookmark_terms(index, fields, exclude_fields), req_terms), keep)


def _holding_all(bookmark_terms: DataFrame, req_terms: DataFrame) -> DataFrame:
    searches = req_terms.select("request_id", "user_id", F.array_sort("terms").alias("terms"))
    searches = searches.withColumn("word", _longest("terms")["word"]).withColumn("wanted", F.array_remove("terms", F.col("word")))
    words = bookmark_terms.withColumn("word", F.explode_outer("held")).drop("texts")
    return _look_up(words, searches).filter(_holds_all("held", "wanted"))


def match_any_terms(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id)`` where at least one request term is a token of the bookmark."""
    searches = req_terms.select("request_id", "user_id", "terms", F.posexplode("terms").alias("k", "word"))
    searches = searches.withColumn("earlier", F.slice("terms", F.lit(1), F.col("k"))).drop("terms")
    words = _bookmark_terms(index).select("id", "user_id", "held", F.explode_outer("held").alias("word"))
    # A bookmark with several of the terms counts at the first.
    return _matches(_look_up(words, searches).filter((F.col("k") == 0) | ~F.arrays_overlap("earlier", "held")))


def match_without_terms(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id)`` holding the first term and none of the other distinct terms.

    Only requests with two or more distinct terms take part.
    """
    searches = req_terms.filter(F.size("terms") >= 2).select(
        "request_id", "user_id", F.element_at("terms", 1).alias("word"), F.slice("terms", 2, 1 << 30).alias("others"))
    words = _bookmark_terms(index).select("id", "user_id", "held", F.explode_outer("held").alias("word"))
    return _matches(_look_up(words, searches).filter(~F.arrays_overlap("others", "held")))


def _field_tokens(index: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, user_id, field, tokens)``, one row per field of a bookmark."""
    return token_lists(index).select("id", "user_id", *keep, F.inline_outer("texts"))


def _phrase_rows(found: DataFrame) -> DataFrame:
    return _matches(found, ("field", F.col("start").cast("int").alias("start"),
                            (F.col("start") + F.col("n") - 1).cast("int").alias("end")))


def match_phrase(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id, field, start, end)``: the full token sequence occurs consecutively.

    A phrase never spans two fields. Every occurrence gives a row.
    """
    return _phrase_rows(_phrases(index, req_terms.withColumn("phrase", F.col("tokens"))))


def _phrases(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Every place of a request's ``phrase``, with its ``start``, the length ``n`` of all the
    request's tokens and the ``tokens`` of the field."""
    key = _longest("phrase")
    searches = requests.select("request_id", "user_id", "phrase", F.size("tokens").alias("n"),
                               F.element_at("tokens", -1).alias("last"), key["k"].alias("k"), key["word"].alias("word"))
    words = _field_tokens(index).select("*", F.posexplode_outer("tokens").alias("pos", "word"))
    found = _look_up(words, searches).withColumn("start", F.col("pos") - F.col("k"))
    here = F.slice("tokens", F.greatest(F.col("start"), F.lit(0)) + 1, F.size("phrase"))
    return found.filter((F.col("start") >= 0) & (here == F.col("phrase")))


def match_phrase_prefix(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """Like ``match_phrase``, but the last token need only begin with the phrase's last token."""
    several = req_terms.filter(F.size("tokens") > 1).withColumn("phrase", _but_last("tokens"))
    ends = F.get("tokens", F.col("start") + F.col("n") - 1)
    single = req_terms.filter(F.size("tokens") == 1).select(
        "request_id", "user_id", F.lit(1).alias("n"), F.element_at("tokens", 1).alias("prefix")).withColumn("stem", _stem("prefix"))
    words = _field_tokens(index).select("id", "user_id", "field", F.posexplode_outer("tokens").alias("start", "token"))
    begun = _look_up(words.withColumn("stem", F.explode_outer(_stems("token"))), single, "stem").filter(F.startswith("token", "prefix"))
    return _phrase_rows(_phrases(index, several).filter(F.startswith(ends, F.col("last")))).unionByName(_phrase_rows(begun))


def _stem(prefix: str) -> Column:
    return F.left(prefix, F.lit(STEM))


def _stems(token: str | Column) -> Column:
    """The beginnings of a token that an unfinished word can be looked up by."""
    token = F.col(token) if isinstance(token, str) else token
    return F.transform(F.sequence(F.lit(1), F.least(F.length(token), F.lit(STEM))), lambda n: F.left(token, n))


def match_prefix(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id)``: every other term whole, and some token starting with the last token."""
    searches = req_terms.select(
        "request_id", "user_id", F.element_at("tokens", -1).alias("prefix"),
        F.array_distinct(_but_last("tokens")).alias("wanted")).withColumn("stem", _stem("prefix"))
    stems = F.array_distinct(F.flatten(F.transform("held", _stems)))
    words = _bookmark_terms(index).select("id", "user_id", "held", F.explode_outer(stems).alias("stem"))
    begun = (F.col("stem") == F.col("prefix")) | F.exists("held", lambda t: F.startswith(t, F.col("prefix")))
    return _matches(_look_up(words, searches, "stem").filter(_holds_all("held", "wanted")).filter(begun))


def match_near(index: DataFrame, req_terms: DataFrame,
               distance: int = NEAR_DISTANCE) -> DataFrame:
    """``(request_id, id, field)``: one occurrence of every term within one field, with at most
    ``distance`` tokens strictly between the earliest and the latest.

    Each occurrence is tried as the earliest of the group, with the ``distance + 1`` tokens after it.
    """
    searches = req_terms.filter(F.size("terms") >= 2).select(
        "request_id", "user_id", F.col("terms").alias("wanted"), _longest("terms")["word"].alias("word"))
    words = _field_tokens(index).select("*", F.explode_outer(F.array_distinct("tokens")).alias("word"))
    found = _look_up(words, searches).filter(_holds_all("tokens", "wanted"))
    span = distance + 2

    def group_starts(i):
        after = F.slice("tokens", i, F.lit(span))
        return F.array_contains("wanted", F.element_at("tokens", i)) & F.forall("wanted", lambda w: F.array_contains(after, w))

    close = (F.size("tokens") <= span) | F.exists(F.sequence(F.lit(1), F.size("tokens")), group_starts)
    return _matches(found.filter(close), ("field",))


def match_initial_token(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id)``: some field's first token is the first term; others occur anywhere."""
    searches = req_terms.select("request_id", "user_id", F.element_at("terms", 1).alias("word"),
                                F.slice("terms", 2, 1 << 30).alias("wanted"))
    initial = F.array_distinct(F.transform(F.filter("texts", lambda t: F.size(t["tokens"]) > 0), lambda t: t["tokens"][0]))
    words = _bookmark_terms(index).select("id", "user_id", "held", F.explode_outer(initial).alias("word"))
    return _matches(_look_up(words, searches).filter(_holds_all("held", "wanted")))


def match_counts(matches: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, matches)`` for every request with terms, zero when nothing matches."""
    counts = matches.groupBy("request_id").agg(F.count("*").alias("matches"))
    return (req_terms.select("request_id").join(counts, "request_id", "left")
            .select("request_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def highlight_matches(matches: DataFrame, bookmarks: DataFrame, req_terms: DataFrame) -> DataFrame:
    """Add HTML columns to ``(request_id, id, ...)`` rows with each term token marked.

    Works on whatever rows ``matches`` holds, so callers page first and highlight only the page.
    """
    texts = bookmarks.select("id", "url", "title", "description", "tags")
    rows = (matches.join(texts, "id")
            .join(req_terms.select("request_id", "terms"), "request_id"))
    return rows.select(*matches.columns, F.coalesce("url", F.lit("")).alias("url_text"),
                       *[highlight_terms(F.col(f), F.col("terms")).alias(f"{f}_html") for f in MARKED])


def highlight_all(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id, url, title_html, description_html, tags_html)`` of every match of all terms.

    ``index`` is the ``token_lists`` of bookmarks with their texts.
    """
    prepared = _bookmark_terms(index).withColumns({f: markable(token_pieces(F.col(f))) for f in MARKED})
    marked = _holding_all(prepared, req_terms).select(
        "request_ids", "id", F.coalesce("url", F.lit("")).alias("url"),
        *[highlight_markable(F.col(f), F.col("terms")).alias(f"{f}_html") for f in MARKED])
    return _matches(marked, ("url", *[f"{f}_html" for f in MARKED]))


def highlight_phrases(index: DataFrame, req_terms: DataFrame) -> DataFrame:
    """``(request_id, id, title_html, description_html, tags_html)`` of the bookmarks that hold a
    request's phrase, with each occurrence marked.

    ``index`` is the ``token_lists`` of bookmarks with their texts. Overlapping runs in one field
    merge into one mark. A phrase is looked for as text among the tokens joined by blanks, and only
    fields that hold it are marked token by token.
    """
    searches = req_terms.select("request_id", "user_id", F.col("tokens").alias("phrase"), _spoken("tokens").alias("said"), _longest("tokens")["word"].alias("word"))
    # No token holds a line feed, so a phrase is never found across two fields.
    spoken = F.array_join(F.transform("texts", lambda t: _spoken(t["tokens"])), "\n")
    pieces = _bookmark_terms(index).withColumn("spoken", spoken).withColumns({f: escaped_pieces(token_pieces(F.col(f))) for f in MARKED})
    prepared = pieces.select("id", "user_id", "held", "spoken", *[F.struct(
        F.col(f).alias("pieces"), _spoken(F.col(f)["f"]).alias("spoken"), unmarked(F.col(f)).alias("html")).alias(f) for f in MARKED])
    found = _look_up(prepared.withColumn("word", F.explode_outer("held")).drop("held"), searches).filter(F.contains("spoken", "said"))
    marked = found.select("request_ids", "id", *[
        F.when(F.contains(F.col(f)["spoken"], F.col("said")), highlight_phrase(F.col(f)["pieces"], F.col("phrase")))
        .otherwise(F.col(f)["html"]).alias(f"{f}_html") for f in MARKED])
    return _matches(marked, tuple(f"{f}_html" for f in MARKED))


def _spoken(tokens: str | Column) -> Column:
    """Tokens as one text with a blank on either side of each."""
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def searched_postings(postings: DataFrame, req_terms: DataFrame, user_terms: DataFrame) -> DataFrame:
    """The postings of terms that a user's searches name, or that begin with their last word.

    ``user_terms`` is a dictionary with each ``(user_id, term)`` once.
    """
    whole = req_terms.select("user_id", F.explode("terms").alias("term"))
    last = req_terms.select("user_id", F.element_at("tokens", -1).alias("prefix")).distinct().withColumn("stem", _stem("prefix"))
    begun = user_terms.withColumn("stem", F.explode_outer(_stems("term"))).join(last, ["user_id", "stem"])
    begun = begun.filter(F.startswith("term", "prefix")).select("user_id", "term")
    return postings.join(whole.unionByName(begun).distinct(), ["user_id", "term"], "left_semi")
