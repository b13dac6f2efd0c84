"""Text expressions: token folding, tokenizing, tag stripping and HTML rendering.

Tokens follow the search index rules: maximal runs of Unicode letters, digits and
private-use characters. A token is lower-cased and Latin letters lose their diacritics, both
precomposed (``é``) and decomposed (``e`` + U+0301). ``ß`` and non-Latin scripts are kept.
Everything runs as JVM expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that belongs to a token.
TOKEN_CHAR = r"[\p{L}\p{N}\p{Co}]"
# A run of combining diacritical marks that follows a Latin letter; folding removes it and
# it does not split a token.
LATIN_MARKS = r"(?<=\p{IsLatin})[\x{0300}-\x{036F}]+"
# A token in folded text.
TOKEN = TOKEN_CHAR + "+"
# A token in original text: decomposed accents on Latin letters stay inside the token.
RAW_TOKEN = f"(?:{TOKEN_CHAR}|{LATIN_MARKS})+"

# A capital sigma that ends a word has a small form of its own. Lower-casing a whole text looks
# past full stops for the end, so tokens settle it among their own characters first.
FINAL_SIGMA = r"(?<=[\p{Lu}\p{Ll}\p{Lt}])\x{03A3}(?![\p{Lu}\p{Ll}\p{Lt}])"

MARK_OPEN = "{{mark}}"
MARK_CLOSE = "{{endmark}}"


@functools.lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """Pairs (from, to) mapping each precomposed Latin letter to its base letter.

    The table is derived from the Unicode database: a letter whose canonical decomposition is
    one base letter followed only by combining marks maps to that base letter, lower-cased.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        if not unicodedata.name(ch, "").startswith("LATIN "):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if not all(unicodedata.category(m) == "Mn" for m in marks):
            continue
        if not unicodedata.name(base, "").startswith("LATIN "):
            continue
        src.append(ch)
        dst.append(base.lower())
    return "".join(src), "".join(dst)


def fold(col: Column) -> Column:
    """Lower-case and strip Latin diacritics, leaving token boundaries where they were."""
    src, dst = latin_fold_table()
    sigmas = F.translate(F.regexp_replace(col, FINAL_SIGMA, "\u03c2"), "\u03a3", "\u03c3")
    lowered = F.lower(sigmas)
    stripped = F.regexp_replace(lowered, LATIN_MARKS, "")
    return F.translate(stripped, src, dst)


def tokenize(col: Column) -> Column:
    """Folded tokens of a text column, in order, repeats kept. NULL text gives NULL."""
    return F.regexp_extract_all(fold(col), F.lit(TOKEN), 0)


def raw_tokens(col: Column) -> Column:
    """Tokens of the original text, unfolded, aligned one to one with ``tokenize``."""
    return F.regexp_extract_all(col, F.lit(RAW_TOKEN), 0)


def raw_separators(col: Column) -> Column:
    """The text between tokens: one more element than ``raw_tokens`` (leading and trailing)."""
    return F.split(col, RAW_TOKEN, -1)


def strip_tags(col: Column) -> Column:
    """Remove every run from ``<`` to the next ``>``, across newlines.

    An unclosed ``<`` and entities stay as they are.
    """
    return F.regexp_replace(col, "<[^>]*>", "")


def html_escape(col: Column) -> Column:
    """Escape the five HTML special characters; quotes become numeric references."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&#34;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))


def render_highlight(col: Column) -> Column:
    """HTML-escape text, then turn the highlight markers into ``<mark>`` tags.

    Escaping comes first, so a literal marker typed by a user also becomes a tag.
    """
    return marks_to_tags(html_escape(col))


def marks_to_tags(escaped: Column) -> Column:
    out = F.replace(escaped, F.lit(MARK_OPEN), F.lit("<mark>"))
    return F.replace(out, F.lit(MARK_CLOSE), F.lit("</mark>"))


def token_pieces(text: Column) -> Column:
    """The text cut at its tokens: structs of a token ``t`` as written, its folded form ``f`` and the text ``s``
    before it. The last piece has only the text after all tokens.

    Texts are folded as a whole, which is far cheaper than token by token. Compute the pieces once
    as a column where a text is marked for several searches.
    """
    txt = F.coalesce(text, F.lit(""))
    return F.arrays_zip(raw_separators(txt), raw_tokens(txt), tokenize(txt)).cast("array<struct<s:string,t:string,f:string>>")


def mark_pieces(pieces: Column, opens, closes) -> Column:
    """The text of ``token_pieces`` with markers around token ranges.

    ``opens(p, i)`` and ``closes(p, i)`` map a piece and its zero-based index to a boolean Column:
    whether a marker opens before, or closes after, that token. All else is copied unchanged.
    """
    blank = F.lit("")

    def piece(p, i):
        return F.concat(p["s"], F.when(opens(p, i), F.lit(MARK_OPEN)).otherwise(blank), F.coalesce(p["t"], blank),
                        F.when(closes(p, i), F.lit(MARK_CLOSE)).otherwise(blank))

    return F.array_join(F.transform(pieces, piece), "")


def markable(pieces: Column) -> Column:
    """``token_pieces`` as HTML in two forms, ``plain`` and ``lit`` with the token marked, by folded token ``f``.

    Only a choice is left to do for each search then. Escaping goes character by character, so
    pieces can be escaped before they are joined.
    """
    def forms(p):
        before, token = html_escape(p["s"]), html_escape(F.coalesce(p["t"], F.lit("")))
        return F.struct(p["f"].alias("f"), F.concat(before, token).alias("plain"),
                        F.concat(before, F.lit(MARK_OPEN), token, F.lit(MARK_CLOSE)).alias("lit"))

    return F.transform(pieces, forms)


def highlight_terms(text: Column, terms: Column) -> Column:
    """Wrap every token whose folded form is one of ``terms`` in ``<mark>`` tags, as HTML."""
    return highlight_markable(markable(token_pieces(text)), terms)


def highlight_markable(forms: Column, terms: Column) -> Column:
    """``highlight_terms`` of a text that ``markable`` has prepared."""
    return marks_to_tags(F.array_join(F.transform(forms, lambda p: F.when(
        F.array_contains(terms, p["f"]), p["lit"]).otherwise(p["plain"])), ""))


def merged_runs(starts: Column, length: Column) -> tuple[Column, Column]:
    """``(opens, closes)``: token indices where merged runs ``[s, s + length - 1]`` start/end.

    Runs that overlap (share a token) merge into one; runs that only touch stay separate.
    Compute these as columns before highlighting so every token reuses them.
    """
    empty = F.array().cast("array<struct<a:int,b:int>>")

    def step(acc, s):
        last = F.element_at(acc, -1)
        grown = F.concat(F.slice(acc, 1, F.size(acc) - 1),
                         F.array(F.struct(last["a"].alias("a"), (s + length - 1).alias("b"))))
        fresh = F.concat(acc, F.array(F.struct(s.alias("a"), (s + length - 1).alias("b"))))
        return F.when((F.size(acc) > 0) & (s <= last["b"]), grown).otherwise(fresh)

    runs = F.aggregate(F.array_sort(F.coalesce(starts, F.array().cast("array<int>"))), empty, step)
    return F.transform(runs, lambda r: r["a"]), F.transform(runs, lambda r: r["b"])


def escaped_pieces(pieces: Column) -> Column:
    """``token_pieces`` with their texts escaped for HTML, so that this is done once for many searches."""
    return F.transform(pieces, lambda p: F.struct(
        html_escape(p["s"]).alias("s"), html_escape(p["t"]).alias("t"), p["f"].alias("f")))


def unmarked(pieces: Column) -> Column:
    """The HTML of ``escaped_pieces`` without marks of a search."""
    return marks_to_tags(F.array_join(F.transform(pieces, lambda p: F.concat(p["s"], F.coalesce(p["t"], F.lit("")))), ""))


def highlight_phrase(pieces: Column, phrase: Column) -> Column:
    """The HTML of ``escaped_pieces`` with every run of tokens equal to ``phrase`` marked."""
    word = F.get(phrase, F.lit(0))
    single = mark_pieces(pieces, lambda p, _: p["f"].eqNullSafe(word), lambda p, _: p["f"].eqNullSafe(word))
    places = F.sequence(F.lit(0), F.greatest(F.size(pieces) - F.size(phrase), F.lit(0)))
    # Tokens are read from a few pieces only: those of all pieces would be copied at every place.
    starts = F.filter(places, lambda i: (F.get(pieces, i)["f"] == word) & (F.slice(pieces, i + 1, F.size(phrase))["f"] == phrase))
    opens, closes = merged_runs(starts, F.size(phrase))
    # The runs are bound as the one element of an array, or they would be found anew for every token.
    runs = F.transform(F.array(F.struct(opens.alias("opens"), closes.alias("closes"))), lambda r: mark_pieces(
        pieces, lambda _, i: F.array_contains(r["opens"], i), lambda _, i: F.array_contains(r["closes"], i)))
    return marks_to_tags(F.when(F.size(phrase) == 1, single).otherwise(F.get(runs, F.lit(0))))


# Python forms of the same rules, for small in-task helpers and for tests.

@functools.lru_cache(maxsize=1)
def _py_rules():
    import regex

    src, dst = latin_fold_table()
    marks = regex.compile("(?<=\\p{Script=Latin})[\u0300-\u036f]+")
    token = regex.compile(r"[\p{L}\p{N}\p{Co}]+")
    sigma = regex.compile(FINAL_SIGMA.replace("\\x{03A3}", "\u03a3"))
    return str.maketrans(src, dst), marks, token, sigma


def py_fold(text: str) -> str:
    table, marks, _, sigma = _py_rules()
    lowered = sigma.sub("\u03c2", text).replace("\u03a3", "\u03c3").lower()
    return marks.sub("", lowered).translate(table)


def py_tokenize(text: str | None) -> list[str]:
    if text is None:
        return []
    return _py_rules()[2].findall(py_fold(text))
