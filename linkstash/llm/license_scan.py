"""Finding texts that are a known licence, by the digest of their canonical form.

Two texts have one canonical form if they differ only in case, punctuation, white space,
copyright lines, list numbers or equivalent spellings. The whole canonical text is hashed and
joined to the digests of the known licences.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstash.llm.literals import literal_table

#: A line that starts with a copyright mark and a year or holder, or that only reserves all
#: rights. A wrapped line may start with "copyright notice", so the word alone is not enough.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}(©<\n]*+(?:copyright[ \t:]*+(?:\(c\)|©|\p{N}|<|\[|\{|by\b)"
                  r"|\(c\)|©|all rights reserved[^\p{L}\n]*+$).*+$")
#: Words behind "copyright" that make it prose and not the mark before a holder's name.
PROSE = (r"(?:notices?|holders?|owners?|ownership|statements?|laws?|licen[cs]\w*|protect\w*|interests?|disclaimers?|infring\w*"
         r"|claims?|rights?|materials?|works?|terms?|permissions?|information|treat\w+|and|or|in|is|of|to|as|for|on|are|not|may"
         r"|shall|under|this|that|which|with|from)\b")
#: A paragraph that opens with a copyright mark and a holder without a year. It ends at a blank
#: line or where the terms begin.
HOLDER_PARAGRAPH = (r"(?m)(?:\A|^[^\p{L}\p{N}\n]*+\n)[^\p{L}\p{N}\n]*+copyright[ \t:]++(?!" + PROSE + r")[^\n]*+"
                    r"(?:\n[^\p{L}\p{N}\n]*+(?!permission|redistribution|licensed|this|everyone|use\b)[\p{L}\p{N}][^\n]*+)*+")
#: A number or bullet letter that opens a list item.
LIST_MARK = r"(?m)^[ \t]*+\(?(?:\p{N}{1,3}|[a-z])[.)][ \t]"
#: The line after which licences only tell how to apply them. Many copies end there.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Postal addresses of the publisher of the GNU licences, in which copies of one text differ.
POSTAL_ADDRESS = r"(?s)\b(?:675 mass ave|59 temple place|51 franklin st).{0,80}?\busa\b"
#: Spellings that licence texts use for one another, after punctuation is gone.
SAME_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor", "labour": "labor",
    "programme": "program", "whilst": "while", "wilful": "willful", "non infringement": "noninfringement",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
}


def canonical_text(text: Column) -> Column:
    """The text as lower-case words with single spaces, without copyright lines; null as empty."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for pattern in (COPYRIGHT_LINE, HOLDER_PARAGRAPH, POSTAL_ADDRESS, LIST_MARK, r"[^\p{L}\p{N}]++"):
        plain = F.regexp_replace(plain, pattern, " ")
    plain = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    for spelling, usual in SAME_WORDS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def text_digest(text: Column) -> Column:
    return F.sha2(canonical_text(text), 256)


def known_licenses() -> dict[str, str]:
    """The licence texts that come with the package, by their usual short names."""
    texts = files("linkstash.llm").joinpath("licenses").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in texts}


def _usual_forms(content: str) -> set[str]:
    """The text with and without its first line and what follows the end of its terms."""
    terms, end, _ = content.strip().partition(END_OF_TERMS)
    forms = {content.strip(), terms + end, terms}
    return {part for form in forms for part in (form, form.partition("\n")[2]) if part.strip()}


def identify_licenses(docs: DataFrame, licenses: dict[str, str], text_col: str = "text",
                      license_col: str = "license_id", digest_col: str = "text_digest") -> DataFrame:
    """Add the digest of every whole text and the name of the licence that it is, or null.

    The first line of a licence that names it ("MIT License") may be missing, and so may the notes
    behind the end of its terms. Of licences with one canonical text the first name in order wins. Columns of the added names are replaced.
    """
    rows = [{"name": name, "content": part} for name, content in licenses.items() for part in _usual_forms(content)]
    table = literal_table(docs.sparkSession, rows, "name string, content string")
    known = table.groupBy(text_digest(F.col("content")).alias("digest")).agg(F.min("name").alias("name"))
    columns = [docs[c] for c in docs.columns if c not in (license_col, digest_col)]
    hashed = docs.select(F.struct(*columns).alias("doc"), text_digest(docs[text_col]).alias("own_digest"))
    # As many rows as licences were given, so the size of this side is known.
    return hashed.join(F.broadcast(known), F.col("own_digest") == F.col("digest"), "left").select(
        "doc.*", F.col("own_digest").alias(digest_col), F.col("name").alias(license_col))
