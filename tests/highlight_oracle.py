"""A plain-Python highlighter used as the test oracle for the highlight jobs."""

from __future__ import annotations

import regex

from linkstash.functions.text import py_fold

RAW = regex.compile(r"(?:[\p{L}\p{N}\p{Co}]|(?<=\p{Script=Latin})[\u0300-\u036f]+)+")


def escape(s: str) -> str:
    return (s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace('"', "&#34;").replace("'", "&#39;"))


def render(marked: str) -> str:
    return escape(marked).replace("{{mark}}", "<mark>").replace("{{endmark}}", "</mark>")


def spans(text: str):
    return [(m.start(), m.end(), py_fold(m.group())) for m in RAW.finditer(text)]


def highlight_terms(text, terms) -> str:
    text = text or ""
    out, last = [], 0
    for start, end, folded in spans(text):
        out.append(text[last:start])
        piece = text[start:end]
        out.append("{{mark}}" + piece + "{{endmark}}" if folded in terms else piece)
        last = end
    out.append(text[last:])
    return render("".join(out))


def highlight_phrase(text, phrase) -> str:
    text = text or ""
    toks = spans(text)
    n = len(phrase)
    starts = [i for i in range(len(toks) - n + 1)
              if [t[2] for t in toks[i:i + n]] == phrase] if n else []
    merged = []
    for s in starts:
        if merged and s <= merged[-1][1]:
            merged[-1][1] = s + n - 1
        else:
            merged.append([s, s + n - 1])
    opens = {a for a, _ in merged}
    closes = {b for _, b in merged}
    out, last = [], 0
    for i, (start, end, _) in enumerate(toks):
        out.append(text[last:start])
        out.append(("{{mark}}" if i in opens else "") + text[start:end]
                   + ("{{endmark}}" if i in closes else ""))
        last = end
    out.append(text[last:])
    return render("".join(out))
