"""A plain-Python statement of the URI rules, used as a brute-force check."""

from __future__ import annotations

import re

HEX = set("0123456789abcdefABCDEF")


def has_bad_escape(text: str) -> bool:
    for i, c in enumerate(text):
        if c == "%" and not (i + 2 < len(text) and text[i + 1] in HEX
                             and text[i + 2] in HEX):
            return True
    return False


def percent_decode(text: str, plus_is_space: bool) -> str:
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c == "%":
            run = bytearray()
            while i < len(text) and text[i] == "%":
                run.append(int(text[i + 1:i + 3], 16))
                i += 3
            out.append(run.decode("utf-8", "replace"))
            continue
        out.append(" " if (c == "+" and plus_is_space) else c)
        i += 1
    return "".join(out)


def split_uri(uri: str):
    """(raw path, raw query or None)."""
    cut = [i for i in (uri.find("?"), uri.find("#")) if i >= 0]
    end = min(cut) if cut else len(uri)
    query = None
    if end < len(uri) and uri[end] == "?":
        rest = uri[end + 1:]
        query = rest.split("#", 1)[0]
    return uri[:end], query


def pieces(query):
    if query is None:
        return []
    return [p for p in re.split("[&;]", query) if p.strip("=") != ""]


def decode(uri):
    """(path, [(name, value)], bad_escape) for a URI, as the rules state."""
    if uri is None:
        return None, None, None
    raw_path, query = split_uri(uri)
    kept = pieces(query)
    if has_bad_escape(raw_path) or any(has_bad_escape(p) for p in kept):
        return None, None, True
    params = []
    for p in kept:
        name, _, value = p.lstrip("=").partition("=")
        params.append((percent_decode(name, True), percent_decode(value, True)))
    return percent_decode(raw_path, False), params, False


def int32(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2 ** 31 <= v < 2 ** 31 else None
