"""Segment tags: resolving keys and compiling the segment walk to a regex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.sources.layouts import SourceLayout, TagRules


def resolve_tag(text: Column, rules: TagRules) -> Column:
    """Key of the segment whose tag starts ``text``.

    The tag is two characters, four when they are a long prefix; variant tags
    take a suffix from their third character, otherwise they stay bare.
    """
    head = F.substring(text, 1, 2)
    third = F.substring(text, 3, 1)
    suffix = F.lit("")
    for char, suf in reversed(rules.variant_suffix):
        suffix = F.when(third == F.lit(char), F.lit(suf)).otherwise(suffix)
    return (F.when(head.isin(*rules.long_prefixes), F.substring(text, 1, 4))
            .when(head.isin(*rules.variant_tags), F.concat(head, suffix))
            .otherwise(head))


def raw_tag(text: Column, rules: TagRules) -> Column:
    """The two or four characters read as a tag, before variant resolution."""
    head = F.substring(text, 1, 2)
    return F.when(head.isin(*rules.long_prefixes), F.substring(text, 1, 4)).otherwise(head)


def _alternative(key: str, length: int, rules: TagRules) -> str | None:
    """Regex for one tagged segment, or None when no tag can resolve to ``key``."""
    if not key.isalnum():
        raise ValueError(f"segment key {key!r} must be alphanumeric")
    suffix_chars = {}
    for char, suf in rules.variant_suffix:
        suffix_chars.setdefault(suf, []).append(char)
    head = key[:2]
    if len(key) == 4 and head in rules.long_prefixes:
        prefix, used = key, 4
    elif len(key) == 2 and head not in rules.long_prefixes:
        if head in rules.variant_tags:
            taken = "".join(c for c, _ in rules.variant_suffix)
            prefix, used = head + "(?![" + taken + "])", 2
        else:
            prefix, used = key, 2
    elif len(key) == 3 and head in rules.variant_tags and key[2] in suffix_chars:
        prefix, used = head + "[" + "".join(suffix_chars[key[2]]) + "]", 3
    else:
        return None
    rest = length - used
    if rest < 0:
        raise ValueError(f"segment {key} is shorter than its tag")
    return prefix + (".{%d}" % rest if rest else "")


def chain_pattern(layout: SourceLayout) -> str:
    """Java regex matching, from the end of the leading segment, one tagged
    segment per match, contiguously (``\\G``). The walk stops where no known
    segment fits: at the end of the line, at blanks, at an unknown tag or at a
    segment that would run past the line's end."""
    alts = []
    for seg in layout.segments:
        alt = _alternative(seg.key, seg.length, layout.rules)
        if alt is not None:
            alts.append(alt)
    return "(?s)\\G(?:" + "|".join(alts) + ")"


def reachable_keys(layout: SourceLayout) -> list[str]:
    """Segment keys that a tag in a line can resolve to."""
    return [s.key for s in layout.segments
            if _alternative(s.key, s.length, layout.rules) is not None]
