"""Plain-Python segment walk used as a brute-force check of the Spark parser."""

from __future__ import annotations

LONG = ("ST", "SO")
VARIANT = ("36", "37", "38", "39")


def seg_lengths(layout_rows):
    lengths = {}
    for r in layout_rows:
        end = r["start"] + r["width"]
        lengths[r["segment"]] = max(lengths.get(r["segment"], 0), end)
    return lengths


def resolve(text):
    head = text[:2]
    if head in LONG:
        return text[:4], text[:4]
    if head in VARIANT:
        third = text[2:3]
        suffix = {"1": "B", " ": "B", "2": "E"}.get(third, "")
        return head + suffix, head
    return head, head


def walk(line, lengths):
    """Return (segments [(ordinal, key, offset, body)], reject or None)."""
    ft = lengths["FT"]
    if len(line) < ft:
        return [], (0, "FT", "truncated", 0)
    segs = [(0, "FT", 0, line[:ft])]
    pos = ft
    while True:
        if pos >= len(line) or line[pos:pos + 2] == "  ":
            return segs, None
        key, raw = resolve(line[pos:])
        if key not in lengths or (len(key) == 2 and key[:2] in VARIANT and line[pos + 2:pos + 3] in ("1", " ", "2")):
            return segs, (pos, raw, "unknown_tag", len(segs))
        if key[:2] in LONG and len(key) != 4:
            return segs, (pos, raw, "unknown_tag", len(segs))
        n = lengths[key]
        if pos + n > len(line):
            return segs, (pos, key, "truncated", len(segs))
        segs.append((len(segs), key, pos, line[pos:pos + n]))
        pos += n
