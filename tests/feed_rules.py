"""A plain-Python reading of landed feed pages, used as the brute-force expectation in tests."""

import xml.etree.ElementTree as ET

ATOM = "{http://www.w3.org/2005/Atom}"


def entries_of(xml):
    """The entry elements of a well-formed Atom feed, or None."""
    if xml is None:
        return None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    if root.tag != ATOM + "feed":
        return None
    return root.findall(ATOM + "entry")


def text_of(entry, tag):
    el = entry.find(ATOM + tag)
    if el is None:
        return None
    return "".join(el.itertext())


def fields(entry):
    names = []
    for author in entry.findall(ATOM + "author"):
        name = author.find(ATOM + "name")
        names.append(name.text if name is not None and name.text else None)
    hrefs = [link.get("href") for link in entry.findall(ATOM + "link") if link.get("title") == "pdf"]
    return text_of(entry, "title"), text_of(entry, "summary"), text_of(entry, "published"), names, hrefs


def distinct_pages(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["fetch_id"], r)
    return list(seen.values())


def atom_entries(rows):
    out = []
    for p in distinct_pages(rows):
        if p["http_status"] != 200:
            continue
        entries = entries_of(p["xml"])
        if entries is None:
            continue
        for pos, e in enumerate(entries):
            t, s, pub, names, hrefs = fields(e)
            out.append((p["fetch_id"], p["run_id"], p["category"], p["page_start"], pos, t, s, pub, tuple(names), tuple(hrefs)))
    return out


def admission(rows, target=2000):
    pages = distinct_pages(rows)
    parsed = {p["fetch_id"]: entries_of(p["xml"]) for p in pages}
    first_empty = {}
    for p in pages:
        e = parsed[p["fetch_id"]]
        if p["page_start"] < target and p["http_status"] == 200 and e is not None and len(e) == 0:
            key = (p["run_id"], p["category"])
            first_empty[key] = min(first_empty.get(key, p["page_start"]), p["page_start"])
    out = []
    for p in pages:
        e = parsed[p["fetch_id"]]
        fe = first_empty.get((p["run_id"], p["category"]))
        if p["page_start"] >= target:
            status = "beyond_target"
        elif p["http_status"] != 200:
            status = "failed"
        elif e is None:
            status = "malformed"
        elif fe is not None and p["page_start"] > fe:
            status = "after_empty"
        elif len(e) == 0:
            status = "empty"
        else:
            status = "used"
        out.append((p["fetch_id"], p["run_id"], p["category"], p["page_start"], status, None if e is None else len(e)))
    return out


def problem(t, s, pub, names):
    if not t:
        return "no_title"
    if not s:
        return "no_summary"
    if not pub:
        return "no_published"
    if any(n is None for n in names):
        return "no_author_name"
    return None


def unwrap(text):
    return text.strip().replace("\n", " ")


def feed_to_bronze(rows, target=2000):
    status = {a[0]: a[4] for a in admission(rows, target)}
    firsts = {}
    for p in distinct_pages(rows):
        if status[p["fetch_id"]] != "used":
            continue
        for pos, e in enumerate(entries_of(p["xml"])):
            t, s, pub, names, hrefs = fields(e)
            if problem(t, s, pub, names):
                continue
            row = (p["run_id"], p["request_seq"], pos, unwrap(t), unwrap(s), pub, ", ".join(names),
                   p["category"], hrefs[-1] if hrefs else "")
            key = (p["run_id"], row[3])
            if key not in firsts or (row[1], row[2]) < (firsts[key][1], firsts[key][2]):
                firsts[key] = row
    return list(firsts.values())
