"""Decontamination, repeated lines, licences and web addresses. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap

import pytest

from tillroll.llm import decontaminate, licenses, queries, repeated_lines, url_filter, url_labels


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _contamination(docs, items, window=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    out = set()
    for doc_id, text in docs:
        w, hit, names = words(text), set(), set()
        for item_id, item in items:
            x = words(item)
            n = min(window, len(x))
            for s in range(len(x) - n + 1) if n else ():
                for i in range(len(w) - n + 1):
                    if w[i : i + n] == x[s : s + n]:
                        hit |= set(range(i, i + n))
                        names.add(str(item_id))
        sha = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.add((doc_id, len(w), len(hit), len(names), sha, bool(hit) and 20 * len(hit) >= len(w)))
    return out


def test_contamination_matches_a_search_for_every_window(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "K2"]
    text = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    items = [(i, text(n)) for i, n in enumerate([40, 25, 13, 13, 7, 3, 1])]
    items += [(10, items[0][1]), (11, items[0][1] + " end"), (12, None), (13, "...")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, text(2000))]
    for i in range(4, 40):
        x = rnd.choice(items[:8])[1] or ""
        docs.append((i, f"{text(rnd.randrange(60))}, {x.upper() if i % 3 else x}!! {text(rnd.randrange(400))}"))
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, spelled string, items int")
    b = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, length int")
    got = decontaminate.contamination(d, b).drop("digest")
    assert {tuple(r) for r in got.collect()} == _contamination(docs, items)
    kept = {r["doc_id"] for r in decontaminate.remove_contaminated(d, b).collect()}
    assert kept == {r[0] for r in _contamination(docs, items) if not r[5]}
    empty = decontaminate.contamination(d, b.limit(0)).where("n_hit > 0 or contaminated")
    assert empty.count() == 0 and decontaminate.contamination(d.limit(0), b).count() == 0


@pytest.mark.parametrize("broadcast_bytes, common_lines", [(0, 3), (repeated_lines.BROADCAST_BYTES, repeated_lines.COMMON_LINES)])
def test_repeated_lines_match_a_comparison_of_all_lines(spark, monkeypatch, broadcast_bytes, common_lines):
    monkeypatch.setattr(repeated_lines, "BROADCAST_BYTES", broadcast_bytes)
    # Common shingles come last in the order, which must not change a result.
    monkeypatch.setattr(repeated_lines, "COMMON_LINES", common_lines)
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(200)]
    pool = [" ".join(rnd.choices(vocabulary, k=n)) for n in (3, 4, 5, 6, 12, 30, 80)]
    docs = [(0, None), (1, ""), (2, "\n\n")]
    for i in range(3, 40):
        lines = []
        for _ in range(rnd.randrange(1, 7)):
            words = rnd.choice(pool).split()
            if rnd.random() < 0.5:
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            if rnd.random() < 0.3:
                words += rnd.choices(vocabulary, k=2)
            lines.append("  ".join(words).title() if rnd.random() < 0.3 else " ".join(words))
        docs.append((i, "\n".join(lines)))
    seen, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            w = line.lower().split()
            s = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
            if not (s and any(100 * len(s & o) >= 80 * len(s | o) for o in seen)):
                kept.append(line)
            if s:
                seen.append(s)
        expected[doc_id] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame([(i, "a", t, 5, "b") for i, t in docs], "doc_id long, id string, text string, n int, lines string")
    got = repeated_lines.remove_repeated_lines(frame)
    assert got.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert repeated_lines.remove_repeated_lines(frame.limit(0)).count() == 0


def test_lines_that_only_share_a_phrase_are_not_compared_in_full(spark, monkeypatch):
    compared = []
    similar = repeated_lines._similar

    def counted(docs, pairs, percent):
        compared.append(pairs.distinct().count())
        return similar(docs, pairs, percent)

    monkeypatch.setattr(repeated_lines, "_similar", counted)
    rnd = random.Random(8)
    text = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    phrase = text(12)
    docs = [(i, f"{text(12)} {phrase} {text(12)}") for i in range(300)]
    docs += [(1000 + i, docs[i][1] + " end") for i in range(20)]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"] for r in got.where("text = ''").collect()} == set(range(1000, 1020))
    assert 20 <= sum(compared) <= 60


def test_repeats_of_short_lines_are_removed(spark):
    docs = [(1, "les.\n\n今天天气很好我们去公园散步\none two three"), (2, "Les.\r\n\n \t\none two"), (3, "\tles.\n\n今天天气很好我们去公园散步\nles. les.")]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: docs[0][1], 2: "\n \t\none two", 3: "\nles. les."}


def test_license_texts_and_notices(spark):
    mit = licenses.LICENSE_TEXTS["MIT"]
    docs = [
        (1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")),
        (2, "Some text.\nReleased under the MIT Licence.\nLicensed under CC BY-NC 4.0."),
        (3, mit + "\nand one more sentence"),
        (4, None),
        (5, ""),
        (6, "licensed under the Apache License, version 2.0"),
    ]
    known = spark.createDataFrame(licenses.known_licenses(), "license string, text string")
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, id int, license string")
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.license_matches(frame, known).collect()}
    assert got == {
        1: ("MIT", []),
        2: (None, ["CC-BY-NC-4.0", "MIT"]),
        3: (None, []),
        4: (None, []),
        5: (None, []),
        6: ("Apache-2.0", ["Apache-2.0"]),
    }


def test_whole_license_files_are_recognised(spark):
    known = licenses.known_licenses()
    longest = {name: max((t for n, t in known if n == name), key=len) for name, _ in known}
    mine = "Copyright (c) 2021 Some One"
    # Other line lengths put other words at the start of a line.
    wrapped = lambda text, width: "\n\n".join(
        p if "(C)" in p or "[yyyy]" in p else textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in text.split("\n\n")
    )
    mit, bsd = licenses.LICENSE_TEXTS["MIT"], licenses.LICENSE_TEXTS["BSD-3-Clause"]
    docs = [
        ("MIT", f"MIT License\n\n{mine}\n\n{mit}"),
        ("MIT", f"The MIT License (MIT)\n{mine}\n{mit}"),
        ("BSD-3-Clause", f"{mine}\nAll rights reserved.\n\n{bsd}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\n{mine}\n\n{bsd.replace('1. ', '* ').replace('2. ', '* ').replace('3. ', '* ')}"),
        ("All-Rights-Reserved", "All rights reserved."),
        (None, "All rights reserved for members."),
    ]
    full = ["Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC0-1.0", "CC-BY-SA-4.0"]
    docs += [(name, wrapped(longest[name], width)) for name in full for width in (50, 61, 72, 83, 94)]
    docs += [("MIT", wrapped(mit, width)) for width in range(40, 100, 7)]
    docs.append(("Apache-2.0", longest["Apache-2.0"].split("END OF TERMS")[0]))
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(docs)], "doc_id long, text string")
    found = licenses.license_matches(frame, spark.createDataFrame(known, "license string, text string"))
    got = {r["doc_id"]: r["license"] for r in found.collect()}
    assert [(i, got[i]) for i in range(len(docs))] == [(i, name) for i, (name, _) in enumerate(docs)]


def test_url_rules_and_classifier(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/#a": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    }
    rows = [(i, u, "h") for i, u in enumerate(urls)] + [(90, None, "h"), (91, "no address", "h"), (92, "ftp://x.net#/de/", "h")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert got[90][:3] == got[91][:3] == ("", "", None) and got[92][:3] == ("x.net", "", None)
    assert {r[3] for r in got.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_classifier_on_held_out_addresses(spark):
    rnd = random.Random(7)
    name = lambda: "".join(rnd.choices("abcdefghij", k=8))
    url = lambda bad: f"https://{'casino' if bad else 'school'}-{name()}.net/{name()}"
    labelled = spark.createDataFrame([(url(i % 2), i % 2) for i in range(400)], "url string, block int")
    pages = spark.createDataFrame([(i, url(i % 2)) for i in range(200)], "page_id long, url string")
    got = url_filter.judge_urls(pages, labelled=labelled).collect()
    assert sum((r["verdict"] == "block") == bool(r["page_id"] % 2) for r in got) >= 195


def test_url_verdicts_tell_kinds_of_sites_apart(spark, tmp_path):
    # All hosts are made up for the test, and none is in the labelled table.
    bad = ["casino-star", "lucky-bets", "adult-zone", "cheap-pills", "spam-farm", "ads-track", "porn-hub-free", "slots-vip"]
    good = ["school-museum", "history-notes", "garden-club", "local-weather", "thonther", "ththing", "music-library", "bike-trail"]
    assert not {*bad, *good} & {*url_labels.WANTED_SITES, *url_labels.UNWANTED_SITES}
    urls = [f"https://{p}{h}.example.net/{x}" for h in bad + good for p in ("", "www.", "m.") for x in ("en/31", "de/8.html", "fr/5/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert all(r["rule"] is None for r in got.values())
    wrong = [urls[i] for i, r in got.items() if (r["verdict"] == "block") != (i < len(urls) // 2)]
    assert len(wrong) <= len(urls) // 20, wrong
