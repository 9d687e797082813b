"""Hard negatives, main texts of pages and repaired conversations against plain versions.

All vectors, pages and messages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitrine.llm import conversations, hard_negatives, html_text

SENTENCE = "The cat sat on the mat and it was in the house with a dog, that is what they said to us."


def nearest(rows, anchors, percents=(30, 90)):
    """Every anchor's positives and negatives by sorting all exact scores."""
    rows = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor in set(anchors) & set(rows):
        label, own = rows[anchor]
        scored = sorted((-int(v @ own), i) for i, (_, v) in rows.items() if i != anchor and len(v) == len(own))
        for best, positive in [s for s in scored if rows[s[1]][0] == label][:5]:
            inside = [s for s in scored if rows[s[1]][0] != label and percents[0] * -best <= 100 * -s[0] <= percents[1] * -best]
            found |= {(anchor, positive, k + 1, i, -best, -s) for k, (s, i) in enumerate(inside[:10])}
    return found


@pytest.mark.parametrize("scale", [0.3, 5000.0])
def test_negatives_equal_a_full_sort(spark, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK_SIZE", 12 * 70)
    monkeypatch.setattr(hard_negatives, "_ANCHORS_SIZE", 12 * 9)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, int(i % 4), (scale * (centres[i % 4] + 2 * rng.normal(size=12))).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[5][2]) for i in range(30)]  # ties
    rows += [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] * 12), (503, 1, [float("nan")] * 12),
             (504, 2, [float("inf")] * 12), (505, 2, []), (None, 2, rows[0][2]), (506, 9, rows[1][2]), (507, 1, [0.5, 0.1]), (508, 2, [0.4, 0.1])]
    anchors = [*range(0, 400, 20), 5, 410, 500, 501, 505, 506, 507, 508, 999]
    vectors = spark.createDataFrame(rows + rows[:3], "vec_id bigint, label int, embedding array<double>").repartition(3)
    wanted = spark.createDataFrame([(a,) for a in anchors + anchors[:2]], "vec_id bigint")
    found = hard_negatives.mine_negatives(vectors, wanted)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert Counter(map(tuple, found.collect())) == Counter(nearest(rows, anchors))
    assert hard_negatives.mine_negatives(vectors.limit(0), wanted).count() == 0


def test_scan_drops_vectors_early():
    rng = np.random.default_rng(1)
    columns = np.floor(rng.normal(size=(64, 5000)) * (50 * 0.7 ** np.arange(64))[:, None])
    rows, scores = hard_negatives.vertical_scan(columns, columns.min(axis=1), columns.max(axis=1), columns[:, 7],
                                                np.arange(5000), [(-np.inf, np.inf)], 5)
    exact = columns.T @ columns[:, 7]
    assert len(rows) < 50 and set(np.argsort(-exact)[:5]) <= set(rows) and (scores == exact[rows]).all()


def test_articles_keep_all_their_blocks():
    page = (f"<html><head><title>x</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            f"<!-- ad --><div class='ad'>Buy this now.</div><article><h1>One &amp;amp; two</h1><p><b>Short.<br><p>{SENTENCE}</p>"
            f"<p>x&nbsp;y\n\tz</p><ul><li><a>share it</a><li><a>print it</a></ul><p>End</p></article>"
            f"<section id=comments><p>{SENTENCE}</p></section><footer>&copy; us</footer>")
    assert html_text.main_text(page) == f"One &amp; two\nShort.\n{SENTENCE}\nx y z\nEnd"


def test_pages_without_an_article_are_judged_by_their_blocks():
    page = (f"<body class='has-sidebar'><div><a href=x>{SENTENCE}</a></div><div>Imprint</div><div><a>All our pages and more</a></div>"
            f"<h2>A title</h2><div>{SENTENCE}</div><div>Short one</div><div>{SENTENCE * 900}</div><form>Your name</form>")
    assert html_text.main_text(page) == f"A title\n{SENTENCE}\nShort one\n{SENTENCE * 900}"
    assert html_text.main_text(f"<form id=all><p>menu<main><p>{SENTENCE}</main></form>") == SENTENCE
    assert html_text.main_text("just text") == "just text" and html_text.main_text("<i><b") == "<b"


def test_odd_pages(spark):
    rows = [(1, "u", None, 5), (2, None, "", 5), (3, "v", "<p>a</p><p>b</p>", 5), (3, "v", "<p>a</p><p>b</p>", 5), (4, "w", "<p>" * 20_000 + "z", 5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert Counter(map(tuple, found.collect())) == Counter([(1, "u", ""), (2, None, ""), (3, "v", "a\nb"), (3, "v", "a\nb"), (4, "w", "z")])
    assert html_text.extract_text(pages.limit(0)).count() == 0


def cheapest(rows):
    """Cost, letters and messages of the cheapest repair, by a shortest-path search."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, last, said = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, letters, said
        new = [r for r in ("user", "assistant") if r[0] in follows[last]]
        for role in new:
            heapq.heappush(heap, (cost + 2, letters + "I", i, role[0], (*said, f"{role}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, said))
            if fault in ("", "truncated"):
                extra = len(fault) > 0
                if role[:1] and role[0] in follows[last]:
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, role[0], (*said, f"{role}:{text}")))
                for other in new:
                    heapq.heappush(heap, (cost + 2 + extra, letters + "R", i + 1, other[0], (*said, f"{other}:{text}")))


def test_repair_equals_a_shortest_path(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(150):
        turns = [rng.choice([None, *range(12)]) for _ in range(rng.randint(1, 14))] if conv % 9 == 0 else range(conv % 17 + 1)
        for turn in turns:
            rows.append((conv if conv else None, turn, rng.choice(["user", "assistant", "system", "tool", "", None][:3 if conv % 3 else 6]),
                         rng.choice(["Yes.", "No", "Why?", f"It is {rng.random()}.", f"{turn}! \n", "", " \t", None])))
    rows += [(900, t, "user", "Hi.") for t in range(300)] + [(901, t, "ua"[t % 2] + "x", f"{t}.") for t in range(41)]
    expected, own = {}, defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in own.items():
        turns.sort()
        seen, marked = set(), []
        for _, _, role, text in turns:
            said = text.strip()
            fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        known = {t for full, t, _, _ in turns if full}
        faults = Counter(m[2] for m in marked)
        cost, letters, said = cheapest(marked)
        expected[conv] = (max(known) - min(known) + 1 - len(known) if known else 0, faults["blank"], faults["duplicate"], faults["truncated"],
                          sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
                          cost, letters, hashlib.sha256("\n".join(said).encode()).hexdigest())
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn int, role string, text string, part int").repartition(5)
    for limits in ({}, {"max_rows": 3}, {"max_rows": 60}):  # the smaller limits cut conversations into parts
        found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_conversations(frame, **limits).collect()}
        assert found == expected
    assert conversations.repair_conversations(frame.limit(0)).count() == 0


def test_runs_are_powers():
    for symbol in ("u-", "at", "sd", "x-"):
        whole = conversations.run_matrix(symbol, 1)
        for _ in range(12):
            whole = conversations._times(whole, conversations.run_matrix(symbol, 1))
        assert [min(x, 1 << 50) for row in whole for x in row] == [min(x, 1 << 50) for row in conversations.run_matrix(symbol, 13) for x in row]
